"""Response choice, payload flattening, cleaning, de-duplication and manifests on made-up landings.

Every response body below is invented for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from marketsignals.operators import bars as B
from marketsignals.operators import responses as RS
from marketsignals.plans import load as L
from marketsignals.schemas import EXCHANGE_RESPONSES

T0 = dt.datetime(2024, 3, 5, 1, 0, tzinfo=dt.timezone.utc)


def body(rows, stat="OK"):
    return json.dumps({"stat": stat, "data": rows}, ensure_ascii=False)


ROW = ["113/02/29", "1,200", "121,800", "100.00", "102.50", "99.50", "101.50", "+1.50", "14"]
NO_TRADE = ["113/03/01", "0", "0", "--", "--", "--", "--", "X0.00", "0"]


def responses(spark, rows):
    out = []
    for i, (rid, run, sym, month, attempt, status, b) in enumerate(rows):
        out.append((rid, run, sym, month, attempt, status, T0 + dt.timedelta(minutes=i), b))
    return spark.createDataFrame(out, EXCHANGE_RESPONSES)


FEB = dt.date(2024, 2, 1)
MAR = dt.date(2024, 3, 1)


def test_second_endpoint_used_when_first_is_unusable(spark):
    r = responses(spark, [
        (1, 1, "2330", FEB, 1, 404, "<html>404</html>"),
        (2, 1, "2330", FEB, 2, 200, body([ROW])),
        (3, 1, "1101", FEB, 1, 200, "<html>busy</html>"),
        (4, 1, "1101", FEB, 2, 200, body([ROW])),
    ])
    sel = {x["symbol"]: x["attempt"] for x in RS.select_responses(r).collect()}
    assert sel == {"2330": 2, "1101": 2}


def test_not_ok_stat_is_empty_not_missing(spark):
    r = responses(spark, [
        (1, 1, "2330", FEB, 1, 200, body([], "NO_DATA: nothing")),
        (2, 1, "2330", FEB, 2, 200, body([ROW])),
    ])
    sel = RS.select_responses(r).first()
    assert sel["response_id"] == 1 and sel["stat"].startswith("NO_DATA")
    assert RS.flatten_payloads(r).count() == 0
    runs = spark.createDataFrame([(1, "backfill", T0, T0, FEB, FEB, ["2330"])],
                                 "run_id bigint, run_kind string, started_at timestamp, finished_at timestamp, "
                                 "start_month date, end_month date, symbols array<string>")
    assert RS.missing_months(runs, r).count() == 0


def test_flatten_and_clean(spark):
    r = responses(spark, [(1, 1, "2330", FEB, 1, 200, body([ROW, NO_TRADE, ["113/03/04", "short row"], ["2022-01-03"] + ROW[1:]]))])
    cells = RS.flatten_payloads(r)
    assert sorted(x["position"] for x in cells.collect()) == [0, 1, 3]
    bars, rejects = B.clean_bars(cells)
    got = {x["trade_date"]: x for x in bars.collect()}
    assert got[dt.date(2024, 2, 29)]["close"] is not None and str(got[dt.date(2024, 2, 29)]["close"]) == "101.50"
    assert got[dt.date(2024, 3, 1)]["close"] is None and got[dt.date(2024, 3, 1)]["change"] is None
    assert [x["reason"] for x in rejects.collect()] == ["bad_date"]


def test_first_arrival_wins(spark):
    late = ["113/02/29", "1,300", "121,800", "100.00", "102.50", "99.50", "111.00", "+1.50", "14"]
    r = responses(spark, [
        (1, 1, "2330", MAR, 1, 200, body([late])),
        (2, 1, "2330", FEB, 1, 200, body([ROW])),
    ])
    bars, _ = L.landed_bars(r)
    rows = bars.collect()
    assert len(rows) == 1 and str(rows[0]["close"]) == "101.50"


def test_out_of_range_rows_are_rejected(spark):
    absurd = ROW[:6] + ["123,456,789.00"] + ROW[7:]
    r = responses(spark, [(1, 1, "2330", FEB, 1, 200, body([absurd]))])
    bars, rejects = L.landed_bars(r)
    assert bars.count() == 0 and [x["reason"] for x in rejects.collect()] == ["out_of_range"]
    audit = B.audit_constraints(RS.flatten_payloads(r))
    assert [x["reason"] for x in audit.collect()] == ["precision"]


def test_manifest(spark):
    runs = spark.createDataFrame([
        (1, "backfill", T0, None, dt.date(2022, 1, 1), dt.date(2026, 3, 1), ["0050", "50", None, " "]),
        (2, "backfill", T0, None, dt.date(2026, 3, 1), dt.date(2022, 1, 1), ["0050"]),
    ], "run_id bigint, run_kind string, started_at timestamp, finished_at timestamp, start_month date, end_month date, symbols array<string>")
    m = RS.month_manifest(runs)
    assert m.where("run_id = 1 AND symbol = '0050'").count() == 51
    assert m.where("run_id = 1").select("symbol").distinct().count() == 2
    assert m.where("run_id = 2").count() == 0
    assert m.where("month = DATE'2022-01-01'").first()["request_key"] == "20220101"


def test_missing_months_are_listed(spark):
    runs = spark.createDataFrame([(1, "backfill", T0, T0, FEB, MAR, ["2330"])],
                                 "run_id bigint, run_kind string, started_at timestamp, finished_at timestamp, "
                                 "start_month date, end_month date, symbols array<string>")
    r = responses(spark, [
        (1, 1, "2330", FEB, 1, 200, body([ROW])),
        (2, 1, "2330", MAR, 1, None, None),
        (3, 1, "2330", MAR, 2, 503, "<html>busy</html>"),
    ])
    got = [(x["month"], x["attempts"], x["last_status"]) for x in RS.missing_months(runs, r).collect()]
    assert got == [(MAR, 2, 503)]


def test_copies_count_once(spark):
    rows = [(1, 1, "2330", FEB, 1, 200, body([ROW]))] * 3
    r = responses(spark, rows)
    assert RS.flatten_payloads(r).count() == 1
    assert [x["copies"] for x in RS.duplicate_landings(r).collect()] == [3]
    assert RS.fetch_health(r).first()["responses"] == 1


def test_number_cells_keep_their_text(spark):
    raw = (
        '{"stat": "OK", "total": 3, "data": ['
        '["a \\"1, 2\\" \\\\", 1.50, 1e3, -0, null, 2.0, "1,200", true, 7],'
        ' [1.0, "[5, 6]", 2, 3, 4, 5, 6, 7, 8], {"not": "a row"}]}'
    )
    elements = {r["position"]: r["cells"] for r in RS.selected_elements(responses(spark, [(1, 1, "2330", FEB, 1, 200, raw)])).collect()}
    assert elements == {
        0: ['a "1, 2" \\', "1.50", "1e3", "-0", None, "2.0", "1,200", "true", "7"],
        1: ["1.0", "[5, 6]", "2", "3", "4", "5", "6", "7", "8"],
        2: None,
    }


def test_bodies_are_read_once_and_never_shuffled(spark, data_root):
    from marketsignals.plans import jobs

    bars, _ = L.landed_rows(jobs._responses(spark, f"{data_root}/sf0.01"))
    plan = L.merge_landed(jobs._bars(spark, f"{data_root}/sf0.01"), bars)._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert text.count("FileScan") == 2 and "Join" not in text
    # Two exchanges choose the responses; the merge and all averages share the third and one sort.
    assert text.count("Exchange hashpartitioning") == 3
    assert text.count("Sort [symbol#") == 3
