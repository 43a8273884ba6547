"""Reports over loads, listings and signals, by hand-made cases."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from marketsignals.operators import reports, responses, trend, universe
from marketsignals.plans import jobs, load
from marketsignals.schemas import EXCHANGE_RESPONSES

from .series import bars_frame, day

UTC = dt.timezone.utc
JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def at(month: int, day_: int, hour: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, month, day_, hour, 0, second, tzinfo=UTC)


def test_dirt_is_counted_in_the_month_it_came_from(spark):
    # Invented payloads with every kind of dirt.
    row = lambda date, close: [date, "1,000", "10,000", close, close, close, close, "+0.10", "5"]
    ok = lambda *rows: json.dumps({"stat": "OK", "data": rows})
    january = ok(row("113/01/02", "10"), row("113/01/02", "11"), row("113/01/03", "--"), ["total", "1"], "note", row("113/02/30", "9"))
    landed = [
        (1, 1, "T1", JAN, 1, 200, at(3, 1), january),
        (1, 1, "T1", JAN, 1, 200, at(3, 1), january),
        (2, 1, "T2", JAN, 1, 404, at(3, 1), "not found"),
        (3, 1, "T2", JAN, 2, 200, at(3, 1), '{"stat": "no data"}'),
        (4, 1, "T1", FEB, 1, 200, at(3, 1), january[:40]),
        (5, 1, "T1", FEB, 2, 200, at(3, 1), ok(row("113/01/03", "12"))),
    ]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(landed, EXCHANGE_RESPONSES).write.parquet(f"{folder}/exchange_responses.parquet")
    found = {r["month"]: tuple(r)[1:] for r in jobs.data_quality_report(spark, folder).collect()}
    # landed, usable, selected_not_ok, data_rows, short_rows, rejected, no_trade, duplicates
    assert found == {JAN: (3, 2, 1, 6, 2, 1, 1, 1), FEB: (2, 1, 0, 1, 0, 0, 0, 1)}


def test_runs_are_audited_by_what_they_landed(spark):
    runs = spark.createDataFrame(
        [
            (1, "backfill", at(1, 5), at(1, 5, 1), JAN, FEB),
            (2, "incremental", at(1, 6), None, JAN, JAN),
            (3, "poll", at(1, 7), at(1, 7, 0, 30), FEB, JAN),
        ],
        "run_id long, run_kind string, started_at timestamp, finished_at timestamp, start_month date, end_month date",
    )
    fetched = [(1, 1, at(1, 5, 0, 9)), (1, 1, at(1, 5, 0, 9)), (2, 1, at(1, 5, 1)), (3, 1, at(1, 5, 2)), (4, 2, at(1, 9))]
    landed = spark.createDataFrame(fetched, "response_id long, run_id long, fetched_at timestamp")
    found = {r["run_id"]: r for r in responses.run_audit(runs, landed).collect()}
    names = ("duration_seconds", "stopped", "inverted", "responses", "late")
    assert {i: tuple(r[c] for c in names) for i, r in found.items()} == {
        1: (3600.0, False, False, 3, 1),
        2: (None, True, False, 1, 0),
        3: (30.0, False, True, 0, 0),
    }
    assert (found[1]["last_fetch"] - found[1]["first_fetch"]).total_seconds() == 7191
    assert found[3]["first_fetch"] is None


def test_signals_of_members_and_their_listed_names(spark):
    days = [("A", dt.date(2024, 3, 30)), ("A", dt.date(2024, 3, 31)), ("A", dt.date(2024, 7, 1)), ("B", dt.date(2024, 7, 1))]
    signals = spark.createDataFrame([(*d, "Buy") for d in days], "symbol string, signal_date date, buy_or_sell string")
    first, second = dt.date(2024, 3, 31), dt.date(2024, 6, 30)
    members = [(first, " A\t", "Alpha　", None), (first, "B", " ", None), (second, "B", " ", "manual_entry")]
    table = spark.createDataFrame(members, "snapshot_date date, symbol string, name string, source string")
    found = sorted(map(tuple, universe.universe_signals(signals, table).collect()))
    assert found == [("A", first, "Buy", first, "Alpha"), ("B", dt.date(2024, 7, 1), "Buy", second, None)]

    # The second name arrives in the last second of March 31, the third at midnight.
    late = dt.datetime(2024, 3, 31, 23, 59, 59, tzinfo=UTC)
    feed = [(at(1, 1), "A.TW", "one", "main_board"), (late, "A", "two", "main_board"), (at(4, 1), "A", "three", "growth_board")]
    history = universe.listing_history(
        spark.createDataFrame([(*m, "exchange_list") for m in feed], "received_at timestamp, code string, name string, market string, source string")
    )
    named = sorted(tuple(r)[:2] + tuple(r)[3:] for r in universe.signals_with_names(signals, history).collect())
    assert named == [
        ("A", dt.date(2024, 3, 30), "one", "main_board"),
        ("A", dt.date(2024, 3, 31), "two", "main_board"),
        ("A", dt.date(2024, 7, 1), "three", "growth_board"),
        ("B", dt.date(2024, 7, 1), None, None),
    ]


def test_signals_are_counted_by_day_and_by_month(spark):
    fired = [("A", 30, "Buy1", None), ("A", 30, "Buy2", 1), ("B", 30, "Sell6", 2), ("A", 31, "Buy1", None), ("B", 29, "Buy1", None), ("A", 29, "Buy1", None)]
    scan = spark.createDataFrame([(s, day(d), n, t) for s, d, n, t in fired], "symbol string, signal_date date, signal string, tolerance_days int")
    digest = sorted(map(tuple, reports.daily_signal_digest(scan).collect()))
    assert digest == [(day(29), 2, 0, 2), (day(30), 2, 1, 2), (day(31), 1, 0, 1)]
    months = {tuple(r)[:3]: tuple(r)[3:] for r in reports.signal_counts_by_month(scan).collect()}
    assert months == {
        (JAN, "Buy1", None): (3, 2),
        (JAN, "Buy2", 1): (1, 1),
        (JAN, "Sell6", 2): (1, 1),
        (FEB, "Buy1", None): (1, 1),
    }


def test_every_defined_average_is_summarised(spark):
    # Rises for twelve rows, then falls: the short average turns, the longer one still rises.
    closes = [100 + i for i in range(12)] + [110 - i for i in range(4)]
    bars = bars_frame(spark, closes, trends=[None] * 16)
    found = {r["moving_average"]: r for r in trend.trend_summary_all_mas(bars).collect()}
    assert found.keys() == {"ma5", "ma10"}
    moves = lambda r: (r["up_days"], r["down_days"], r["no_change_days"], r["trend"])
    averages = {n: [sum(closes[i - n + 1 : i + 1]) / n for i in range(n - 1, 16)][-5:] for n in (5, 10)}
    for n, values in averages.items():
        ups, downs = (sum(s * (b - a) > 0 for a, b in zip(values, values[1:], strict=False)) for s in (1, -1))
        label = "UP" if ups >= 3 else "DOWN" if downs >= 3 else "SIDEWAYS"
        assert moves(found[f"ma{n}"]) == (ups, downs, 4 - ups - downs, label)
        assert (found[f"ma{n}"]["start_date"], found[f"ma{n}"]["selected_date"]) == (day(11), day(15))
    assert found["ma5"]["trend"] != found["ma10"]["trend"]
    marked = bars_frame(spark, closes, trends=[None] * 15 + ["down"])
    assert {r["trend"] for r in trend.trend_summary_all_mas(marked).collect()} == {"DOWN"}
