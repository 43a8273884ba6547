"""The intraday restatement log against a row-by-row recount on invented polls.

All bodies and runs below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from marketsignals.operators.intraday import intraday_restatement_log
from marketsignals.schemas import EXCHANGE_RESPONSES, LOAD_RUNS

MONTH = dt.date(2024, 3, 1)


def poll(shares_by_day):
    rows = []
    for d, shares, close in shares_by_day:
        rows.append([f"{d.year - 1911}/{d.month:02d}/{d.day:02d}", f"{shares:,}", "1,000", "10.00", "10.00", "10.00", f"{close:.2f}", "0.00", "5"])
    return json.dumps({"stat": "OK", "data": rows})


def test_versions_changes_and_close(spark):
    d1, d2 = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    utc = dt.timezone.utc
    fetches = [
        # (response_id, run_id, fetched_at, body)
        (1, 1, dt.datetime(2024, 3, 4, 2, 0, tzinfo=utc), poll([(d1, 100, 10.0)])),
        (2, 2, dt.datetime(2024, 3, 4, 4, 0, tzinfo=utc), poll([(d1, 250, 10.5)])),
        (3, 3, dt.datetime(2024, 3, 4, 9, 0, tzinfo=utc), poll([(d1, 300, 10.5)])),
        (4, 4, dt.datetime(2024, 3, 5, 3, 0, tzinfo=utc), poll([(d1, 300, 10.5), (d2, 50, 11.0), (d2, 60, 12.0)])),
    ]
    responses = spark.createDataFrame(
        [(rid, run, "0088", MONTH, 1, 200, ts, body) for rid, run, ts, body in fetches] + [(1, 1, "0088", MONTH, 1, 200, fetches[0][2], fetches[0][3])],
        EXCHANGE_RESPONSES,
    )
    runs = spark.createDataFrame(
        [(run, "poll", ts, ts, MONTH, MONTH, ["0088"]) for _, run, ts, _ in fetches], LOAD_RUNS
    )
    log = {(r["trade_date"], r["version"]): r for r in intraday_restatement_log(responses, runs).collect()}
    # Day 1 was seen by four polls; the copy of the first landing counts once.
    assert sorted(v for d, v in log if d == d1) == [1, 2, 3, 4]
    assert log[(d1, 1)]["changed"] == [] and log[(d1, 1)]["prev_shares"] is None
    assert log[(d1, 2)]["changed"] == ["shares", "close"] and log[(d1, 2)]["prev_shares"] == 100
    # 09:00 UTC is after the 05:30 UTC close: a restatement of shares after the close.
    assert log[(d1, 3)]["after_close"] and log[(d1, 3)]["restated_after_close"] and log[(d1, 3)]["changed"] == ["shares"]
    assert log[(d1, 4)]["changed"] == [] and log[(d1, 4)]["is_final"] and not log[(d1, 3)]["is_final"]
    # Within one body a date seen twice keeps its first row.
    assert log[(d2, 1)]["shares"] == 50 and [v for d, v in log if d == d2] == [1]
