"""Streams: the final state equals the batch load, late re-fetches re-merge, restarts do not duplicate.

The landed files below are written by the test from invented rows.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from marketsignals.operators.signals import full_signal_scan
from marketsignals.plans import load as L
from marketsignals.schemas import EXCHANGE_RESPONSES
from marketsignals.streaming.ingest import (
    BarTableUpdater,
    FetchHealthUpdater,
    LatestPollsUpdater,
    run_fetch_health,
    run_streaming_ingest,
)
from marketsignals.streaming.sources import BatchResults, response_stream

from .series import bars_frame
from .test_loads import month_body

T0 = dt.datetime(2024, 3, 5, 1, 0, tzinfo=dt.timezone.utc)


def days(year, month):
    out = []
    for d in range(1, 32):
        try:
            x = dt.date(year, month, d)
        except ValueError:
            break
        if x.weekday() < 5:
            out.append(x)
    return out


def batches(spark):
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    first = [
        (1, 1, "2330", jan, 1, 200, T0, month_body(jan, days(2024, 1), 100.0)),
        (2, 1, "2330", feb, 1, 200, T0, month_body(feb, days(2024, 2)[:10], 120.0)),
        (3, 1, "1101", jan, 1, 503, T0, "<html>busy</html>"),
    ]
    # A later re-fetch of February restating every value, an exact repeat, and a late January for 1101.
    second = [
        (4, 2, "2330", feb, 1, 200, T0 + dt.timedelta(days=20), month_body(feb, days(2024, 2), 90.0)),
        (1, 1, "2330", jan, 1, 200, T0, month_body(jan, days(2024, 1), 100.0)),
        (5, 2, "1101", jan, 2, 200, T0 + dt.timedelta(days=21), month_body(jan, days(2024, 1), 40.0)),
    ]
    return [spark.createDataFrame(b, EXCHANGE_RESPONSES) for b in (first, second)]


def rows_of(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


def test_stream_equals_batch_and_restart_is_idempotent(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = batches(spark)
    stored = bars_frame(spark, [50 + i for i in range(40)], "2330", trends=["UP"] * 40)
    first.coalesce(1).write.parquet(f"{landing}/part=1")
    bars1, _ = run_streaming_ingest(spark, response_stream(spark, landing, max_files_per_trigger=1), stored, work, with_signals=True)
    assert bars1.count() > 0
    second.coalesce(1).write.parquet(f"{landing}/part=2")
    bars2, signals2 = run_streaming_ingest(spark, response_stream(spark, landing, max_files_per_trigger=1), stored, work, with_signals=True)
    everything = first.unionByName(second)
    batch = L.reload_range(stored, everything, None, None)
    assert rows_of(bars2) == rows_of(batch)
    assert rows_of(signals2) == rows_of(full_signal_scan(batch))
    # Running again with nothing new changes nothing.
    bars3, _ = run_streaming_ingest(spark, response_stream(spark, landing, max_files_per_trigger=1), stored, work, with_signals=True)
    assert rows_of(bars3) == rows_of(batch)


def test_hourly_health_counts_late_rows_once(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = batches(spark)
    first.coalesce(1).write.parquet(f"{landing}/part=1")
    second.coalesce(1).write.parquet(f"{landing}/part=2")
    result = run_fetch_health(spark, response_stream(spark, landing, max_files_per_trigger=1), work)
    before = rows_of(result)
    counted = {(r["window_start"], r["attempt"]): tuple(r)[2:] for r in result.collect()}
    later = [dt.datetime(2024, 3, 25, 1), dt.datetime(2024, 3, 26, 1)]
    assert counted == {(dt.datetime(2024, 3, 5, 1), 1): (3, 2, 1, 0), (later[0], 1): (1, 1, 0, 0), (later[1], 2): (1, 1, 0, 0)}
    # A replayed batch and one that brings only known rows change nothing.
    updater = FetchHealthUpdater(spark, work)
    updater(second, 1)
    updater(first, 2)
    assert rows_of(updater.counts()) == before


def test_health_of_a_stream_without_rows(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    updater = FetchHealthUpdater(spark, work)
    assert updater.counts().count() == 0
    updater(spark.createDataFrame([], EXCHANGE_RESPONSES), 0)
    assert updater.counts().count() == 0


def test_the_newest_batch_counts_even_without_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    initial = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "symbol string, v int")
    table = BatchResults(spark, f"{root}/table", initial.schema, ["symbol"])
    current = lambda: sorted(tuple(r) for r in table.current(initial).collect())
    one = lambda *rows: spark.createDataFrame(rows, initial.schema)
    assert current() == [("A", 1), ("B", 2), ("C", 3)] and table.current().count() == 0
    table.add(one(("A", 10), ("A", 11)), one(("A", 0)), 0)
    table.add(one(("A", 20)), one(("A", 0), ("D", 0)), 1)
    assert current() == [("A", 20), ("B", 2), ("C", 3)]
    # A batch that is run again counts once, and one that empties a key leaves no older rows.
    table.add(one(("A", 20)), one(("A", 0)), 1)
    table.add(one(), one(("B", 0)), 2)
    assert current() == [("A", 20), ("C", 3)]
    assert sorted(tuple(r) for r in table.current().collect()) == [("A", 20)]


def test_a_batch_may_run_again_after_it_was_stopped(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = batches(spark)
    stored = bars_frame(spark, [50 + i for i in range(40)], "2330", trends=["UP"] * 40)
    updater = BarTableUpdater(spark, stored, work, with_signals=True)
    updater(first, 0)
    withdrawn = updater.results()[1].count()
    for _ in range(2):
        updater(second, 1)
    batch = L.reload_range(stored, first.unionByName(second), None, None)
    bars, signals = updater.results()
    assert rows_of(bars) == rows_of(batch) and rows_of(signals) == rows_of(full_signal_scan(batch))
    assert withdrawn != signals.count()


def test_latest_polls_follow_fetch_times(spark):
    feb = dt.date(2024, 2, 1)
    polled = lambda rid, run, hour, price, status=200: (
        rid, run, "0088", feb, 1, status, T0 + dt.timedelta(hours=hour), month_body(feb, days(2024, 2)[:2], price)
    )
    first = [polled(1, 7, 0, 10.0), polled(2, 7, 5, 30.0), polled(3, 8, 9, 90.0), polled(4, 7, 6, 95.0, status=500)]
    second = [polled(2, 7, 5, 30.0), polled(5, 7, 3, 20.0)]
    runs = spark.createDataFrame([(7,)], "run_id long")
    updater = LatestPollsUpdater(spark, runs, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert updater.results().count() == 0
    for batch_id, rows in enumerate([first, second, second, []]):
        updater(spark.createDataFrame(rows, EXCHANGE_RESPONSES), batch_id)
    found = updater.results().orderBy("trade_date").collect()
    newest = spark.createDataFrame([first[1]], EXCHANGE_RESPONSES)
    closes = [r["close"] for r in L.landed_bars(newest)[0].orderBy("trade_date").collect()]
    assert [(r["trade_date"], r["close"], r["versions"]) for r in found] == list(zip(days(2024, 2)[:2], closes, [3, 3], strict=True))
    assert {r["last_fetched_at"] for r in found} == {dt.datetime(2024, 3, 5, 6)}


def test_bodies_are_parsed_as_they_land_and_rejects_keep_their_texts(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jan = dt.date(2024, 1, 1)
    # A made-up body whose second date does not exist.
    body = month_body(jan, days(2024, 1)[:2], 100.0).replace("113/01/02", "113/02/30")
    updater = BarTableUpdater(spark, bars_frame(spark, [50], "2330"), work)
    updater(spark.createDataFrame([(1, 1, "1101", jan, 1, 200, T0, body)], EXCHANGE_RESPONSES), 0)
    assert "body" not in spark.read.parquet(updater.landed_path).columns
    rejected = updater.rejects.current().collect()
    assert [(r["symbol"], r["c0"], r["reason"]) for r in rejected] == [("1101", "113/02/30", "bad_date")]
    assert updater.results()[0].where("symbol = '1101'").count() == 1
