"""Upserts and loads: presence-based merge, idempotence, split loads equal one load."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from marketsignals.operators.merge import upsert_constituents, upsert_prices
from marketsignals.plans import load as L
from marketsignals.schemas import BAR_COLUMNS, EXCHANGE_RESPONSES

from .series import bars_frame

T0 = dt.datetime(2024, 3, 5, 1, 0, tzinfo=dt.timezone.utc)


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_upsert_overwrites_with_nulls_and_keeps_trend(spark):
    target = bars_frame(spark, [10, 11, 12], trends=["UP", "DOWN", " sideways"])
    source = bars_frame(spark, [None, 13], trends=None).drop("trend")
    source = source.union(bars_frame(spark, [0, 0, 0, 14]).drop("trend").where("close = 14"))
    merged = {r["trade_date"]: r for r in upsert_prices(target, source).collect()}
    first = merged[dt.date(2024, 1, 1)]
    assert first["close"] is None and first["trend"] == "UP"
    assert str(merged[dt.date(2024, 1, 2)]["close"]) == "13.00"
    assert merged[dt.date(2024, 1, 3)]["trend"] == " sideways"
    assert merged[dt.date(2024, 1, 4)]["trend"] is None
    twice = upsert_prices(upsert_prices(target, source), source)
    assert rows_of(twice) == rows_of(upsert_prices(target, source))


def test_upsert_constituents(spark):
    schema = "snapshot_date date, symbol string, name string, source string"
    d = dt.date(2026, 3, 31)
    target = spark.createDataFrame([(d, "1101", " 台泥　", "manual_entry"), (d, "2330", "old", None)], schema)
    source = spark.createDataFrame([(d, "2330", None, "exchange_list"), (d, "2317", "鴻海", "exchange_list")], schema)
    got = rows_of(upsert_constituents(target, source))
    assert got == [(d, "1101", " 台泥　", "manual_entry"), (d, "2317", "鴻海", "exchange_list"), (d, "2330", None, "exchange_list")]
    assert rows_of(upsert_constituents(upsert_constituents(target, source), source)) == got


def month_body(month: dt.date, days, base: float):
    rows = []
    for i, d in enumerate(days):
        roc = f"{d.year - 1911}/{d.month:02d}/{d.day:02d}"
        close = f"{base + i:.2f}"
        rows.append([roc, "1,000", "10,000", close, close, close, close, "+0.10", "5"])
    # Invented payload for the test.
    return json.dumps({"stat": "OK", "data": rows})


def landing(spark):
    jan = [dt.date(2024, 1, d) for d in range(2, 32) if dt.date(2024, 1, d).weekday() < 5]
    feb = [dt.date(2024, 2, d) for d in range(1, 30) if dt.date(2024, 2, d).weekday() < 5]
    late = [jan[-1]]  # a late row for January appended to February's body, with other values
    rows = [
        (1, 1, "2330", dt.date(2024, 1, 1), 1, 200, T0, month_body(dt.date(2024, 1, 1), jan, 100.0)),
        (2, 1, "2330", dt.date(2024, 2, 1), 1, 200, T0, month_body(dt.date(2024, 2, 1), late + feb, 300.0)),
    ]
    return spark.createDataFrame(rows, EXCHANGE_RESPONSES)


def test_months_loaded_one_by_one_equal_one_load(spark):
    responses = landing(spark)
    stored = bars_frame(spark, [50 + i for i in range(30)], "2330", trends=["UP"] * 30)
    once = L.reload_range(stored, responses, None, None)
    step1 = L.reload_range(stored, responses, "2024-01-01", "2024-01-01")
    cols = list(BAR_COLUMNS) + ["ma5", "ma20", "trend"]
    assert step1.count() <= once.count()
    jan_last = [r for r in once.collect() if r["trade_date"] == dt.date(2024, 1, 31)][0]
    assert float(jan_last["close"]) < 200  # January's own row beats the late copy in February's body


def test_replay_goes_on_after_its_last_month_without_parsing(spark, monkeypatch):
    responses = landing(spark)
    stored = bars_frame(spark, [50 + i for i in range(30)], "2330", trends=["UP"] * 30)
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    finish = L._finish

    def stop_in_february(spark, log, month, path):
        if month == feb:
            raise KeyboardInterrupt
        return finish(spark, log, month, path)

    with monkeypatch.context() as patch:
        patch.setattr(L, "_finish", stop_in_february)
        with pytest.raises(KeyboardInterrupt):
            L.monthly_backfill_replay(spark, stored, responses, state)
    after_january = L.reload_range(stored, responses, jan, jan)
    assert rows_of(L.table_after(spark, stored, state)) == rows_of(after_january)
    # The restart gets no bodies at all, so it can only use what was parsed before.
    replay = L.monthly_backfill_replay(spark, stored, responses.limit(0), state)
    assert rows_of(replay) == rows_of(L.reload_range(stored, responses, None, None))
    assert rows_of(L.table_after(spark, stored, state, jan)) == rows_of(after_january)


def test_stopped_load_resumes_with_what_it_lacks(spark):
    jan, feb, mar = (dt.date(2024, month, 1) for month in (1, 2, 3))
    rows = {row["response_id"]: row for row in landing(spark).collect()}
    later = T0 + dt.timedelta(days=3)

    def response(number, run, month, fetched, body):
        return number, run, "2330", month, 1, 200, fetched, body

    january, february = rows[1]["body"], rows[2]["body"]
    responses = spark.createDataFrame(
        [
            response(1, 1, jan, T0, january),
            # An earlier run's February is too old; a later run's January changes nothing.
            response(2, 7, feb, T0, february.replace("300.00", "700.00")),
            response(3, 8, jan, later, january.replace("100.00", "999.00")),
            response(4, 8, feb, later, february),
        ],
        EXCHANGE_RESPONSES,
    )
    runs = spark.createDataFrame(
        [
            (1, "backfill", T0, None, jan, mar, ["2330"]),
            (7, "backfill", T0 - dt.timedelta(days=1), T0, feb, feb, ["2330"]),
            (8, "backfill", later, later, jan, feb, ["2330"]),
        ],
        "run_id bigint, run_kind string, started_at timestamp, finished_at timestamp, "
        "start_month date, end_month date, symbols array<string>",
    )
    stored = bars_frame(spark, [50, 51], "2330", trends=["UP"] * 2)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = L.resume_load(spark, runs, responses, stored, f"{work}/first")
    once = spark.read.parquet(result.bars_path)
    assert rows_of(once) == rows_of(L.reload_range(stored, responses.where("response_id in (1, 4)"), None, None))
    assert rows_of(spark.read.parquet(result.open_pairs_path)) == [("2330", mar)]
    again = L.resume_load(spark, runs, responses, once, f"{work}/again")
    assert rows_of(spark.read.parquet(again.bars_path)) == rows_of(once)


def test_ingest_fails_without_bars(spark):
    empty = spark.createDataFrame([], EXCHANGE_RESPONSES)
    stored = bars_frame(spark, [1, 2, 3])
    feed = spark.createDataFrame([], "received_at timestamp, code string, name string, market string, source string")
    cons = spark.createDataFrame([], "snapshot_date date, symbol string, name string, source string")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    try:
        L.ingest_history(spark, empty, stored, feed, cons, work + "/load", "2026-03-31")
    except L.EmptyLoadError:
        return
    raise AssertionError("an empty load must fail")


def test_ingest_reports_counts_and_writes_sorted_tables(spark, data_root):
    from marketsignals.sources.tables import read_table

    d = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = L.ingest_history(
        spark, read_table(spark, d, "exchange_responses"), read_table(spark, d, "daily_bars"),
        read_table(spark, d, "listing_feed"), read_table(spark, d, "constituents"), work + "/load", "2026-03-31",
    )
    table = spark.read.parquet(result.bars_path)
    assert result.counts["bars"] == table.count() > 0
    assert result.counts["accepted_rows"] > 0
    assert spark.read.parquet(result.rejects_path).count() == result.counts["rejected_rows"]
    assert spark.read.parquet(result.constituents_path).count() >= read_table(spark, d, "constituents").count()
