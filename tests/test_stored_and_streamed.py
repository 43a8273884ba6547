"""Streams over either table layout, replayed batches, stored tables, gaps and crossovers.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from marketsignals.operators import reports
from marketsignals.operators.indicators import ma_crossovers
from marketsignals.operators.responses import symbol_gap_report
from marketsignals.operators.trend import trend_parameter_sweep
from marketsignals.plans import jobs
from marketsignals.plans import load as L
from marketsignals.schemas import CONSTITUENTS, EXCHANGE_RESPONSES, LOAD_RUNS

from .series import bars_frame
from .test_streaming import T0, batches


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_a_table_of_one_file_or_many(spark, parts):
    data, target = folder(), "exchange_responses.parquet"
    first, second = batches(spark)
    rows = first.unionByName(second)
    if parts == 1:
        rows.toPandas().to_parquet(f"{data}/{target}", coerce_timestamps="us", index=False)
    else:
        rows.repartition(parts).write.parquet(f"{data}/{target}")
    health = jobs.streaming_fetch_health(spark, data)
    assert sum(r["responses"] for r in health.collect()) == 5


def test_zero_prices_give_no_return_and_no_distance(spark):
    bars = bars_frame(spark, [0] * 30, "2330", trends=["UP"] * 30)
    assert all(r["value"] is None for r in reports.approx_ma_distance_quantiles(bars).collect())
    assert reports.signal_outcomes(bars).collect() == []


def test_sweep_lists_settings_without_bars(spark):
    rows = trend_parameter_sweep(bars_frame(spark, [10, 11, 12, 13, 14, 15, 16], "2330")).collect()
    assert len(rows) == 6 * (3 + 5 + 10)
    assert {(r["up_rows"], r["down_rows"], r["sideways_rows"]) for r in rows if r["ma"] == "ma240"} == {(0, 0, 0)}


def test_averages_that_touch_do_not_cross(spark):
    # ma5 stands above ma20 while prices rise, and below after they fall.
    closes = [100 + i for i in range(40)] + [140 - 3 * i for i in range(30)]
    found = ma_crossovers(bars_frame(spark, closes, "2330")).where("short_ma = 'ma5'").collect()
    assert [r["direction"] for r in found] == [-1]
    assert found[0]["short_value"] < found[0]["long_value"]
    assert ma_crossovers(bars_frame(spark, [50] * 80, "2330")).count() == 0


def test_gaps_end_at_usable_and_at_unrequested_months(spark):
    month = [dt.date(2024, m, 1) for m in range(1, 8)]
    runs = spark.createDataFrame(
        [(1, "backfill", T0, None, month[0], month[3], ["0050"]), (2, "backfill", T0, None, month[5], month[6], ["0050"])],
        LOAD_RUNS,
    )
    landed = [
        (1, 1, "0050", month[0], 1, 503, T0, None),
        (1, 1, "0050", month[0], 1, 503, T0, None),
        (2, 1, "0050", month[2], 1, 200, T0, '{"stat": "none"}'),
        (3, 1, "050", month[3], 1, 200, T0, '{"stat": "OK"}'),
    ]
    gaps = symbol_gap_report(runs, spark.createDataFrame(landed, EXCHANGE_RESPONSES)).orderBy("first_month").collect()
    assert [(r["first_month"].month, r["last_month"].month, r["months"], r["attempts"]) for r in gaps] == [
        (1, 2, 2, 1),
        (4, 4, 1, 0),
        (6, 7, 2, 0),
    ]
    assert gaps[0]["last_fetched_at"] is not None and gaps[1]["last_fetched_at"] is None


def test_stored_tables_come_back_as_given(spark):
    day = dt.date(2024, 3, 31)
    members = [(day, "0050", " 元大 ", None), (day, "2330", "", "exchange_list"), (day, "1101", "x" * 101, "manual_entry")]
    bars = bars_frame(spark, [10] * 5, "2330", trends=["上漲趨勢", "", None, "up", "UP"])
    root = folder()
    for _ in range(2):
        tables = L.fill_tables(spark, bars, spark.createDataFrame(members, CONSTITUENTS), root)
    rows = L.stored_rows(spark, tables).orderBy("table_name", "row_date", "symbol").collect()
    assert [(r["symbol"], r["name"], r["source"]) for r in rows[:2]] == [("0050", " 元大 ", None), ("2330", "", "exchange_list")]
    assert [r["trend"] for r in rows[2:]] == ["上漲趨勢", "", None, "up", "UP"]
    assert [r["ma5"] for r in rows[2:]] == [None] * 4 + [Decimal("10.00")]
    assert [tuple(r["limits"]) for r in spark.read.parquet(tables["rejects"]).collect()] == [("name_length",)]
