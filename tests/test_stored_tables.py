"""Stored bars, averages, trend rows and universe snapshots on made-up rows with given results."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketsignals.operators import bars, indicators, responses, trend, universe
from marketsignals.sources.tables import write_series

from .series import bars_frame, day
from .test_payloads import FEB, MAR, ROW, body
from .test_payloads import responses as landed

RISING = [100 + i for i in range(8)]


def test_only_chosen_symbols_get_new_trends(spark):
    # The average of 5 is first defined on the fifth row, and its trend needs five of them.
    chosen = bars_frame(spark, [*RISING[:6], None, *RISING], "A", trends=["DOWN"] * 15)
    other = bars_frame(spark, RISING, "B", trends=[" up ", "上漲趨勢", "", None, "x", "UP\t", "down", "DOWN"])
    table = chosen.unionByName(other)
    found = trend.update_trend(table, ["A", None, "missing"], ma="ma5", lookback=3, decision=2)
    rows = {(r["symbol"], r["trade_date"]): r for r in found.collect()}
    assert [rows["B", day(i)]["trend"] for i in range(8)] == [" up ", "上漲趨勢", "", None, "x", "UP\t", "down", "DOWN"]
    got = [rows["A", day(i)]["trend"] for i in range(15)]
    # Without an average there is no trend: rows 0 to 3, and the five rows whose window holds the missing close.
    assert [i for i, label in enumerate(got) if label is None] == [0, 1, 2, 3, 6, 7, 8, 9, 10]
    assert got[13:] == ["UP", "UP"] and got[4] == "SIDEWAYS"
    before = {(r["symbol"], r["trade_date"]): tuple(r)[:-1] for r in table.collect()}
    assert {key: tuple(r)[:-1] for key, r in rows.items()} == before
    with pytest.raises(ValueError, match="non-empty"):
        trend.update_trend(table, [None])


def test_snapshot_takes_the_latest_name_of_the_day(spark):
    last = dt.datetime(2026, 3, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
    messages = [
        (last, " 1101.TW", "Asia"), (last, "1101", "Bay "), (last - dt.timedelta(days=1), "1101", "Old"),
        (last, "1102", " 　"), (last - dt.timedelta(hours=1), "1102", "Named before"),
        (last, "1103", "Kept"), (last + dt.timedelta(seconds=1), "1103", "Next day"),
        (last + dt.timedelta(seconds=1), "1104", "Next day"), (last, ".TW", "No code"),
    ]
    feed = spark.createDataFrame(messages, "received_at timestamp, code string, name string")
    rows = universe.universe_snapshot(feed, "2026-03-31", source="manual_entry").orderBy("symbol").collect()
    assert [(r["symbol"], r["name"]) for r in rows] == [("1101", "Bay"), ("1102", None), ("1103", "Kept")]
    assert {(r["snapshot_date"], r["source"]) for r in rows} == {(dt.date(2026, 3, 31), "manual_entry")}


def test_changes_and_universe_between_snapshots(spark):
    first, second = dt.date(2025, 3, 31), dt.date(2025, 6, 30)
    members = [
        (first, "1101", "Asia "), (first, "1102", "Bay"), (first, "1103", "Cay"), (first, " 1104", None),
        (second, "1101", "　Asia"), (second, "1103", "Cape"), (second, "1104", " "), (second, "1105", "Dee"),
    ]
    table = spark.createDataFrame(members, "snapshot_date date, symbol string, name string").withColumn("source", F.lit("s"))
    changes = {tuple(r) for r in universe.constituent_changes(table).collect()}
    assert changes == {
        (second, "1102", "removed", "Bay", None), (second, "1103", "renamed", "Cay", "Cape"), (second, "1105", "added", None, "Dee"),
    }
    on = lambda date: sorted(r["symbol"] for r in universe.universe_as_of(table, date).collect())
    assert on("2025-03-30") == [] and on("2025-06-29") == ["1101", "1102", "1103", "1104"]
    assert on("2025-06-30") == on("2026-01-01") == ["1101", "1103", "1104", "1105"]


LABELS = {
    " up\t": "UP", "Down": "DOWN", "SIDEWAYS　": "SIDEWAYS", "上漲趨勢": "UP", " 下跌趨勢": "DOWN", "盤整整理": "SIDEWAYS",
    "": None, "rising": None, None: None,
}


def test_stored_rows_take_the_storage_types_and_labels(spark):
    rows = [(f" {i}　", "2024-02-29", "123456789.5", "12", label) for i, label in enumerate(LABELS)]
    rows.append(("x", "2023-02-29", "1.005", "9223372036854775808", "UP"))
    raw = spark.createDataFrame(rows, "symbol string, trade_date string, close string, shares string, trend string")
    for name in ("turnover", "open", "high", "low", "change", "trades"):
        raw = raw.withColumn(name, F.lit("7.25"))
    found = bars.conform_schema(raw)
    assert dict(found.dtypes)["close"] == "decimal(10,2)" and dict(found.dtypes)["shares"] == "bigint"
    rows = {r["symbol"]: r for r in found.collect()}
    assert [rows[str(i)]["trend"] for i in range(len(LABELS))] == list(LABELS.values())
    assert rows["0"]["trade_date"] == dt.date(2024, 2, 29) and rows["0"]["turnover"] == Decimal("7.25")
    # Too large for a price, a date that does not exist and a count beyond 64 bits.
    assert rows["0"]["close"] is None and rows["x"]["trade_date"] is None and rows["x"]["shares"] is None


def test_batches_keep_a_day_that_two_months_hold(spark):
    late = [*ROW[:6], "99.00", *ROW[7:]]
    cells = responses.flatten_payloads(landed(spark, [
        (1, 1, "2330", FEB, 1, 200, body([ROW])),
        (2, 1, "2330", MAR, 1, 200, body([late, ["113/02/30", *ROW[1:]]])),
        (3, 1, "1101", FEB, 1, 200, body([])),
    ]))
    rows = bars.union_batches(cells).orderBy("month").collect()
    assert [(r["trade_date"], r["close"], r["month"], r["position"]) for r in rows] == [
        (dt.date(2024, 2, 29), Decimal("101.50"), FEB, 0), (dt.date(2024, 2, 29), Decimal("99.00"), MAR, 0),
    ]


def test_latest_rows_jump_over_gaps_in_the_average(spark):
    # Row 7 has no close, so averages of 5 exist on rows 4 to 6 and 12 to 13 only.
    table = bars_frame(spark, [*range(10, 17), None, *range(20, 26)], "A", trends=[None] * 12 + [" 上漲趨勢", "odd"])
    table = table.unionByName(bars_frame(spark, [1, 2, 3, 4, 5], "B")).unionByName(bars_frame(spark, [1, 2], "C"))
    window = sorted((r["symbol"], r["rank"], r["trade_date"], r["ma_value"]) for r in trend.latest_window(table, "ma5", 4).collect())
    assert window == [
        ("A", 1, day(5), Decimal("13.00")), ("A", 2, day(6), Decimal("14.00")),
        ("A", 3, day(12), Decimal("22.00")), ("A", 4, day(13), Decimal("23.00")), ("B", 1, day(4), Decimal("3.00")),
    ]
    newest = sorted((r["symbol"], r["rank"], r["trade_date"], r["trend"]) for r in trend.latest_trend_rows(table, "ma5", 3).collect())
    assert newest == [("A", 1, day(13), None), ("A", 2, day(12), "UP"), ("A", 3, day(6), None), ("B", 1, day(4), None)]


def test_series_files_are_written_in_order(spark, tmp_path):
    table = bars_frame(spark, range(1, 40), "B").unionByName(bars_frame(spark, range(1, 30), "A")).repartition(7)
    write_series(table, f"{tmp_path}/series")
    seen, owners = 0, {}
    for path in glob.glob(f"{tmp_path}/series/*.parquet"):
        rows = [(r["symbol"], r["trade_date"]) for r in pq.read_table(path, columns=["symbol", "trade_date"]).to_pylist()]
        assert rows == sorted(rows)
        seen += len(rows)
        for symbol, _ in rows:
            assert owners.setdefault(symbol, path) == path
    assert seen == 68


def test_sides_are_strict_and_missing_averages_left_out(spark):
    rows = [(1, "5.01", "5.00"), (2, "5.00", "5.00"), (3, "4.99", "5.00"), (4, None, "5.00"), (5, "5.00", None)]
    made = [("A", day(i), close and Decimal(close), ma and Decimal(ma)) for i, close, ma in rows]
    table = spark.createDataFrame(made, "symbol string, trade_date date, close decimal(10,2), ma20 decimal(10,2)")
    flags = indicators.side_flags(table).orderBy("trade_date").collect()
    assert [(r["above"], r["below"]) for r in flags] == [(1, 0), (0, 0), (0, 1), (0, 0), (0, 0)]
    assert sorted(r["trade_date"] for r in indicators.select_ma(table).collect()) == [day(i) for i in range(1, 5)]
    with pytest.raises(ValueError, match="ma"):
        indicators.select_ma(table, "ma7")
