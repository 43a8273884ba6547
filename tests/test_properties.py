"""Properties: appending rows never changes earlier results, partitioning never matters, tables round-trip."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from decimal import Decimal

import pytest

from marketsignals.operators import bars as B
from marketsignals.operators import responses as RS
from marketsignals.operators import signals as S
from marketsignals.schemas import EXCHANGE_RESPONSES
from marketsignals.schemas import DAILY_PRICES
from marketsignals.sources.tables import create_tables, read_bars


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_appending_rows_keeps_earlier_signals(spark, data_root):
    bars = read_bars(spark, f"{data_root}/sf0.01")
    cut = dt.date(2024, 6, 30)
    early = S.full_signal_scan(bars.where(bars.trade_date <= cut))
    full = S.full_signal_scan(bars).where(f"signal_date <= DATE'{cut}'")
    assert rows_of(early) == rows_of(full)


def test_partitioning_does_not_matter(spark, data_root):
    bars = read_bars(spark, f"{data_root}/odd")
    base = rows_of(S.full_signal_scan(bars))
    assert rows_of(S.full_signal_scan(bars.repartition(7, "trade_date"))) == base
    assert rows_of(S.rule1_and_5(bars.coalesce(1))) == rows_of(S.rule1_and_5(bars))


def test_tables_round_trip(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = create_tables(spark, root)
    assert spark.read.parquet(paths["daily_prices"]).schema == DAILY_PRICES
    with pytest.raises(Exception):
        create_tables(spark, root)
    create_tables(spark, root, reset=True)
    assert spark.read.parquet(paths["constituents"]).count() == 0


def test_strict_cleaning_raises(spark):
    # Invented payload for the test: one row with an impossible date.
    body = json.dumps({"stat": "OK", "data": [["112/02/29", "1", "1", "1", "1", "1", "1", "0", "1"]]})
    t = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    r = spark.createDataFrame([(1, 1, "2330", dt.date(2023, 2, 1), 1, 200, t, body)], EXCHANGE_RESPONSES)
    bars, rejects = B.clean_bars(RS.flatten_payloads(r))
    assert bars.count() == 0 and rejects.count() == 1
    with pytest.raises(B.RejectedRowsError):
        B.clean_bars(RS.flatten_payloads(r), strict=True)


def test_symbol_list_as_dataframe(spark, data_root):
    bars = read_bars(spark, f"{data_root}/sf0.01")
    wanted = spark.createDataFrame([("0088",), ("1101",), ("0088",), ("9999",)], "symbol string")
    by_list = S.rule1_and_5(bars, symbols=["0088", "1101", "9999"])
    by_frame = S.rule1_and_5(bars, symbols=wanted)
    assert rows_of(by_list) == rows_of(by_frame)


def test_trend_rows_report(spark):
    from marketsignals.operators.reports import trend_rows_report

    rows = spark.createDataFrame(
        [("2330", dt.date(2024, 1, 2), Decimal("1234.5"), None, 1), ("2330", dt.date(2024, 1, 1), None, "UP", 2)],
        "symbol string, trade_date date, ma_value decimal(10,2), trend string, rank int",
    )
    lines = sorted(r["line"] for r in trend_rows_report(rows).collect())
    assert lines == ["2024-01-01 | 2330 | MA: NULL | 趨勢: UP", "2024-01-02 | 2330 | MA: 1234.50 | 趨勢: NULL"]
