"""Table schemas, labels and fixed vocabularies of the daily-price store.

Every job reads and writes these shapes; they mirror the storage types of the
bar table (prices as decimal(10,2), money as decimal(20,2), counts as bigint).
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(10, 2)
MONEY = T.DecimalType(20, 2)

# Moving-average window lengths, in trading rows.
MA_WINDOWS = (5, 10, 20, 60, 120, 240)
MA_COLUMNS = tuple(f"ma{n}" for n in MA_WINDOWS)

# Canonical trend labels.
UP, DOWN, SIDEWAYS = "UP", "DOWN", "SIDEWAYS"

# Legacy trend labels written by the original labelling run (up, down, sideways).
LEGACY_TREND_LABELS = {"上漲趨勢": UP, "下跌趨勢": DOWN, "盤整整理": SIDEWAYS}

# Signal labels of the Granville rules.
BUY_RULE1 = "Buy_Granville1"
BUY_RULE2 = "Buy_Granville2"
BUY_RULE3 = "Buy_Granville3"
BUY_RULE4 = "Buy_Granville4"
SELL_RULE5 = "Sell_Granville5"
SELL_RULE6 = "Sell_Granville6"
SELL_RULE7 = "Sell_Granville7"
SELL_RULE8 = "Sell_Granville8"

# Cell texts the exchange uses for "no value": empty, dash runs, the no-trade
# change marker, ex-rights/ex-dividend words, and null spellings (exact case).
NUMBER_SENTINELS = ("", "--", "---", "----", "X0.00", "除權息", "除息", "除權", "null", "None")

# Spellings of a missing value before storage (compared case-insensitively).
MISSING_SPELLINGS = ("nan", "none", "null")

# Widest symbol, and widest name or source, that the stored tables hold.
SYMBOL_MAX_LENGTH = 10
NAME_MAX_LENGTH = 100

DAILY_BARS = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("shares", T.LongType()),
        T.StructField("turnover", MONEY),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("change", PRICE),
        T.StructField("trades", T.LongType()),
        T.StructField("trend", T.StringType()),
    ]
)

BAR_COLUMNS = tuple(f.name for f in DAILY_BARS.fields if f.name != "trend")

# The stored price table: bars, their six averages and the trend label.
DAILY_PRICES = T.StructType(
    [f for f in DAILY_BARS.fields if f.name != "trend"]
    + [T.StructField(m, PRICE) for m in MA_COLUMNS]
    + [T.StructField("trend", T.StringType())]
)
STORED_COLUMNS = BAR_COLUMNS + MA_COLUMNS + ("trend",)

CONSTITUENTS = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

EXCHANGE_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

LOAD_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_kind", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("start_month", T.DateType()),
        T.StructField("end_month", T.DateType()),
        T.StructField("symbols", T.ArrayType(T.StringType())),
    ]
)

LISTING_FEED = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

def check_ma(ma: str) -> str:
    """Validate a moving-average column name."""
    if ma not in MA_COLUMNS:
        raise ValueError(f"ma must be one of {', '.join(MA_COLUMNS)}; got {ma!r}")
    return ma


def check_trend_parameters(lookback, decision) -> None:
    """Validate lookback L and decision count D (integers, 1 <= D <= L)."""
    for name, value in (("lookback", lookback), ("decision", decision)):
        if isinstance(value, bool) or not isinstance(value, int):
            raise ValueError(f"{name} must be an integer; got {value!r}")
    if not 1 <= decision <= lookback:
        raise ValueError(f"need 1 <= decision <= lookback; got decision={decision}, lookback={lookback}")
