"""Small series builders for golden cases: one character per trading row, oldest first."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

SIDE_CLOSE = {"+": "101.00", "-": "99.00", "=": "100.00", "x": "100.00"}
TREND = {"U": "UP", "D": "DOWN", "S": "SIDEWAYS", ".": None}
START = dt.date(2024, 1, 1)


def day(i: int) -> dt.date:
    return START + dt.timedelta(days=i)


def series_frame(spark, sides: str, trends: str, symbol: str = "T1"):
    """Rows with close from the side code, ma20 100.00 (NULL for 'x') and the trend label."""
    assert len(sides) == len(trends)
    rows = []
    for i, (s, t) in enumerate(zip(sides, trends)):
        ma = None if s == "x" else Decimal("100.00")
        rows.append((symbol, day(i), Decimal(SIDE_CLOSE[s]), ma, TREND[t]))
    return spark.createDataFrame(rows, "symbol string, trade_date date, close decimal(10,2), ma20 decimal(10,2), trend string")


def bars_frame(spark, closes, symbol: str = "T1", trends=None):
    """Stored bars with the given closes (None for no trade); other values are filler."""
    rows = []
    for i, c in enumerate(closes):
        close = None if c is None else Decimal(str(c)).quantize(Decimal("0.01"))
        trend = None if trends is None else trends[i]
        rows.append((day(i), symbol, 1000, Decimal("1000.00"), close, close, close, close, None, 10, trend))
    return spark.createDataFrame(
        rows,
        "trade_date date, symbol string, shares bigint, turnover decimal(20,2), open decimal(10,2), "
        "high decimal(10,2), low decimal(10,2), close decimal(10,2), change decimal(10,2), trades bigint, trend string",
    )


def signal_rows(df):
    """Signal days as 1-based row numbers, with their label when there is one."""
    out = []
    for r in df.collect():
        n = (r["signal_date"] - START).days + 1
        label = r["buy_or_sell"] if "buy_or_sell" in df.columns else None
        out.append((n, label))
    return sorted(out)
