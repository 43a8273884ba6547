"""What chartists read beside daily averages: momentum indicators, and weekly and monthly bars."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .indicators import moving_averages

MOMENTUM = "symbol string, trade_date date, k double, d double, rsi double, macd double, macd_signal double"


def _smoothed(values: np.ndarray, share: float, start: float | None = None) -> np.ndarray:
    """An average that begins at ``start``, or at the first value, and goes ``share`` of the way to each next one."""
    if start is not None:
        return _smoothed(np.append(start, values), share)[1:]
    return pd.Series(values, dtype=float).ewm(alpha=share, adjust=False).mean().to_numpy()


def series_momentum(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> dict[str, np.ndarray]:
    """The indicators of one series of bars, oldest first; NaN where a series is still too short."""
    bars = len(close)
    found = {name: np.full(bars, np.nan) for name in ("k", "d", "rsi", "macd", "macd_signal")}
    if bars >= 9:
        top = np.lib.stride_tricks.sliding_window_view(high, 9).max(axis=1)
        bottom = np.lib.stride_tricks.sliding_window_view(low, 9).min(axis=1)
        span = top - bottom
        position = np.where(span == 0, 50.0, 100 * (close[8:] - bottom) / np.where(span == 0, 1, span))
        found["k"][8:] = _smoothed(position, 1 / 3, 50.0)
        found["d"][8:] = _smoothed(found["k"][8:], 1 / 3, 50.0)
    if bars >= 15:
        change = np.diff(close)
        rise, fall = (
            _smoothed(np.append(moves[:14].mean(), moves[14:]), 1 / 14)
            for moves in (np.maximum(change, 0), np.maximum(-change, 0))
        )
        both = rise + fall
        found["rsi"][14:] = np.where(both == 0, 50.0, 100 * rise / np.where(both == 0, 1, both))
    if bars >= 26:
        found["macd"][25:] = (_smoothed(close, 2 / 13) - _smoothed(close, 2 / 27))[25:]
        found["macd_signal"][25:] = _smoothed(found["macd"][25:], 2 / 10)
    return found


def momentum_indicators(bars: DataFrame) -> DataFrame:
    """Stochastic K and D (9 bars), relative strength (14 moves) and MACD (12, 26 and 9 bars) of every traded bar.

    Each value depends on the one before, which window functions cannot say, so
    every symbol's series is worked on in one piece; it has a row for each
    trading day at most. Bars without high, low or close are passed over.
    """
    prices = ["high", "low", "close"]
    traded = bars.select("symbol", "trade_date", *(F.col(c).cast("double").alias(c) for c in prices)).dropna(subset=prices)

    def of_symbol(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("trade_date")
        found = series_momentum(*(series[c].to_numpy() for c in prices))
        values = {name: pd.Series(v, index=series.index).round(4) for name, v in found.items()}
        return series[["symbol", "trade_date"]].assign(**values)

    found = traded.groupBy("symbol").applyInPandas(of_symbol, MOMENTUM)
    indicators = found.columns[2:]
    return found.select("symbol", "trade_date", *(F.nanvl(c, F.lit(None)).alias(c) for c in indicators))


def period_bars(bars: DataFrame) -> DataFrame:
    """Bars of every calendar month and every week from Monday on, with moving averages over such bars.

    Values that are NULL are passed over: a period opens with its first open and
    closes with its last close, and ``change`` compares with the last close that an
    earlier period of its kind has. Periods without bars are left out.
    """
    periods = F.array(*(F.struct(F.lit(kind).alias("period_kind"), F.trunc("trade_date", kind).alias("period_start")) for kind in ("week", "month")))
    traded_on = lambda price: F.when(F.col(price).isNotNull(), F.col("trade_date"))
    merged = (
        bars.select("*", F.inline(periods))
        .groupBy("symbol", "period_kind", "period_start")
        .agg(
            F.min_by("open", traded_on("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", traded_on("close")).alias("close"),
            *(F.sum(c).alias(c) for c in ("shares", "turnover", "trades")),
        )
    )
    # Averages run over series of one symbol and kind.
    series = merged.select(
        F.struct("symbol", "period_kind").alias("symbol"),
        F.col("period_start").alias("trade_date"),
        *("open", "high", "low", "close", "shares", "turnover", "trades"),
    )
    earlier = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("close") - F.last("close", ignorenulls=True).over(earlier)
    found = moving_averages(series.withColumn("change", change.cast("decimal(11,2)")))
    averages = [c for c in found.columns if c.startswith("ma")]
    return found.select(
        "symbol.symbol",
        "symbol.period_kind",
        F.col("trade_date").alias("period_start"),
        *("open", "high", "low", "close", "change", "shares", "turnover", "trades", *averages),
    )
