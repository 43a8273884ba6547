"""Trend legs in hindsight: where a price series really turned, and how late its trend labels noticed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ..schemas import DOWN, SIDEWAYS, UP
from .trend import computed_trend

MIN_BARS = 5
PENALTY = 0.05
LEGS = "symbol string, leg_start date, leg_end date, leg_bars int, growth double, labelled_after int"


def split_series(values: np.ndarray, penalty: float, least: int = MIN_BARS) -> list[tuple[int, int, float]]:
    """The cheapest split of a series into straight legs, as (start, end, slope), end excluded.

    A leg costs the squared distances from its least-squares line, plus
    ``penalty``. The best split up to each place is found from those before it.
    Costs of neighbouring legs never add up to more than that of one leg over
    both, so a start that already costs more than a split further on is dropped.
    """
    n = len(values)
    if n < least:
        return []
    y = values - values.mean()
    sums = [np.append(0.0, np.cumsum(v)) for v in (y, y * y, y * np.arange(n))]

    def lines(starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Squared error and slope of the line from each start to ``end``."""
        total, squares, moment = (s[end] - s[starts] for s in sums)
        bars = end - starts
        across = moment - total * (starts + end - 1) / 2
        spread = bars * (bars.astype(float) ** 2 - 1) / 12
        return np.maximum(squares - total**2 / bars - across**2 / spread, 0), across / spread

    best, start_of = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0.0
    starts, last_end = np.array([0]), np.full(n + 1, n + least)
    for end in range(least, n + 1):
        if end >= 2 * least:
            starts = np.append(starts, end - least)
        starts = starts[last_end[starts] >= end]
        costs = best[starts] + lines(starts, end)[0]
        cheapest = int(np.argmin(costs))
        best[end], start_of[end] = costs[cheapest] + penalty, starts[cheapest]
        # From here on such a start loses to one at ``end``, which legs can use ``least`` bars later.
        losing = starts[costs > best[end] + 1e-9]
        last_end[losing] = np.minimum(last_end[losing], end + least - 1)
    legs, end = [], n
    while end:
        start = int(start_of[end])
        legs.append((start, end, float(lines(np.array([start]), end)[1][0])))
        end = start
    return legs[::-1]


def price_change_points(bars: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """One row per leg of every symbol's log prices, split where that fits best.

    ``growth`` is what the leg's line multiplies the price by from its first bar to
    its last. ``labelled_after`` counts the bars before the first whose computed
    trend label agrees with it, NULL if none does. Bars without a price above 0
    are passed over; symbols with fewer than five others are left out. A series
    has a row for each trading day at most and is split in one piece.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    priced = computed_trend(bars).where("close > 0").selectExpr("symbol", "trade_date", "cast(close as double) close", "trend")

    def of_symbol(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("trade_date")
        days, labels = series["trade_date"].to_list(), series["trend"].to_numpy()
        rows = []
        for start, end, slope in split_series(np.log(series["close"].to_numpy()), penalty):
            growth = float(np.exp(slope * (end - start - 1)))
            label = SIDEWAYS if abs(growth - 1) <= 1e-9 else UP if growth > 1 else DOWN
            agreeing = np.flatnonzero(labels[start:end] == label)
            after = int(agreeing[0]) if len(agreeing) else None
            rows.append((series["symbol"].iloc[0], days[start], days[end - 1], end - start, growth, after))
        found = pd.DataFrame(rows, columns=["symbol", "leg_start", "leg_end", "leg_bars", "growth", "labelled_after"])
        return found.astype({"labelled_after": "Int32"})

    return priced.groupBy("symbol").applyInPandas(of_symbol, LEGS)
