"""Momentum indicators, period bars, portfolio curves and price legs against plain loops over invented prices."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from marketsignals.operators import charts, legs, trend

from .series import bars_frame, day
from .test_backtest import averages

COLUMNS = (
    "trade_date date, symbol string, shares bigint, turnover decimal(20,2), open decimal(10,2), high decimal(10,2), "
    "low decimal(10,2), close decimal(10,2), change decimal(10,2), trades bigint, trend string"
)


def made_bars(seed: int, symbol: str, rows: int, missing: float = 0.05) -> list[tuple]:
    chance, price, out = random.Random(seed), 500, []
    for i in range(rows):
        price = max(50, price + chance.randint(-9, 9))
        four = [Decimal(p) / 100 for p in (price + chance.randint(-5, 5), price + 7, price - 7, price)]
        four = [None if chance.random() < missing else p for p in four]
        out.append((day(i), symbol, chance.randint(0, 99), Decimal(chance.randint(0, 9999)) / 100, *four, None, i, None))
    return out


def plain_momentum(bars: list[tuple]) -> list[tuple]:
    bars = [b for b in bars if None not in b[5:8]]
    highs, lows, closes = ([float(b[i]) for b in bars] for i in (5, 6, 7))
    k = d = 50.0
    fast = slow = signal = rise = fall = None
    out = []
    for n, close in enumerate(closes, 1):
        row = [None] * 5
        if n >= 9:
            top, bottom = max(highs[n - 9 : n]), min(lows[n - 9 : n])
            k += ((100 * (close - bottom) / (top - bottom) if top > bottom else 50.0) - k) / 3
            d += (k - d) / 3
            row[:2] = k, d
        moves = [b - a for a, b in zip(closes[:n], closes[1:n], strict=False)]
        if n == 15:
            rise, fall = sum(m for m in moves if m > 0) / 14, -sum(m for m in moves if m < 0) / 14
        elif n > 15:
            rise, fall = rise + (max(moves[-1], 0) - rise) / 14, fall + (max(-moves[-1], 0) - fall) / 14
        if n >= 15:
            row[2] = 100 * rise / (rise + fall) if rise + fall else 50.0
        fast = close if fast is None else fast + (close - fast) * 2 / 13
        slow = close if slow is None else slow + (close - slow) * 2 / 27
        if n >= 26:
            signal = fast - slow if signal is None else signal + (fast - slow - signal) / 5
            row[3:] = fast - slow, signal
        out.append((bars[n - 1][0], row))
    return out


def test_momentum_indicators(spark):
    series = {"A": made_bars(1, "A", 90), "B": made_bars(2, "B", 8, 0), "C": [(*b[:4], *[Decimal(5)] * 4, *b[8:]) for b in made_bars(3, "C", 30)]}
    table = spark.createDataFrame([b for bars in series.values() for b in bars], COLUMNS).repartition(3)
    found = defaultdict(list)
    for row in charts.momentum_indicators(table).orderBy("symbol", "trade_date").collect():
        found[row["symbol"]].append((row["trade_date"], list(row)[2:]))
    for symbol, bars in series.items():
        expected = plain_momentum(bars)
        assert [date for date, _ in found[symbol]] == [date for date, _ in expected]
        for (_, got), (_, want) in zip(found[symbol], expected, strict=True):
            assert [v is None for v in got] == [v is None for v in want]
            assert [v or 0 for v in got] == pytest.approx([v or 0 for v in want], abs=6e-5)
    assert found["C"][-1][1] == [50, 50, 50, 0, 0]


def test_weekly_and_monthly_bars(spark):
    series = {symbol: made_bars(seed, symbol, 70, 0.4) for seed, symbol in enumerate("AB")}
    rows = charts.period_bars(spark.createDataFrame([b for bars in series.values() for b in bars], COLUMNS)).collect()
    found = {(r["symbol"], r["period_kind"], r["period_start"]): r for r in rows}
    periods = defaultdict(list)
    for symbol, bars in series.items():
        for bar in bars:
            periods[symbol, "month", bar[0].replace(day=1)].append(bar)
            periods[symbol, "week", bar[0] - dt.timedelta(days=bar[0].weekday())].append(bar)
    assert found.keys() == periods.keys()
    closes = defaultdict(list)
    for key in sorted(periods):
        bars, row = periods[key], found[key]
        given = lambda i, bars=bars: [b[i] for b in bars if b[i] is not None] or [None]
        assert (row["open"], row["high"], row["low"], row["close"]) == (given(4)[0], max(given(5)), min(given(6)), given(7)[-1])
        assert (row["shares"], row["turnover"], row["trades"]) == tuple(sum(given(i)) for i in (2, 3, 9))
        before = [c for c in closes[key[:2]] if c is not None]
        assert row["change"] == (row["close"] - before[-1] if before and row["close"] is not None else None)
        closes[key[:2]].append(row["close"])
        assert row["ma5"] == averages(closes[key[:2]], 5)[-1]


def line_error(y: np.ndarray) -> float:
    x = np.arange(len(y))
    return float(((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum())


@pytest.mark.parametrize("penalty", [0.001, 0.05, 5.0])
def test_no_other_split_into_legs_is_cheaper(penalty):
    chance = np.random.default_rng(4)
    for n in (4, 5, 9, 10, 45, 80):
        y = np.cumsum(chance.normal(0, 0.05, n)) + np.repeat(chance.normal(0, 0.3, n // 4 + 1), 4)[:n]
        least = [0.0] + [math.inf] * n
        for end in range(5, n + 1):
            least[end] = min(least[start] + line_error(y[start:end]) + penalty for start in (0, *range(5, end - 4)) if start <= end - 5)
        found = legs.split_series(y, penalty)
        if n < 5:
            assert found == []
            continue
        assert [start for start, _, _ in found] == [0, *(end for _, end, _ in found[:-1])] and found[-1][1] == n
        assert min(end - start for start, end, _ in found) >= 5
        assert sum(line_error(y[a:b]) + penalty for a, b, _ in found) == pytest.approx(least[n], abs=1e-9)


def test_legs_tell_when_labels_noticed_them(spark):
    closes = [100 * 1.02**i for i in range(60)]
    closes += [None, 0, *(closes[-1] * 0.97**i for i in range(1, 60))]
    table = bars_frame(spark, closes, "A").unionByName(bars_frame(spark, [10] * 4, "B")).unionByName(bars_frame(spark, [10] * 40, "C"))
    rows = legs.price_change_points(table).orderBy("symbol", "leg_start").collect()
    labels = {(r["symbol"], r["trade_date"]): r["trend"] for r in trend.classify_trend(table).collect()}
    assert [(r["symbol"], r["leg_start"], r["leg_end"], r["leg_bars"]) for r in rows] == [
        ("A", day(0), day(59), 60), ("A", day(62), day(120), 59), ("C", day(0), day(39), 40),
    ]
    assert [r["growth"] for r in rows] == pytest.approx([1.02**59, 0.97**58, 1], rel=1e-3)
    for row, label in zip(rows, ("UP", "DOWN", "SIDEWAYS"), strict=True):
        first = row["leg_start"] + dt.timedelta(days=row["labelled_after"])
        assert labels[row["symbol"], first] == label
        assert all(labels[row["symbol"], day(i)] != label for i in range((row["leg_start"] - day(0)).days, (first - day(0)).days))
    with pytest.raises(ValueError, match="penalty"):
        legs.price_change_points(table, 0)
