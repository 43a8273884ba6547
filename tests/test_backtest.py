"""Rules 3, 4, 7 and 8, trades and walk-forward choices against plain loops over invented closes."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from marketsignals.operators.signals import other_granville_rules

from .series import bars_frame, day

SYMBOLS = ("A", "B", "C")
LABELS = ("UP", "DOWN", "SIDEWAYS")


def walk(seed: int, rows: int = 640) -> list[Decimal | None]:
    chance, price, out = random.Random(seed), 3000, []
    for _ in range(rows):
        price = max(100, price + chance.randint(-90, 90) + chance.choice((-40, 0, 40)))
        out.append(None if chance.random() < 0.002 else Decimal(price) / 100)
    return out


SERIES = {symbol: walk(seed) for seed, symbol in enumerate(SYMBOLS)}


def frame(spark, trends=None):
    frames = [bars_frame(spark, closes, symbol, trends and trends[symbol]) for symbol, closes in SERIES.items()]
    return frames[0].union(frames[1]).union(frames[2])


def averages(closes, n):
    out = []
    for i in range(len(closes)):
        last = closes[i - n + 1 : i + 1] if i >= n - 1 else [None]
        out.append(None if None in last else (sum(last) / n).quantize(Decimal("0.01")))
    return out


def labels(ma, lookback, decision):
    """The trend label of every row, from the moves between its last ``lookback`` defined averages."""
    defined = [i for i, m in enumerate(ma) if m is not None]
    out = [None] * len(ma)
    for k, i in enumerate(defined):
        last = [ma[j] for j in defined[max(0, k - lookback + 1) : k + 1]]
        ups = sum(b > a for a, b in zip(last, last[1:]))
        downs = sum(b < a for a, b in zip(last, last[1:]))
        out[i] = "UP" if ups >= decision else "DOWN" if downs >= decision else "SIDEWAYS"
    return out


def scan(closes, ma20, trend):
    """(row, signal) of rules 1, 2, 5 and 6."""
    rows = [i for i in range(len(closes)) if ma20[i] is not None and trend[i] is not None]
    sides = [(closes[i] > ma20[i]) - (closes[i] < ma20[i]) for i in rows]
    found = []
    for k in range(1, len(rows)):
        for sign, turns, one, two, steady in (
            (1, (("DOWN", "SIDEWAYS"), ("SIDEWAYS", "UP")), "Buy_Granville1", "Buy_Granville2", "UP"),
            (-1, (("UP", "SIDEWAYS"), ("SIDEWAYS", "DOWN")), "Sell_Granville5", "Sell_Granville6", "DOWN"),
        ):
            if sides[k] != sign:
                continue
            if sides[max(0, k - 8) : k].count(-sign) >= 6 and (trend[rows[k - 1]], trend[rows[k]]) in turns:
                found.append((rows[k], one))
            for dip in range(1, 6):
                if k >= dip + 2 and trend[rows[k]] == steady:
                    if sides[k - dip - 2 : k + 1] == [sign] + [-sign] * dip + [sign] * 2:
                        found.append((rows[k], two))
    return found


@pytest.mark.parametrize("tolerance,share", [(1, "0.05"), (2, "0.1"), (3, "0.02")])
def test_rules_3_4_7_and_8(spark, tolerance, share):
    chance, share = random.Random(9), Decimal(share)
    trends = {s: [chance.choice((*LABELS, None)) if i % 9 == 0 else LABELS[i // 40 % 2] for i in range(640)] for s in SYMBOLS}
    expected = []
    for symbol, closes in SERIES.items():
        ma20 = averages(closes, 20)
        rows = [i for i in range(len(closes)) if ma20[i] is not None and trends[symbol][i]]
        for k, i in enumerate(rows):
            for sign, trend, names in ((1, "UP", (3, 8)), (-1, "DOWN", (7, 4))):
                if trends[symbol][i] != trend:
                    continue
                gaps = [sign * (closes[j] - ma20[j]) for j in rows[max(0, k - tolerance - 1) : k + 1]][::-1]
                falls = all(a < b for a, b in zip(gaps[1:], gaps[2:]))
                if len(gaps) == tolerance + 2 and min(gaps) > 0 and falls and gaps[0] > gaps[1]:
                    expected.append((symbol, day(i), names[0]))
                far = [sign * (closes[j] - ma20[j]) >= share * ma20[j] for j in rows[max(0, k - 1) : k + 1]]
                if far == [False, True]:
                    expected.append((symbol, day(i), names[1]))
    found = other_granville_rules(frame(spark, trends), tolerance, share).collect()
    assert {n for _, _, n in expected} == {3, 4, 7, 8}
    assert sorted((r["symbol"], r["signal_date"], int(r["buy_or_sell"][-1])) for r in found) == sorted(expected)


@pytest.mark.parametrize("options", [{"tolerance": 0}, {"tolerance": 6}, {"distance": 0}, {"distance": 1.0}, {"distance": None}])
def test_other_settings_are_refused(spark, options):
    with pytest.raises(ValueError):
        other_granville_rules(bars_frame(spark, [1, 2]), **options)
