"""Golden cases of the trend summary and per-row labelling."""

from __future__ import annotations

from decimal import Decimal

import pytest

from marketsignals.operators import trend as T

from .series import bars_frame, day


def ma_frame(spark, values, stored=None):
    rows = []
    for i, v in enumerate(values):
        ma = None if v is None else Decimal(v).quantize(Decimal("0.01"))
        rows.append(("T1", day(i), Decimal("1.00"), ma, None if stored is None else stored[i]))
    return spark.createDataFrame(rows, "symbol string, trade_date date, close decimal(10,2), ma20 decimal(10,2), trend string")


SUMMARY_CASES = [
    ("T1", [1, 2, 3, 4, 5], 5, 3, (4, 0, 0), "UP"),
    ("T2", [5, 4, 3, 3, 2], 5, 3, (0, 3, 1), "DOWN"),
    ("T3", [1, 2, 1, 2, 1], 5, 3, (2, 2, 0), "SIDEWAYS"),
    ("T4", [1, 2, 1, 2, 1], 5, 2, (2, 2, 0), "UP"),
    ("T5", [1, 2, 3, 4, 5], 5, 5, (4, 0, 0), "SIDEWAYS"),
    ("T6", [1, 2], 5, 1, (1, 0, 0), "UP"),
    ("T7", [1, None, 2, 3], 3, 2, (2, 0, 0), "UP"),
    ("T8", [9, 1, 2, 3], 3, 2, (2, 0, 0), "UP"),
    ("T9", [1, 2, 3], 1, 1, (0, 0, 0), "SIDEWAYS"),
]


@pytest.mark.parametrize("case,values,L,D,moves,trend", SUMMARY_CASES, ids=[c[0] for c in SUMMARY_CASES])
def test_trend_summary(spark, case, values, L, D, moves, trend):
    row = T.summarise_trend(ma_frame(spark, values), "ma20", L, D).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["up_days"], r["down_days"], r["no_change_days"]) == moves
    assert r["trend"] == trend
    assert r["total_days"] == min(L, sum(v is not None for v in values))


def test_stored_trend_wins_in_summary(spark):
    r = T.summarise_trend(ma_frame(spark, [1, 2, 3, 4, 5], [None, None, None, None, " down "]), "ma20", 5, 3).first()
    assert r["trend"] == "DOWN"


def test_parameter_checks(spark):
    bars = bars_frame(spark, [1, 2, 3])
    with pytest.raises(ValueError):
        T.classify_trend(bars, "ma7")
    with pytest.raises(ValueError):
        T.classify_trend(bars, "ma20", 3, 4)
    with pytest.raises(ValueError):
        T.classify_trend(bars, "ma20", 3, 0)


def test_labelling_from_ma5_keeps_rules_on_ma20(spark):
    closes = list(range(1, 31))
    labelled = T.classify_trend(bars_frame(spark, closes), "ma5", 5, 3).orderBy("trade_date").collect()
    assert [r["trend"] for r in labelled[:4]] == [None] * 4
    assert labelled[4]["trend"] == "SIDEWAYS" and labelled[-1]["trend"] == "UP"
    # The per-row label reads ma5; ma20 is only defined from row 20.
    assert labelled[8]["ma_value"] == Decimal("7.00")


def test_classify_matches_a_row_by_row_recount(spark):
    closes = [10, 11, 12, 11, 10, 9, 9, 10, 12, 13, 13, 12, 11, 10, None, 12, 13, 14, 15, 14, 13, 12]
    got = {r["trade_date"]: r for r in T.classify_trend(bars_frame(spark, closes), "ma5", 4, 2).collect()}
    # Brute force: averages, then for each defined row the moves among its last 4 defined averages.
    ma = []
    for i in range(len(closes)):
        win = closes[max(0, i - 4): i + 1]
        ok = i >= 4 and all(c is not None for c in win)
        ma.append(Decimal(sum(win) / 5).quantize(Decimal("0.01")) if ok else None)
    defined = [i for i, m in enumerate(ma) if m is not None]
    for k, i in enumerate(defined):
        window = [ma[j] for j in defined[max(0, k - 3): k + 1]]
        ups = sum(b > a for a, b in zip(window, window[1:]))
        downs = sum(b < a for a, b in zip(window, window[1:]))
        want = "UP" if ups >= 2 else "DOWN" if downs >= 2 else "SIDEWAYS"
        r = got[day(i)]
        assert (r["up_days"], r["down_days"], r["trend"]) == (ups, downs, want), i
    for i, m in enumerate(ma):
        if m is None:
            assert got[day(i)]["trend"] is None
