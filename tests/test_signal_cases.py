"""Golden cases of the four Granville detectors on hand-made series (ma20 fixed at 100.00)."""

from __future__ import annotations

import pytest

from marketsignals.operators import signals as S

from .series import series_frame, signal_rows

# (case, sides, trends, rule 1 alone, rules 1 and 5 together); None means no signal.
RULE1_CASES = [
    ("B1", "--------+", "DDDDDDDDS", [9], [(9, "Buy_Granville1")]),
    ("B2", "------+", "SSSSSSU", [7], [(7, "Buy_Granville1")]),
    ("B3", "-----+", "SSSSSU", [], []),
    ("B4", "--------+", "DDDDDDDDU", [], []),
    ("B5", "------+++", "DDDDDDDDS", [9], [(9, "Buy_Granville1")]),
    ("B6", "-----===+", "DDDDDDDDS", [], []),
    ("B7", "--------+", "DDDDDDD.S", [], [(9, "Buy_Granville1")]),
    ("B8", "--------+", "...DDDDDS", [9], []),
    ("B9", "------xxx+", "DDDDDD...S", [10], [(10, "Buy_Granville1")]),
    ("B10", "++++++++-", "UUUUUUUUS", [], [(9, "Sell_Granville5")]),
    ("B11", "++++++-", "SSSSSSD", [], [(7, "Sell_Granville5")]),
    ("B12", "------++++", "DDDDDDDDDS", [], []),
]


@pytest.mark.parametrize("case,sides,trends,alone,together", RULE1_CASES, ids=[c[0] for c in RULE1_CASES])
def test_rule1_and_rule5(spark, case, sides, trends, alone, together):
    frame = series_frame(spark, sides, trends)
    assert [n for n, _ in signal_rows(S.detect_rule1(frame))] == alone
    assert signal_rows(S.detect_rule1_and_5(frame)) == together


# (case, sides, trends, T, rule 2 alone, rules 2 and 6 together); "error" means the call is refused.
RULE2_CASES = [
    ("P1", "+-++", "UUUU", 1, [4], [(4, "Buy_Granville2")]),
    ("P2", "+--++", "UUUUU", 2, [5], [(5, "Buy_Granville2")]),
    ("P3", "++-++", "UUUUU", 2, [], []),
    ("P4", "+-----++", "UUUUUUUU", 5, [8], [(8, "Buy_Granville2")]),
    ("P5", "+-+", "UUU", 1, [], []),
    ("P6", "+=++", "UUUU", 1, [], []),
    ("P7", "-+--", "DDDD", 1, [], [(4, "Sell_Granville6")]),
    ("P8", "+-++", "...U", 1, [4], []),
    ("P9", "+-++", "UUUS", 1, [], []),
    ("P10", "+------++", "UUUUUUUUU", 6, [], "error"),
    ("P11", "+-++", "UUUU", 0, "error", "error"),
]


@pytest.mark.parametrize("case,sides,trends,t,alone,together", RULE2_CASES, ids=[c[0] for c in RULE2_CASES])
def test_rule2_and_rule6(spark, case, sides, trends, t, alone, together):
    frame = series_frame(spark, sides, trends)
    if alone == "error":
        with pytest.raises(ValueError):
            S.detect_rule2(frame, t)
    else:
        assert [n for n, _ in signal_rows(S.detect_rule2(frame, t))] == alone
    if together == "error":
        with pytest.raises(ValueError):
            S.detect_rule2_and_6(frame, t)
    else:
        assert signal_rows(S.detect_rule2_and_6(frame, t)) == together


def test_null_tolerance_is_refused(spark):
    frame = series_frame(spark, "+-++", "UUUU")
    with pytest.raises(ValueError):
        S.detect_rule2(frame, None)
    with pytest.raises(ValueError):
        S.detect_rule2_and_6(frame, None)


def test_rule1_equals_buys_of_rule1_and_5_without_null_trends(spark):
    frame = series_frame(spark, "--------+-------+", "DDDDDDDDSSSSSSSSU")
    alone = [n for n, _ in signal_rows(S.detect_rule1(frame))]
    buys = [n for n, lab in signal_rows(S.detect_rule1_and_5(frame)) if lab == "Buy_Granville1"]
    assert alone == buys and alone


def test_symbols_do_not_affect_each_other(spark):
    a = series_frame(spark, "--------+", "DDDDDDDDS", symbol="A")
    b = series_frame(spark, "++++++++-", "UUUUUUUUS", symbol="B")
    both = S.detect_rule1_and_5(a.unionByName(b))
    got = sorted((r["symbol"], r["buy_or_sell"]) for r in both.collect())
    assert got == [("A", "Buy_Granville1"), ("B", "Sell_Granville5")]
    only_a = S.detect_rule1_and_5(a.unionByName(b), symbols=["A"])
    assert [r["symbol"] for r in only_a.collect()] == ["A"]
