"""Cleaning of symbols, ROC dates and exchange number text."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

import pytest

from marketsignals.functions import (
    clean_symbol,
    missing_to_null,
    number_text,
    number_value,
    roc_date,
    rounded,
    truncated,
    with_row_numbers,
)
from marketsignals.operators import bars as B


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "raw string")


def mapped(df, expr):
    return {r["raw"]: r["v"] for r in df.select("raw", expr.alias("v")).collect()}


def test_symbols(spark):
    got = mapped(one_col(spark, [" 0050.TW ", "1102.TW.TW", "1105.tw", "\t1107.TW　", "001234", ".TW"]), clean_symbol("raw"))
    assert got == {" 0050.TW ": "0050", "1102.TW.TW": "1102", "1105.tw": "1105.tw", "\t1107.TW　": "1107", "001234": "001234", ".TW": ""}


def test_roc_dates(spark):
    got = mapped(one_col(spark, ["111/01/03", "113/02/29", "99/1/5", "112/02/29", "113/04/31", "2022-01-03", " 113/1/2　", "x/1/2"]), roc_date("raw"))
    assert got["111/01/03"] == dt.date(2022, 1, 3)
    assert got["113/02/29"] == dt.date(2024, 2, 29)
    assert got["99/1/5"] == dt.date(2010, 1, 5)
    assert got[" 113/1/2　"] == dt.date(2024, 1, 2)
    for bad in ("112/02/29", "113/04/31", "2022-01-03", "x/1/2"):
        assert got[bad] is None


def test_roc_dates_of_usual_and_odd_forms_agree(spark):
    texts = [f"{y}/{m}/{d}" for y in ("0", "7", "099", "113") for m in ("0", "2", "02", "12", "13") for d in ("00", "1", "29", "31", "32")]
    got = mapped(one_col(spark, [*texts, *(f" {t}\n" for t in texts), "0113/002/029", "113/02/1/", "/1/2"]), roc_date("raw"))
    for text in texts:
        year, month, day = map(int, text.split("/"))
        try:
            expected = dt.date(year + 1911, month, day)
        except ValueError:
            expected = None
        assert got[text] == got[f" {text}\n"] == expected, text
    assert got["0113/002/029"] == dt.date(2024, 2, 29) and got["113/02/1/"] is None and got["/1/2"] is None


SENTINELS = ["", "--", "---", "----", "X0.00", "除權息", "除息", "除權", "null", "None"]


def test_number_sentinels_are_null(spark):
    got = mapped(one_col(spark, SENTINELS + [None]), number_value("raw"))
    assert all(v is None for v in got.values())


def test_number_forms(spark):
    cases = {"1,234.50": 1234.5, "+1.5": 1.5, "▲2": 2.0, "△2": 2.0, "▼2": -2.0, "▽0.5": -0.5, " 0.00": 0.0,
             "▼-1": None, "X1.00": None, "abc": None, "inf": None, "1_000": None, "１２": None, "1e3": 1000.0}
    got = mapped(one_col(spark, list(cases)), number_value("raw"))
    assert got == cases


def test_counts_truncate_and_prices_round_half_even(spark):
    df = one_col(spark, ["1,999.9", "-2.9", "1.005", "1.015", "99999999999999999999999"])
    counts = mapped(df, truncated(number_text("raw")))
    prices = mapped(df, rounded(number_text("raw")))
    assert counts["1,999.9"] == 1999 and counts["-2.9"] == -2
    assert counts["99999999999999999999999"] is None
    assert prices["1.005"] == Decimal("1.00") and prices["1.015"] == Decimal("1.02")


def cells_of(spark, values):
    """Payload rows that hold each value in one of their eight number cells."""
    values = [*values, *[None] * (-len(values) % 8)]
    rows = [tuple(values[i : i + 8]) for i in range(0, len(values), 8)]
    return spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(1, 9)))


LONG = {
    "0.0050000000000000000001": "0.01",
    "-0.0050000000000000000001": "-0.01",
    "0.0050000000000000000000": "0.00",
    "0.0149999999999999999999": "0.01",
    "5.00000000000000000000001e-3": "0.01",
    "500000000000000000000.00001E-23": "0.01",
    "0.00000000000000000000000000005e29": "5.00",
    "99999999999999999.9949999999999999999999": "99999999999999999.99",
    "1e18": None,
    "1e-400": "0.00",
}


def test_long_numbers_round_as_written(spark):
    cells = cells_of(spark, LONG)
    expected = {raw: value and Decimal(value) for raw, value in LONG.items()} | {None: None}
    assert {r["raw"]: r["amount"] for r in B.clean_prices(cells).collect()} == expected
    assert {r["raw"]: r["as_decimal"] for r in B.normalize_missing(cells).collect()} == expected
    plain = [raw for raw in LONG if "e" not in raw.lower()]
    assert mapped(one_col(spark, plain), rounded("raw")) == {raw: expected[raw] for raw in plain}


def test_long_counts_are_cut_not_rounded(spark):
    cells = cells_of(spark, ["0.99999999999999999999999", "-7.99999999999999999999999", "9223372036854775807.99999999999999999999"])
    assert {r["count"] for r in B.clean_counts(cells).collect()} == {0, -7, 2**63 - 1, None}
    assert {r["as_int"] for r in B.normalize_missing(cells).collect()} == {0, -7, 2**63 - 1, None}


def test_numbers_of_any_length_round_like_exact_decimals(spark):
    chance = random.Random(1)
    values = set()
    for _ in range(1500):
        digits = "".join(chance.choices("00000559", k=chance.randint(1, 40)))
        point = chance.randint(0, len(digits))
        exponent = chance.choice(["", "", f"e{chance.randint(-30, 30)}"])
        values.add(f"{chance.choice(['', '-', '+'])}{digits[:point]}.{digits[point:]}{exponent}")
    with localcontext(prec=300):
        for row in B.clean_prices(cells_of(spark, sorted(values))).where("raw is not null").collect():
            exact = Decimal(row["raw"].lstrip("+")).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
            assert row["amount"] == (exact if abs(exact) < 10**18 else None)


def test_missing_spellings(spark):
    df = one_col(spark, ["NaN", "NULL", "None", "  ", "1,200", "12.345"])
    dec = mapped(df, rounded(missing_to_null("raw")))
    ints = mapped(df, truncated(missing_to_null("raw", drop_commas=True)))
    assert dec == {"NaN": None, "NULL": None, "None": None, "  ": None, "1,200": None, "12.345": Decimal("12.34")}
    assert ints["1,200"] == 1200 and ints["NaN"] is None and ints["12.345"] == 12


@pytest.mark.parametrize("text,expected", [("113/02/29", True), ("112/02/29", False)])
def test_leap_day_needs_the_year_offset_first(spark, text, expected):
    r = one_col(spark, [text]).select(roc_date("raw").isNotNull().alias("ok")).first()
    assert r["ok"] is expected


def test_number_text_is_jvm_side(spark):
    plan = one_col(spark, ["1"]).select(number_text("raw"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEval" not in plan


def test_rows_of_plain_numbers_and_others_are_typed_alike(spark):
    """Made-up cells; one odd cell sends its whole row through the parser of single cells."""
    texts = ["1,234.50", "+1.5", "▼2", " 0.00", "--", "1.005", "1.015", "99999999.99", "100000000", "7|8", None]
    rows = [(i, "5", "6", text, odd) for i, text in enumerate(texts) for odd in ("1", "X1")]
    cells = spark.createDataFrame(rows, "i int, n string, m string, p string, q string")
    typed = with_row_numbers(cells, {"count": "n"}, {"money": "m"}, {"price": "p", "other": "q"})
    found = {}
    for r in typed.collect():
        found.setdefault(r["i"], []).append((r["count"], r["money"], r["price"], r["misfits"] or []))
    price = ["1234.50", "1.50", "-2.00", "0.00", None, "1.00", "1.02", "99999999.99", None, None, None]
    for i, text in enumerate(price):
        value = None if text is None else Decimal(text)
        assert found[i] == [(5, Decimal(6), value, ["price"] if texts[i] == "100000000" else [])] * 2
