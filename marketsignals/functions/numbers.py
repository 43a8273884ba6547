"""Number-text parsing as column expressions.

Exchange cells hold text such as ``1,234.50``, ``+1.5``, ``▼2`` or ``--``. The
helpers below turn such text into doubles, exact decimals and truncated
integers without leaving the JVM: a regex guard decides what is a number
(ASCII only: optional sign, digits with an optional fraction, optional
exponent), then ``try_cast`` does the parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import MISSING_SPELLINGS, MONEY, PRICE
from .text import strip_space

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: Numbers as most cells have them, without their commas, and never too large for their columns.
_COUNT = r"[0-9]{1,18}+"
_MONEY_TEXT, _PRICE_TEXT = (rf" ?+[+-]?+[0-9]{{1,{digits}}}+(?:\.[0-9]{{1,2}}+)?+" for digits in (17, 8))

# Wide exact decimal used as the intermediate of every parse.
_EXACT = T.DecimalType(38, 18)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _number_or_empty(c) -> Column:
    """``number_text`` with an empty text instead of NULL for what is no number."""
    return F.regexp_extract(F.translate(strip_space(c), "▼▽, ▲△+", "--"), NUMBER_PATTERN, 0)


def number_text(c) -> Column:
    """Normalised numeric text of an exchange cell, or NULL.

    Commas, spaces and the up arrows and ``+`` are dropped; the down arrows
    become a minus sign. Text that is then not an ASCII number gives NULL, and
    so do all sentinels.
    """
    return F.nullif(_number_or_empty(c), F.lit(""))


def with_row_numbers(df: DataFrame, counts: dict[str, str], money: dict[str, str], prices: dict[str, str]) -> DataFrame:
    """``df`` with typed columns from number cells, and ``misfits``: the names of those whose number is too large, if any.

    Each argument maps new columns to their cells. Counts are truncated, money
    and prices rounded. Nearly all rows have plain numbers in all cells; one
    pattern recognises such a row, and its texts are cast as they stand. All
    others are cleaned as in ``number_text``, cell by cell.
    """
    kinds = {**dict.fromkeys(counts, _COUNT), **dict.fromkeys(money, _MONEY_TEXT), **dict.fromkeys(prices, _PRICE_TEXT)}
    types = {**dict.fromkeys(counts, "bigint"), **dict.fromkeys(money, MONEY), **dict.fromkeys(prices, PRICE)}
    cells = [F.col(c) for c in {**counts, **money, **prices}.values()]
    # A cell with a bar in it adds a part, and a NULL cell gives NULL: neither fits the pattern.
    joined = F.concat(*(part for c in cells for part in (F.lit("|"), c)))
    for old, new in ((",", ""), ("▲", "+"), ("▼", "-")):
        joined = F.replace(joined, F.lit(old), F.lit(new))
    pattern = "^" + "".join(rf"\|{kind}" for kind in kinds.values()) + r"\z"
    other = F.transform(
        F.transform(F.array(*cells), _number_or_empty),
        lambda t: F.struct((t != "").alias("number"), truncated(t).alias("count"), rounded(t, MONEY).alias("amount")),
    )
    out = (
        df.withColumn("_joined", joined)
        .withColumn("_plain", F.when(F.col("_joined").rlike(pattern), F.split("_joined", r"\|")))
        .withColumn("_other", F.when(F.col("_plain").isNull(), other))
    )
    misfits = []
    for i, (name, dtype) in enumerate(types.items()):
        found = F.col("_other")[i]
        value = found["count"] if name in counts else found["amount"].try_cast(dtype)
        out = out.withColumn(name, F.when(F.col("_plain").isNotNull(), F.col("_plain")[i + 1].try_cast(dtype)).otherwise(value))
        misfits.append(F.when(found["number"] & F.col(name).isNull(), F.lit(name)))
    too_large = F.when(F.col("_other").isNotNull(), F.array_compact(F.array(*misfits)))
    return out.withColumn("misfits", too_large).drop("_joined", "_plain", "_other")


def number_value(c) -> Column:
    """Exchange cell as a double (NULL for sentinels and non-numbers)."""
    return number_text(c).try_cast("double")


# Decimals from the 18th on, if any of them is not 0.
_LONG_TAIL = r"(?<=\.[0-9]{17})[0-9]*[1-9][0-9]*$"


def with_plain_digits(df: DataFrame, name: str, text: Column) -> DataFrame:
    """``df`` with validated numeric ``text`` as column ``name``, without an exponent, however many digits that takes.

    Numbers of more than 20 digits before the point give NULL, and of numbers
    below 1e-18 only the sign and that they are not 0 stay.
    """
    # Each step is a column of its own, for the next ones use it several times.
    t, point, digits, significant = (F.col(c) for c in (name, "_point", "_digits", "_significant"))
    exponent = F.coalesce(F.regexp_extract(t, r"[eE](.*)", 1).try_cast("double"), F.lit(0.0))
    whole = F.length(F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)) - F.length(digits) + F.length(significant)
    zeros_after = F.rpad(significant, F.greatest(F.least(point, F.lit(20)), F.length(significant)), F.lit("0"))
    zeros_before = F.concat(F.repeat(F.lit("0"), F.least(-point, F.lit(18))), significant)
    plain = F.concat(
        F.when(t.startswith("-"), "-").otherwise(""),
        F.when(point > 0, F.substring("_digits", F.lit(1), point)).otherwise("0"),
        F.lit("."),
        F.substring("_digits", F.greatest(point, F.lit(0)) + 1, F.length(digits)),
    )
    return (
        df.withColumn(name, text)
        .withColumn("_digits", F.regexp_replace(t, r"[eE].*|[^0-9]", ""))
        .withColumn("_significant", F.ltrim(digits, F.lit("0")))
        .withColumn("_point", (F.greatest(F.least(exponent, F.lit(1e9)), F.lit(-1e9)) + whole).cast("int"))
        .withColumn("_digits", F.when(point > 0, zeros_after).otherwise(zeros_before))
        .withColumn(name, F.when(significant == "", "0").when(point <= 20, plain))
        .drop("_digits", "_significant", "_point")
    )


def exact_decimal(text) -> Column:
    """Decimal of an already validated numeric text; NULL if too wide.

    Exact up to 18 decimals. Of a longer text the decimals from the 18th on become
    a single 1 unless all are 0: that keeps the number on its side of every whole
    number and of every tie between two roundings. Text with an exponent and more
    decimals than that needs ``with_plain_digits`` first.
    """
    t = _col(text)
    return F.when(F.octet_length(t) <= 19, t).otherwise(F.regexp_replace(t, _LONG_TAIL, "1")).try_cast(_EXACT)


def rounded(text, dtype: T.DecimalType = T.DecimalType(20, 2)) -> Column:
    """Numeric text rounded half-even to the scale of ``dtype``; NULL if it does not fit."""
    return F.bround(exact_decimal(text), dtype.scale).try_cast(dtype)


def truncated(text) -> Column:
    """Numeric text truncated toward zero as bigint; NULL outside the 64-bit range."""
    return exact_decimal(text).try_cast("bigint")


def fits(text, value: Column) -> Column:
    """True unless the text is a number whose typed ``value`` came out NULL."""
    return _col(text).isNull() | value.isNotNull()


def missing_to_null(c, drop_commas: bool = False) -> Column:
    """Trimmed storage text with missing spellings (blank, nan, none, null) as NULL.

    Returns numeric text only: anything that is not an ASCII number is NULL.
    With ``drop_commas`` the commas are removed before anything else.
    """
    t = _col(c)
    if drop_commas:
        t = F.replace(t, F.lit(","), F.lit(""))
    t = strip_space(t)
    missing = (t == "") | F.lower(t).isin(*MISSING_SPELLINGS)
    return F.when(~missing & t.rlike(NUMBER_PATTERN), t)
