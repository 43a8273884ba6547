"""From positional payload cells to typed daily bars.

Cells c0..c8 are: ROC date, shares, turnover, open, high, low, close, change,
trades. Counts truncate toward zero; money and prices round half-even to two
places. An unparsable number becomes NULL; a row with an invalid date or a
value too large for its column goes to a rejects output instead.

Among accepted rows, one bar per (trade_date, symbol) survives: the first to
arrive, i.e. the one from the earliest requested month, then the smallest
payload position, then the smaller response id (a late row appended to the
next month's body loses to the row from its own month). De-duplication is a
``groupBy`` with ``min_by`` so it aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    clean_symbol,
    computed_once,
    missing_to_null,
    normalize_trend,
    number_text,
    number_value,
    roc_date,
    rounded,
    strip_space,
    truncated,
    with_row_numbers,
    with_plain_digits,
)
from ..schemas import BAR_COLUMNS, MONEY, PRICE, SYMBOL_MAX_LENGTH
from .responses import CELL_COLUMNS

COUNT_CELLS = {"shares": "c1", "trades": "c8"}
MONEY_CELLS = {"turnover": "c2"}
PRICE_CELLS = {"open": "c3", "high": "c4", "low": "c5", "close": "c6", "change": "c7"}
REJECT_BAD_DATE = "bad_date"
REJECT_OUT_OF_RANGE = "out_of_range"


def parse_rows(cells: DataFrame) -> DataFrame:
    """Typed columns, a ``reason`` for rejection (NULL when accepted) and range flags for every payload row."""
    out = cells.withColumn("trade_date", roc_date("c0")).withColumn("symbol_raw", F.col("symbol")).withColumn(
        "symbol", clean_symbol("symbol")
    )
    out = with_row_numbers(out, COUNT_CELLS, MONEY_CELLS, PRICE_CELLS)
    reason = F.when(F.col("trade_date").isNull(), F.lit(REJECT_BAD_DATE)).when(F.size("misfits") > 0, F.lit(REJECT_OUT_OF_RANGE))
    # A rounded price that does not fit decimal(10,2) has magnitude >= 10^8, and
    # money that does not fit decimal(20,2) has magnitude >= 10^18: the
    # precision limits are exactly the column types.
    amounts = F.array(*map(F.lit, (*MONEY_CELLS, *PRICE_CELLS)))
    typed = (
        out.withColumn("reason", reason)
        .withColumn("precision_error", F.coalesce(F.arrays_overlap("misfits", amounts), F.lit(False)))
        .drop("misfits")
    )
    return computed_once(typed, "trade_date", "symbol", "reason")


def split_rows(cells: DataFrame, carry=()) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects) from payload rows; accepted keep month, position, response_id and ``carry``."""
    parsed = parse_rows(cells)
    return split_parsed(parsed, carry)


def parse_elements(elements: DataFrame, carry=()) -> DataFrame:
    """``parse_rows`` over every payload element, short ones included (flagged by ``short``)."""
    cells = elements.select(
        "symbol", "month", "response_id", *carry, "position", "short",
        *[F.when(~F.col("short"), F.col("cells")[i]).alias(f"c{i}") for i in range(9)],
    )
    return parse_rows(cells)


def split_parsed(parsed: DataFrame, carry=()) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects) from the output of ``parse_rows`` (short rows, when present, are neither)."""
    if "short" in parsed.columns:
        parsed = parsed.where(~F.col("short"))
    accepted = parsed.where(F.col("reason").isNull()).select(*BAR_COLUMNS, "month", "position", "response_id", *carry)
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        F.col("symbol_raw").alias("symbol"), "month", "position", "response_id", *CELL_COLUMNS, "reason"
    )
    return accepted, rejects


def arrival_order() -> Column:
    """Ordering of duplicate bars: earliest requested month, then position, then response id."""
    return F.struct("month", "position", "response_id")


def arrival_rank() -> Column:
    """``arrival_order`` turned round: the first row to arrive has the largest rank."""
    return F.struct(
        (-F.unix_date("month")).alias("m"), (-F.col("position")).alias("p"), (-F.col("response_id")).alias("r")
    )


def dedup_bars(accepted: DataFrame) -> DataFrame:
    """Keep the first-arriving row per (trade_date, symbol); ``dropped`` counts the discarded ones."""
    values = F.struct(*[c for c in BAR_COLUMNS if c not in ("trade_date", "symbol")], "month", "position")
    return (
        accepted.groupBy("trade_date", "symbol")
        .agg(F.min_by(values, arrival_order()).alias("v"), F.count(F.lit(1)).alias("_n"))
        .select("trade_date", "symbol", "v.*", (F.col("_n") - 1).cast("int").alias("dropped"))
    )


class RejectedRowsError(ValueError):
    """Strict cleaning met payload rows that cannot be stored."""


def clean_bars(cells: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed bars (one per trade_date, symbol) and the rejected payload rows with their reason.

    With ``strict`` any rejected row raises ``RejectedRowsError`` instead of
    being quarantined (one small job checks for a first reject).
    """
    accepted, rejects = split_rows(cells)
    if strict:
        first = rejects.select("symbol", "month", "position", "reason").limit(1).collect()
        if first:
            r = first[0]
            raise RejectedRowsError(f"row {r['position']} of {r['symbol']} {r['month']} rejected: {r['reason']}")
    bars = dedup_bars(accepted).select(*BAR_COLUMNS)
    return bars, rejects


def union_batches(cells: DataFrame) -> DataFrame:
    """All accepted payload rows of every selected response, duplicates across months kept."""
    accepted, _ = split_rows(cells)
    return accepted.select(*BAR_COLUMNS, "month", "position")


def audit_constraints(cells: DataFrame) -> DataFrame:
    """Parsed payload rows that would break the bar table's key, not-null, length or precision limits.

    One row per (row, reason): bad_date, null_key, symbol_length, precision,
    duplicate_key (every row of a (trade_date, symbol) parsed more than once).
    """
    parsed = parse_rows(cells)
    # Rows sharing a parsed (trade_date, symbol) key, counted in one window pass
    # (no aggregate joined back); a row without a date has no key.
    copies = F.count(F.lit(1)).over(Window.partitionBy("trade_date", "symbol"))
    flagged = parsed.withColumn("_dup", F.col("trade_date").isNotNull() & (copies > 1))
    reasons = F.array(
        F.when(F.col("trade_date").isNull(), F.lit("bad_date")),
        F.when(F.col("symbol") == "", F.lit("null_key")),
        F.when(F.length("symbol") > SYMBOL_MAX_LENGTH, F.lit("symbol_length")),
        F.when(F.col("precision_error"), F.lit("precision")),
        F.when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit("duplicate_key")),
    )
    return flagged.select(
        F.col("symbol_raw").alias("symbol"),
        "month",
        "position",
        "trade_date",
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
    )


def conform_schema(bars: DataFrame) -> DataFrame:
    """Stored bars cast to the storage types, symbol trimmed and trend labels canonical."""
    typed = {
        "trade_date": "date",
        "shares": "bigint",
        "turnover": MONEY.simpleString(),
        "open": PRICE.simpleString(),
        "high": PRICE.simpleString(),
        "low": PRICE.simpleString(),
        "close": PRICE.simpleString(),
        "change": PRICE.simpleString(),
        "trades": "bigint",
    }
    cols = []
    for name in BAR_COLUMNS:
        if name == "symbol":
            cols.append(strip_space("symbol").alias("symbol"))
        else:
            cols.append(F.col(name).try_cast(typed[name]).alias(name))
    return bars.select(*cols, normalize_trend("trend").alias("trend"))


def distinct_cells(cells: DataFrame, columns=("c1", "c2", "c3", "c4", "c5", "c6", "c7", "c8")) -> DataFrame:
    """Every distinct raw text among the given cell columns (NULL included) as ``raw``."""
    stacked = cells.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("raw"))
    return stacked.distinct()


def clean_numbers(cells: DataFrame) -> DataFrame:
    """Distinct number cells with their parsed double value."""
    return distinct_cells(cells).select("raw", number_value("raw").alias("value"))


def clean_counts(cells: DataFrame) -> DataFrame:
    """Distinct number cells parsed as counts (truncated toward zero)."""
    plain = with_plain_digits(distinct_cells(cells), "text", number_text("raw"))
    return plain.select("raw", truncated("text").alias("count"))


def clean_prices(cells: DataFrame) -> DataFrame:
    """Distinct number cells parsed as amounts rounded half-even to two places."""
    plain = with_plain_digits(distinct_cells(cells), "text", number_text("raw"))
    return plain.select("raw", rounded("text", MONEY).alias("amount"))


def normalize_missing(cells: DataFrame) -> DataFrame:
    """Distinct number cells in their storage forms: decimal(20,2) and bigint, missing spellings as NULL."""
    plain = with_plain_digits(distinct_cells(cells), "text", missing_to_null("raw"))
    plain = with_plain_digits(plain, "whole_text", missing_to_null("raw", drop_commas=True))
    return plain.select("raw", rounded("text", MONEY).alias("as_decimal"), truncated("whole_text").alias("as_int"))


def clean_roc_dates(cells: DataFrame) -> DataFrame:
    """Distinct date cells with their Gregorian date and validity."""
    d = roc_date("raw")
    return distinct_cells(cells, ("c0",)).select("raw", d.alias("trade_date"), d.isNotNull().alias("valid"))
