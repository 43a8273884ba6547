"""Moving averages and side-of-average flags over per-symbol daily series.

Windows count trading rows, never calendar days. All per-symbol work shares
one window specification, ``partitionBy("symbol").orderBy("trade_date")``, so
a chain of these operators plans as one hash exchange on ``symbol`` and one
sort. A symbol holds at most one row per trading day, so each window
partition is bounded by the length of the trading calendar, however large the
table grows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import MA_WINDOWS, PRICE, check_ma


def series_window():
    """The per-symbol, date-ordered window every series computation uses."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def half_even_mean_cents(total: str, n: int) -> Column:
    """Mean of ``n`` integer cent amounts summing to column ``total``, rounded half-even, in cents.

    Of prices that fit their column, a mean that is a half-cent tie is exact in
    double precision and any other one stays clear of ties. One short expression
    also keeps the code that Spark generates for six averages small enough for
    the JVM to compile it.
    """
    return F.rint(F.col(total) / F.lit(n)).cast("bigint")


def cents_to_price(cents: Column) -> Column:
    """Integer cents as a decimal(10,2) price (NULL if it does not fit)."""
    return (cents.try_cast("decimal(15,0)") * F.lit(Decimal("0.01"))).try_cast(PRICE)


def moving_averages(df: DataFrame, windows=MA_WINDOWS, price: str = "close") -> DataFrame:
    """Add ``ma<n>`` = mean of the last n closes of the symbol, for each n.

    A value needs n rows and n non-NULL closes, so one NULL close blanks the
    next n averages of that size. The exact mean is rounded half-even to two
    places.

    Instead of re-aggregating a sliding frame per row (n steps per row), the
    averages come from one running sum of integer cents and one running count
    of closes: the frame total is the running value minus its ``lag`` by n.
    """
    w = series_window()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cents = (F.col(price).cast(PRICE) * 100).cast("bigint")
    out = df.withColumn("_cum_cents", F.sum(F.coalesce(cents, F.lit(0))).over(running)).withColumn(
        "_cum_n", F.count(F.col(price)).over(running)
    )
    for n in windows:
        out = out.withColumn(f"_total{n}", F.col("_cum_cents") - F.lag("_cum_cents", n, 0).over(w)).withColumn(
            f"_count{n}", F.col("_cum_n") - F.lag("_cum_n", n, 0).over(w)
        )
    for n in windows:
        mean = cents_to_price(half_even_mean_cents(f"_total{n}", n))
        out = out.withColumn(f"ma{n}", F.when(F.col(f"_count{n}") == n, mean))
    out = out.drop(*[f"_total{n}" for n in windows], *[f"_count{n}" for n in windows])
    return out.drop("_cum_cents", "_cum_n")


def side(close="close", ma="ma20") -> Column:
    """Sign of close minus the average: 1 above, -1 below, 0 equal, NULL if either is NULL."""
    c, m = F.col(close), F.col(ma)
    return F.when(c > m, 1).when(c < m, -1).when(c == m, 0)


def side_flags(df: DataFrame, ma: str = "ma20") -> DataFrame:
    """Add 0/1 ``above`` and ``below`` flags (strict); equal or NULL gives 0 in both."""
    return df.withColumn("above", F.when(F.col("close") > F.col(ma), 1).otherwise(0)).withColumn(
        "below", F.when(F.col("close") < F.col(ma), 1).otherwise(0)
    )


def select_ma(df: DataFrame, ma: str = "ma20") -> DataFrame:
    """One chosen average per bar as ``ma_value``, only where it is defined."""
    check_ma(ma)
    return df.where(F.col(ma).isNotNull()).select("symbol", "trade_date", F.col(ma).alias("ma_value"))


def ma_direction(df: DataFrame, ma: str = "ma20") -> DataFrame:
    """Direction of each defined average against the symbol's previous defined one.

    1 up, -1 down, 0 unchanged, NULL on the first defined row. Rows with a NULL
    average are skipped, so the comparison jumps over them.
    """
    defined = select_ma(df, ma)
    prev = F.lag("ma_value").over(series_window())
    return defined.withColumn(
        "direction",
        F.when(F.col("ma_value") > prev, 1).when(F.col("ma_value") < prev, -1).when(F.col("ma_value") == prev, 0),
    )


def ma_crossovers(bars: DataFrame, pairs=(("ma5", "ma20"), ("ma20", "ma60"))) -> DataFrame:
    """Rows on which a short average has passed to the other side of a longer one.

    Each pair is judged over a symbol's rows where both averages are defined
    and differ: rows where they are equal are passed over, so averages that
    meet and part on the same side do not cross.
    """
    with_ma = moving_averages(bars.select("symbol", "trade_date", "close"))
    sides = F.array(
        *(
            F.struct(
                F.lit(short).alias("short_ma"),
                F.lit(long).alias("long_ma"),
                F.col(short).alias("short_value"),
                F.col(long).alias("long_value"),
                F.signum(F.col(short) - F.col(long)).cast("int").alias("direction"),
            )
            for short, long in pairs
        )
    )
    apart = with_ma.select("symbol", "trade_date", "close", F.inline(sides)).where(F.col("direction") != 0)
    before = F.lag("direction").over(Window.partitionBy("symbol", "short_ma", "long_ma").orderBy("trade_date"))
    return (
        apart.withColumn("_before", before)
        .where(F.col("_before") == -F.col("direction"))
        .select("symbol", "trade_date", "short_ma", "long_ma", "direction", "close", "short_value", "long_value")
    )
