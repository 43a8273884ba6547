"""Signal reports: rankings, top-k, console lines, JSON records and market-wide counts.

Global rankings avoid a single-partition window: rows are ranked within each
day (a partition bounded by the number of symbols) and offset by the number
of rows on newer days, which come from a per-day count table bounded by the
calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import month_start
from .indicators import moving_averages, series_window
from .signals import detect_rule1_and_5, stored_trend_bars


def signals_newest_first(signals: DataFrame) -> DataFrame:
    """Rank signals by signal_date descending, then symbol ascending (binary order); ranks are unique."""
    per_day = signals.groupBy("signal_date").agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.orderBy(F.col("signal_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("signal_date", F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("signal_date").orderBy("symbol"))
    ranked = signals.withColumn("_local", local).join(F.broadcast(offsets), "signal_date")
    return ranked.select(
        (F.col("_offset") + F.col("_local")).cast("bigint").alias("rank"), "symbol", "signal_date", "buy_or_sell"
    )


def latest_signals(signals: DataFrame, n: int = 10) -> DataFrame:
    """Per symbol, its n most recent signals; rank 1 is the newest."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be an integer >= 1; got {n!r}")
    w = Window.partitionBy("symbol").orderBy(F.col("signal_date").desc())
    return (
        signals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("symbol", "signal_date", F.col("rank").cast("int"), "close", "ma20", "buy_or_sell")
    )


def short_decimal(c: Column) -> Column:
    """A 2-place decimal as the shortest text with at least one fractional digit (101.50 -> 101.5)."""
    return F.regexp_replace(c.cast("string"), r"(\.[0-9])0$", "$1")


def signal_report(signals: DataFrame) -> DataFrame:
    """Each rule 1/5 signal rendered as the console summary line."""
    relation = F.when(F.col("close") > F.col("ma20"), F.lit(">")).otherwise(F.lit("<"))
    transition = F.concat_ws(" → ", F.col("previous_trend"), F.col("current_trend"))
    line = F.format_string(
        "日期: %s, 股票: %s, 收盤: %s %s MA20: %s | 趨勢: %s | 訊號: %s",
        F.date_format("signal_date", "yyyy-MM-dd"),
        F.col("symbol"),
        short_decimal(F.col("close")),
        relation,
        short_decimal(F.col("ma20")),
        transition,
        F.col("buy_or_sell"),
    )
    return signals.select("symbol", "signal_date", relation.alias("relation"), transition.alias("transition"), line.alias("line"))


def trend_rows_report(rows: DataFrame) -> DataFrame:
    """Console lines for recent trend rows: date, symbol, the average with two places, trend or NULL."""
    ma = F.coalesce(F.format_number(F.col("ma_value"), 2), F.lit("NULL"))
    ma = F.regexp_replace(ma, ",", "")
    line = F.format_string(
        "%s | %s | MA: %s | 趨勢: %s",
        F.date_format("trade_date", "yyyy-MM-dd"),
        F.col("symbol"),
        ma,
        F.coalesce(F.col("trend"), F.lit("NULL")),
    )
    return rows.select("symbol", "trade_date", "rank", line.alias("line"))


_JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def json_records(df: DataFrame, columns, keys) -> DataFrame:
    """``keys`` plus ``json``: one compact JSON object of ``columns`` per row, nulls kept, Unicode unescaped."""
    return df.select(*keys, F.to_json(F.struct(*columns), _JSON_OPTIONS).alias("json"))


def export_signals_json(signals: DataFrame) -> DataFrame:
    """Rule 1/5 signals as JSON records (ISO dates, numeric prices)."""
    cols = ["symbol", "signal_date", "close", "ma20", "previous_trend", "current_trend", "buy_or_sell"]
    return json_records(signals, cols, ["symbol", "signal_date"])


def export_trend_json(summary: DataFrame) -> DataFrame:
    """Trend summaries as JSON records, in the summary's column order."""
    return json_records(summary, summary.columns, ["symbol"])


def daily_signal_digest(scan: DataFrame) -> DataFrame:
    """Per signal day: buys, sells and distinct symbols with any signal."""
    return scan.groupBy("signal_date").agg(
        F.count(F.when(F.col("signal").startswith("Buy"), 1)).alias("buys"),
        F.count(F.when(F.col("signal").startswith("Sell"), 1)).alias("sells"),
        F.countDistinct("symbol").alias("symbols"),
    )


def signal_counts_by_month(scan: DataFrame) -> DataFrame:
    """Monthly counts of each signal type and tolerance, with distinct symbols."""
    return scan.groupBy(month_start("signal_date").alias("month"), "signal", "tolerance_days").agg(
        F.count(F.lit(1)).alias("signals"), F.countDistinct("symbol").alias("symbols")
    )


def approx_signal_symbols(scan: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols with any signal per month (HyperLogLog++, ~1% standard error)."""
    return scan.groupBy(month_start("signal_date").alias("month")).agg(
        F.approx_count_distinct("symbol", rsd).cast("bigint").alias("symbols")
    )


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_ma_distance_quantiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of (close - ma20) / ma20 over all bars (rank error about N / accuracy).

    Bars whose average is zero have no distance and do not count.
    """
    with_ma = moving_averages(bars.select("symbol", "trade_date", "close"), windows=(20,))
    dist = with_ma.where(F.col("close").isNotNull() & F.col("ma20").isNotNull()).select(
        F.try_divide((F.col("close") - F.col("ma20")).cast("double"), F.col("ma20").cast("double")).alias("d")
    ).where(F.col("d").isNotNull())
    qs = dist.agg(F.percentile_approx("d", list(QUANTILES), accuracy).alias("q"))
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    return qs.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("value"))).alias("z")).select(
        F.col("z.p").cast("double").alias("p"), F.col("z.value").cast("double").alias("value")
    )


def market_breadth(bars: DataFrame) -> DataFrame:
    """Per trading day: symbols counted (defined ma20), above and below it, and the share above."""
    with_ma = moving_averages(bars.select("symbol", "trade_date", "close"), windows=(20,))
    defined = with_ma.where(F.col("ma20").isNotNull())
    return (
        defined.groupBy("trade_date")
        .agg(
            F.count(F.lit(1)).alias("counted"),
            F.count(F.when(F.col("close") > F.col("ma20"), 1)).alias("above"),
            F.count(F.when(F.col("close") < F.col("ma20"), 1)).alias("below"),
        )
        .withColumn("share_above", F.col("above") / F.col("counted"))
    )


def forward_closes(bars: DataFrame, horizons=(5, 20)) -> DataFrame:
    """Bars with ``close_<k>``: the close k stored rows later (NULL when missing)."""
    w = series_window()
    out = bars
    for k in horizons:
        out = out.withColumn(f"close_{k}", F.lead("close", k).over(w))
    return out


def signal_outcomes(bars: DataFrame) -> DataFrame:
    """For each rule 1/5 signal, the close 5 and 20 stored rows later and the return since the signal.

    The forward closes are read in the same per-symbol window pass that
    computes the averages (counting every stored row), so the signals need no
    join back to the bars. A return on a close of zero is NULL.
    """
    series = forward_closes(stored_trend_bars(bars))
    signals = detect_rule1_and_5(series, carry=("close_5", "close_20"))

    def ret(c: str) -> Column:
        return F.try_divide(F.col(c).cast("double"), F.col("close").cast("double")) - 1

    return signals.select(
        "symbol", "signal_date", "buy_or_sell", "close", "close_5", "close_20",
        ret("close_5").alias("return_5"), ret("close_20").alias("return_20"),
    )


def latest_bar(bars: DataFrame) -> DataFrame:
    """Per symbol, the newest bar with a traded close, the symbol's last date and the rows after it."""
    w = Window.partitionBy("symbol")
    marked = bars.select("symbol", "trade_date", "close", "shares").withColumn(
        "_traded", F.max(F.when(F.col("close").isNotNull(), F.col("trade_date"))).over(w)
    )
    return (
        marked.where(F.col("_traded").isNotNull())
        .groupBy("symbol")
        .agg(
            F.max_by(F.struct("trade_date", "close", "shares"), F.col("trade_date") == F.col("_traded")).alias("v"),
            F.max("trade_date").alias("last_date"),
            F.count(F.when(F.col("trade_date") > F.col("_traded"), 1)).cast("int").alias("rows_after"),
        )
        .select("symbol", "v.trade_date", "v.close", "v.shares", "last_date", "rows_after")
    )
