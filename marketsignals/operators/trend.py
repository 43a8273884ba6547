"""Trend labels from the direction of a moving average.

A trend looks at a window of the last L rows whose average is defined and
counts the up and down moves between adjacent rows (at most L - 1 moves):
UP if ups >= D, else DOWN if downs >= D, else SIDEWAYS. Up wins when both
qualify, and D = L always gives SIDEWAYS.

The per-row labelling (``classify_trend``) reconstructs a labelling procedure
that the original application called but never shipped; the summary over the
latest window (``trend_summary``) follows its client's logic exactly.

Rows without an average are set aside by partitioning the series window on
(symbol, average-is-NULL): Spark's hash partitioning on ``symbol`` already
satisfies that clustering, so the filter costs a sort at most, never another
exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import normalize_trend
from ..schemas import DOWN, MA_COLUMNS, SIDEWAYS, UP, check_ma, check_trend_parameters
from .indicators import moving_averages, series_window


def label(ups: Column, downs: Column, decision: int) -> Column:
    """UP if ups >= D, else DOWN if downs >= D, else SIDEWAYS."""
    return F.when(ups >= decision, F.lit(UP)).when(downs >= decision, F.lit(DOWN)).otherwise(F.lit(SIDEWAYS))


def _direction(value: str, w) -> Column:
    prev = F.lag(value).over(w)
    v = F.col(value)
    return F.when(v > prev, 1).when(v < prev, -1).when(v == prev, 0)


def trailing_moves(df: DataFrame, value: str, lookbacks, keys=("symbol",), keep_flag: bool = False) -> DataFrame:
    """Add ``ups_<L>`` and ``downs_<L>``: up and down moves of ``value`` within the last L defined rows.

    Rows where ``value`` is NULL get NULL counts and are skipped by the
    look-back of the others. Counts use running sums minus their lag by L - 1,
    so each costs O(1) per row whatever L is. With ``keep_flag`` the partition
    flag ``_undefined`` (value is NULL) stays, so later windows over the same
    rows can reuse the sort.
    """
    flag = "_undefined"
    out = df.withColumn(flag, F.col(value).isNull())
    w = Window.partitionBy(*keys, flag).orderBy("trade_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = out.withColumn("_dir", _direction(value, w))
    out = out.withColumn("_cum_up", F.sum(F.when(F.col("_dir") == 1, 1).otherwise(0)).over(running))
    out = out.withColumn("_cum_down", F.sum(F.when(F.col("_dir") == -1, 1).otherwise(0)).over(running))
    defined = F.col(value).isNotNull()
    for lookback in lookbacks:
        if lookback == 1:
            ups, downs = F.lit(0), F.lit(0)
        else:
            ups = F.col("_cum_up") - F.lag("_cum_up", lookback - 1, 0).over(w)
            downs = F.col("_cum_down") - F.lag("_cum_down", lookback - 1, 0).over(w)
        out = out.withColumn(f"ups_{lookback}", F.when(defined, ups.cast("int"))).withColumn(
            f"downs_{lookback}", F.when(defined, downs.cast("int"))
        )
    drop = ["_dir", "_cum_up", "_cum_down"] + ([] if keep_flag else [flag])
    return out.drop(*drop)


def add_trend(
    df: DataFrame, ma: str = "ma20", lookback: int = 5, decision: int = 3, out: str = "trend", keep_flag: bool = False
) -> DataFrame:
    """Add ``up_days``, ``down_days`` and a computed trend label ``out`` to bars that carry ``ma``.

    Rows with a NULL average get NULL counts and a NULL label.
    """
    check_ma(ma)
    check_trend_parameters(lookback, decision)
    moved = trailing_moves(df, ma, [lookback], keep_flag=keep_flag)
    ups, downs = F.col(f"ups_{lookback}"), F.col(f"downs_{lookback}")
    return (
        moved.withColumn(out, F.when(F.col(ma).isNotNull(), label(ups, downs, decision)))
        .withColumnRenamed(f"ups_{lookback}", "up_days")
        .withColumnRenamed(f"downs_{lookback}", "down_days")
    )


def classify_trend(bars: DataFrame, ma: str = "ma20", lookback: int = 5, decision: int = 3) -> DataFrame:
    """Label every stored bar UP, DOWN or SIDEWAYS from its trailing window of averages.

    One row per bar: symbol, trade_date, ma_value, up_days, down_days, trend.
    """
    check_ma(ma)
    check_trend_parameters(lookback, decision)
    with_ma = moving_averages(bars.select("symbol", "trade_date", "close"), windows=(int(ma[2:]),))
    labelled = add_trend(with_ma, ma, lookback, decision)
    return labelled.select(
        "symbol", "trade_date", F.col(ma).alias("ma_value"), "up_days", "down_days", "trend"
    )


def _latest_rows(df: DataFrame, value: str, n: int, keys=("symbol",)) -> DataFrame:
    """The n latest rows per key whose ``value`` is defined, with ``_recency`` 1 for the newest."""
    w = Window.partitionBy(*keys).orderBy(F.col("trade_date").desc())
    return df.where(F.col(value).isNotNull()).withColumn("_recency", F.row_number().over(w)).where(
        F.col("_recency") <= n
    )


def latest_window(bars: DataFrame, ma: str = "ma20", lookback: int = 5) -> DataFrame:
    """Per symbol, the last L bars with a defined average; rank 1 is the oldest of them."""
    check_ma(ma)
    if isinstance(lookback, bool) or not isinstance(lookback, int) or lookback < 1:
        raise ValueError(f"lookback must be an integer >= 1; got {lookback!r}")
    with_ma = moving_averages(bars.select("symbol", "trade_date", "close"), windows=(int(ma[2:]),))
    latest = _latest_rows(with_ma, ma, lookback)
    size = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    return latest.select(
        "symbol",
        "trade_date",
        F.col(ma).alias("ma_value"),
        (size - F.col("_recency") + 1).cast("int").alias("rank"),
    )


def latest_trend_rows(bars: DataFrame, ma: str = "ma20", n: int = 10) -> DataFrame:
    """Per symbol, the n newest bars with a defined average and their stored trend; rank 1 is the newest."""
    check_ma(ma)
    with_ma = moving_averages(bars.select("symbol", "trade_date", "close", "trend"), windows=(int(ma[2:]),))
    latest = _latest_rows(with_ma, ma, n)
    return latest.select(
        "symbol",
        "trade_date",
        F.col(ma).alias("ma_value"),
        normalize_trend("trend").alias("trend"),
        F.col("_recency").cast("int").alias("rank"),
    )


def _summarise(windowed: DataFrame, lookback: int, decision: int, keys) -> DataFrame:
    """Aggregate a latest-L window per key into the summary counts and label."""
    counted = F.col("_recency") < lookback  # the oldest window row compares with a row outside
    d = F.col("_dir")
    ups = F.count(F.when(counted & (d == 1), 1))
    downs = F.count(F.when(counted & (d == -1), 1))
    flat = F.count(F.when(counted & (d == 0), 1))
    return windowed.groupBy(*keys).agg(
        F.max("trade_date").alias("selected_date"),
        F.min("trade_date").alias("start_date"),
        F.count(F.lit(1)).cast("int").alias("total_days"),
        ups.cast("int").alias("up_days"),
        downs.cast("int").alias("down_days"),
        flat.cast("int").alias("no_change_days"),
        F.max_by("_stored", "trade_date").alias("_newest_stored"),
    )


def trend_summary(bars: DataFrame, ma: str = "ma20", lookback: int = 5, decision: int = 3) -> DataFrame:
    """Per symbol, summarise the latest L defined rows of an average.

    Counts up, down and unchanged moves inside the window (at most L - 1),
    reports its date span, and gives the newest row's stored trend when it is
    set, else the computed label. Symbols with no defined average are absent.
    """
    check_ma(ma)
    check_trend_parameters(lookback, decision)
    with_ma = moving_averages(bars.select("symbol", "trade_date", "close", "trend"), windows=(int(ma[2:]),))
    return summarise_trend(with_ma, ma, lookback, decision)


def summarise_trend(with_ma: DataFrame, ma: str = "ma20", lookback: int = 5, decision: int = 3) -> DataFrame:
    """Trend summary over bars that already carry the average ``ma`` and a stored ``trend``."""
    check_trend_parameters(lookback, decision)
    defined = with_ma.where(F.col(ma).isNotNull()).withColumn("_stored", normalize_trend("trend"))
    defined = defined.withColumn("_dir", _direction(ma, series_window()))
    latest = defined.withColumn(
        "_recency", F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("trade_date").desc()))
    ).where(F.col("_recency") <= lookback)
    summary = _summarise(latest, lookback, decision, ["symbol"])
    computed = label(F.col("up_days"), F.col("down_days"), decision)
    return summary.select(
        "symbol",
        F.lit(ma).alias("moving_average"),
        "selected_date",
        F.lit(lookback).alias("lookback_period"),
        F.lit(decision).alias("decision_days"),
        "start_date",
        "total_days",
        "up_days",
        "down_days",
        "no_change_days",
        F.coalesce(F.col("_newest_stored"), computed).alias("trend"),
    )


def _long_averages(bars: DataFrame) -> DataFrame:
    """All six averages per bar, unpivoted to (symbol, trade_date, moving_average, ma_value), defined only."""
    with_ma = moving_averages(bars.select("symbol", "trade_date", "close", "trend"))
    stack = "stack({n}, {pairs}) as (moving_average, ma_value)".format(
        n=len(MA_COLUMNS), pairs=", ".join(f"'{m}', {m}" for m in MA_COLUMNS)
    )
    return with_ma.selectExpr("symbol", "trade_date", "trend", stack).where(F.col("ma_value").isNotNull())


def trend_summary_all_mas(bars: DataFrame, lookback: int = 5, decision: int = 3) -> DataFrame:
    """Trend summary of every symbol under each of the six averages in one pass.

    The averages are computed once and unpivoted; the per-(symbol, average)
    windows reuse the exchange on ``symbol``.
    """
    check_trend_parameters(lookback, decision)
    long = _long_averages(bars).withColumn("_stored", normalize_trend("trend"))
    keys = ["symbol", "moving_average"]
    w = Window.partitionBy(*keys).orderBy("trade_date")
    long = long.withColumn("_dir", _direction("ma_value", w))
    latest = long.withColumn(
        "_recency", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("trade_date").desc()))
    ).where(F.col("_recency") <= lookback)
    summary = _summarise(latest, lookback, decision, keys)
    computed = label(F.col("up_days"), F.col("down_days"), decision)
    return summary.select(
        "symbol",
        "moving_average",
        "selected_date",
        "start_date",
        "total_days",
        "up_days",
        "down_days",
        "no_change_days",
        F.coalesce(F.col("_newest_stored"), computed).alias("trend"),
    )


def computed_trend(bars: DataFrame, lookback: int = 5, decision: int = 3) -> DataFrame:
    """Bars with ma20 and the computed ma20 trend (stored labels ignored)."""
    with_ma = moving_averages(bars.select("symbol", "trade_date", "close"), windows=(20,))
    return add_trend(with_ma, "ma20", lookback, decision)


def trend_runs(bars: DataFrame) -> DataFrame:
    """Runs of consecutive equal computed trend labels per symbol (ma20, L = 5, D = 3).

    Over all rows in date order, a NULL label ends a run. Classic
    gaps-and-islands: a run starts where the label differs from the previous
    row's; a running count of starts numbers the runs.
    """
    labelled = computed_trend(bars)
    w = series_window()
    prev = F.lag("trend").over(w)
    starts = F.col("trend").isNotNull() & (prev.isNull() | (prev != F.col("trend")))
    numbered = labelled.withColumn("_start", F.when(starts, 1).otherwise(0)).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        numbered.where(F.col("trend").isNotNull())
        .groupBy("symbol", "_run")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.first("trend").alias("trend"),
            F.count(F.lit(1)).cast("int").alias("rows"),
        )
        .drop("_run")
    )


def trend_transitions(bars: DataFrame) -> DataFrame:
    """How often a day's computed label follows the previous row's, market-wide."""
    labelled = computed_trend(bars)
    prev = F.lag("trend").over(series_window())
    pairs = labelled.withColumn("from_trend", prev).where(F.col("from_trend").isNotNull() & F.col("trend").isNotNull())
    return pairs.groupBy("from_trend", F.col("trend").alias("to_trend")).agg(
        F.count(F.lit(1)).alias("pairs"), F.countDistinct("symbol").alias("symbols")
    )


def trend_parameter_sweep(bars: DataFrame, lookbacks=(3, 5, 10)) -> DataFrame:
    """Label counts for every average, lookback and decision count.

    Move counts are computed once per (average, lookback) and pre-aggregated to
    (ups, downs) histograms, which are tiny; decision counts are expanded only
    on those histograms.
    """
    long = _long_averages(bars)
    moved = trailing_moves(long, "ma_value", lookbacks, keys=("symbol", "moving_average"))
    stack = "stack({n}, {triples}) as (lookback, ups, downs)".format(
        n=len(lookbacks), triples=", ".join(f"{L}, ups_{L}, downs_{L}" for L in lookbacks)
    )
    hist = (
        moved.selectExpr("moving_average", stack)
        .groupBy("moving_average", "lookback", "ups", "downs")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    expanded = hist.withColumn("decision", F.explode(F.sequence(F.lit(1), F.col("lookback"))))
    lab = F.when(F.col("ups") >= F.col("decision"), UP).when(F.col("downs") >= F.col("decision"), DOWN).otherwise(SIDEWAYS)
    expanded = expanded.withColumn("_label", lab)
    # Settings that no bar has are listed with zeros, too.
    settings = [(ma, lookback, decision, 0) for ma in MA_COLUMNS for lookback in lookbacks for decision in range(1, lookback + 1)]
    grid = bars.sparkSession.createDataFrame(settings, "moving_average string, lookback int, decision int, n bigint")
    counted = expanded.select("moving_average", F.col("lookback").cast("int"), F.col("decision").cast("int"), "n", "_label")
    counted = counted.unionByName(grid, allowMissingColumns=True)
    return counted.groupBy(F.col("moving_average").alias("ma"), "lookback", "decision").agg(
        *(
            F.sum(F.when(F.col("_label") == label, F.col("n")).otherwise(0)).cast("bigint").alias(name)
            for label, name in ((UP, "up_rows"), (DOWN, "down_rows"), (SIDEWAYS, "sideways_rows"))
        )
    )


def stale_trend_audit(bars: DataFrame) -> DataFrame:
    """Stored labels that disagree with a fresh ma20 (L = 5, D = 3) computation."""
    with_ma = moving_averages(bars.select("symbol", "trade_date", "close", "trend"), windows=(20,))
    labelled = add_trend(with_ma, "ma20", 5, 3, out="computed")
    stored = normalize_trend("trend")
    return labelled.where(~stored.eqNullSafe(F.col("computed"))).select(
        "symbol", "trade_date", F.col("trend").alias("raw"), stored.alias("stored"), "computed"
    )


def update_trend(bars: DataFrame, symbols, ma: str = "ma20", lookback: int = 5, decision: int = 3) -> DataFrame:
    """Recompute the trend of chosen symbols; other symbols keep their stored text.

    Returns the bar table with only ``trend`` changed. Reconstructs the
    original application's missing labelling procedure (see module notes).
    """
    check_ma(ma)
    check_trend_parameters(lookback, decision)
    codes = sorted({s for s in (symbols or []) if s is not None})
    if not codes:
        raise ValueError("symbols must be a non-empty list")
    chosen = F.coalesce(F.col("symbol").isin(*codes), F.lit(False))
    value_cols = [c for c in bars.columns if c != "trend"]
    with_ma = moving_averages(bars.where(chosen), windows=(int(ma[2:]),))
    labelled = add_trend(with_ma, ma, lookback, decision, out="_computed")
    # Only the chosen symbols pass through windows; the others are copied as they are.
    return labelled.select(*value_cols, F.col("_computed").alias("trend")).unionByName(
        bars.where(~chosen).select(*value_cols, "trend")
    )
