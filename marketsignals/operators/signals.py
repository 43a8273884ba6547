"""Granville buy and sell rules against the 20-row moving average.

Rule 1 (buy): close above the average after at least 6 of the previous 8
eligible rows closed below it, while the trend improves (DOWN to SIDEWAYS or
SIDEWAYS to UP). Rule 5 (sell) mirrors it. Rule 2 (buy): in an uptrend, after
two rows above, exactly T rows below and one row above before them. Rule 6
(sell) mirrors it in a downtrend.

Look-backs count *eligible* rows only: rows without an average (and, for the
combined detectors, without a trend) are dropped before any look-back, so the
look-back jumps over them. Eligibility is a partition key of the series
window, which Spark's hash partitioning on ``symbol`` already satisfies: every
detector plans as one exchange and one sort, and the symbol filter is applied
after the windows so it never cuts the history a row looks back on.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import normalize_trend
from ..schemas import (
    BUY_RULE1,
    BUY_RULE2,
    BUY_RULE3,
    BUY_RULE4,
    DOWN,
    SELL_RULE5,
    SELL_RULE6,
    SELL_RULE7,
    SELL_RULE8,
    SIDEWAYS,
    UP,
)
from ..sources.tables import restrict_symbols
from .indicators import moving_averages, series_window, side
from .trend import add_trend

PRIOR_ROWS = 8
PRIOR_NEEDED = 6
MAX_LAG = 7


def _check_tolerance(tolerance, highest: int) -> int:
    if tolerance is None or isinstance(tolerance, bool) or not isinstance(tolerance, int):
        raise ValueError(f"tolerance must be an integer 1 to {highest}; got {tolerance!r}")
    if not 1 <= tolerance <= highest:
        raise ValueError(f"tolerance must be 1 to {highest}; got {tolerance}")
    return tolerance


def _restrict(df: DataFrame, symbols) -> DataFrame:
    return restrict_symbols(df, symbols)


def stored_trend_bars(bars: DataFrame) -> DataFrame:
    """Bars with ma20 computed from the stored closes and the stored trend normalised."""
    with_ma = moving_averages(bars.select("symbol", "trade_date", "close", "trend"), windows=(20,))
    return with_ma.withColumn("trend", normalize_trend("trend"))


def computed_trend_bars(bars: DataFrame, carry=()) -> DataFrame:
    """Bars with ma20 and the computed ma20 trend (L = 5, D = 3) in place of the stored one.

    ``carry`` names further columns of ``bars`` to keep.
    """
    with_ma = moving_averages(bars.select("symbol", "trade_date", "close", *carry), windows=(20,))
    return add_trend(with_ma, "ma20", 5, 3, keep_flag=True).drop("up_days", "down_days")


def with_lookbacks(
    df: DataFrame,
    require_trend: bool,
    lags: int = MAX_LAG,
    prior: bool = True,
    skip_flag: str | None = None,
    keys=("symbol",),
) -> DataFrame:
    """Add look-back columns over eligible rows; ineligible rows are dropped.

    Adds ``seq`` (1-based position among eligible rows), ``side0``..``side<lags>``,
    ``previous_trend``, and, with ``prior``, ``prior_below``/``prior_above``
    (counts over the up to 8 previous eligible rows, NULL on the first).
    ``skip_flag`` names an existing boolean column that is true exactly on
    ineligible rows; reusing it keeps the sort of an earlier window. Rows with
    equal ``keys`` are one series.
    """
    if skip_flag is None:
        eligible = F.col("ma20").isNotNull()
        if require_trend:
            eligible = eligible & F.col("trend").isNotNull()
        out = df.withColumn("_skip", ~eligible)
        skip_flag = "_skip"
    else:
        out = df
    w = Window.partitionBy(*keys, skip_flag).orderBy("trade_date")
    out = out.withColumn("side0", side("close", "ma20"))
    out = out.withColumn("seq", F.row_number().over(w))
    out = out.withColumn("previous_trend", F.lag("trend").over(w))
    for k in range(1, lags + 1):
        out = out.withColumn(f"side{k}", F.lag("side0", k).over(w))
    if prior:
        # Running counts minus their own earlier values cost the same for any number of rows.
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for name, on_side in (("prior_below", F.col("side0") < 0), ("prior_above", F.col("side0") > 0)):
            out = out.withColumn("_so_far", F.count_if(on_side).over(running))
            prior = F.lag("_so_far").over(w) - F.lag("_so_far", PRIOR_ROWS + 1, 0).over(w)
            out = out.withColumn(name, prior.cast("int")).drop("_so_far")
    return out.where(~F.col(skip_flag)).drop(skip_flag)


def improving() -> Column:
    """The trend went from DOWN to SIDEWAYS or from SIDEWAYS to UP."""
    return ((F.col("previous_trend") == DOWN) & (F.col("trend") == SIDEWAYS)) | (
        (F.col("previous_trend") == SIDEWAYS) & (F.col("trend") == UP)
    )


def weakening() -> Column:
    """The trend went from UP to SIDEWAYS or from SIDEWAYS to DOWN."""
    return ((F.col("previous_trend") == UP) & (F.col("trend") == SIDEWAYS)) | (
        (F.col("previous_trend") == SIDEWAYS) & (F.col("trend") == DOWN)
    )


def breakout_pattern() -> Column:
    """The closes of rule 1, whatever the trend."""
    return (F.col("side0") > 0) & (F.col("prior_below") >= PRIOR_NEEDED)


def breakdown_pattern() -> Column:
    """The closes of rule 5, whatever the trend."""
    return (F.col("side0") < 0) & (F.col("prior_above") >= PRIOR_NEEDED)


def rule1_condition() -> Column:
    return breakout_pattern() & improving()


def rule5_condition() -> Column:
    return breakdown_pattern() & weakening()


def dip_condition(tolerance: int, sign: int, trend: str) -> Column:
    """Rule 2 (sign 1, UP) or rule 6 (sign -1, DOWN) for an exact dip of ``tolerance`` rows."""
    return (F.col("trend") == trend) & dip_pattern(tolerance, sign)


def dip_pattern(tolerance: int, sign: int) -> Column:
    """The closes of an exact dip of ``tolerance`` rows, whatever the trend.

    Needs side[0], side[1] on the trend side, side[2..T+1] on the other side
    and side[T+2] back on the trend side; every referenced row must exist,
    and an equal close (side 0) breaks the pattern.
    """
    def on_side(k: int, s: int) -> Column:
        c = F.col(f"side{k}")
        return c > 0 if s > 0 else c < 0

    cond = on_side(0, sign) & on_side(1, sign)
    for k in range(2, tolerance + 2):
        cond = cond & on_side(k, -sign)
    return cond & on_side(tolerance + 2, sign)


def eligible_rows(bars: DataFrame, require_trend: bool = False) -> DataFrame:
    """Bars the rules may see (defined ma20, optionally a defined stored trend), numbered by ``seq``."""
    frame = with_lookbacks(stored_trend_bars(bars), require_trend, lags=0, prior=False)
    return frame.select("symbol", "trade_date", "close", "ma20", "trend", F.col("seq").cast("int"))


def previous_trend(bars: DataFrame, require_trend: bool = False) -> DataFrame:
    """Each eligible bar with the stored trend of the symbol's previous eligible bar."""
    frame = with_lookbacks(stored_trend_bars(bars), require_trend, lags=0, prior=False)
    return frame.select("symbol", "trade_date", "previous_trend", F.col("trend").alias("current_trend"))


def prior_side_counts(bars: DataFrame, require_trend: bool = False) -> DataFrame:
    """Counts of below/above closes among the previous 8 eligible bars."""
    frame = with_lookbacks(stored_trend_bars(bars), require_trend, lags=0, prior=True)
    return frame.select("symbol", "trade_date", "prior_below", "prior_above")


def lagged_sides(bars: DataFrame, require_trend: bool = False) -> DataFrame:
    """Side of close against ma20 on the current and each of the previous 7 eligible bars."""
    frame = with_lookbacks(stored_trend_bars(bars), require_trend, lags=MAX_LAG, prior=False)
    return frame.select("symbol", "trade_date", *[F.col(f"side{k}").cast("int") for k in range(MAX_LAG + 1)])


def rule1_breakout(bars: DataFrame, symbols: Iterable[str] | None = None) -> DataFrame:
    """Rule 1 buys. Eligible rows need ma20 only; a NULL trend never matches."""
    return detect_rule1(stored_trend_bars(bars), symbols)


def detect_rule1(series: DataFrame, symbols: Iterable[str] | None = None) -> DataFrame:
    """Rule 1 buys over a series frame carrying symbol, trade_date, close, ma20 and trend."""
    frame = with_lookbacks(series, require_trend=False, lags=0)
    hits = frame.where(rule1_condition())
    return _restrict(hits, symbols).select(
        "symbol",
        F.col("trade_date").alias("signal_date"),
        "close",
        "ma20",
        "previous_trend",
        F.col("trend").alias("current_trend"),
    )


def label_rule1_and_5(frame: DataFrame) -> DataFrame:
    """Rows of a look-back frame that fire rule 1 or rule 5, labelled in ``buy_or_sell``."""
    signal = F.when(rule1_condition(), F.lit(BUY_RULE1)).when(rule5_condition(), F.lit(SELL_RULE5))
    return frame.withColumn("buy_or_sell", signal).where(F.col("buy_or_sell").isNotNull())


def rule1_and_5(bars: DataFrame, symbols: Iterable[str] | None = None) -> DataFrame:
    """Rule 1 buys and rule 5 sells over bars with a defined ma20 and stored trend."""
    return detect_rule1_and_5(stored_trend_bars(bars), symbols)


def detect_rule1_and_5(series: DataFrame, symbols: Iterable[str] | None = None, carry=()) -> DataFrame:
    """Rule 1 and rule 5 over a series frame carrying symbol, trade_date, close, ma20 and trend.

    ``carry`` names further columns of ``series`` to keep on the signal rows.
    """
    frame = with_lookbacks(series, require_trend=True, lags=0)
    return _restrict(label_rule1_and_5(frame), symbols).select(
        "symbol",
        F.col("trade_date").alias("signal_date"),
        "close",
        "ma20",
        "previous_trend",
        F.col("trend").alias("current_trend"),
        "buy_or_sell",
        *carry,
    )


def rule2_false_breakdown(bars: DataFrame, tolerance: int, symbols: Iterable[str] | None = None) -> DataFrame:
    """Rule 2 buys for an exact dip of T rows (T from 1 to 6; 6 is accepted and matches nothing)."""
    _check_tolerance(tolerance, 6)
    return detect_rule2(stored_trend_bars(bars), tolerance, symbols)


def detect_rule2(series: DataFrame, tolerance: int, symbols: Iterable[str] | None = None) -> DataFrame:
    """Rule 2 buys over a series frame carrying symbol, trade_date, close, ma20 and trend."""
    _check_tolerance(tolerance, 6)
    frame = with_lookbacks(series, require_trend=False, lags=MAX_LAG, prior=False)
    cond = dip_condition(tolerance, 1, UP) if tolerance <= 5 else F.lit(False)
    return _restrict(frame.where(cond), symbols).select(
        "symbol",
        F.col("trade_date").alias("signal_date"),
        "close",
        "ma20",
        "trend",
        F.lit(tolerance).alias("tolerance_days"),
    )


def rule2_and_6(bars: DataFrame, tolerance: int, symbols: Iterable[str] | None = None) -> DataFrame:
    """Rule 2 buys and rule 6 sells (T from 1 to 5) over bars with a defined ma20 and stored trend."""
    _check_tolerance(tolerance, 5)
    return detect_rule2_and_6(stored_trend_bars(bars), tolerance, symbols)


def detect_rule2_and_6(series: DataFrame, tolerance: int, symbols: Iterable[str] | None = None) -> DataFrame:
    """Rule 2 and rule 6 over a series frame carrying symbol, trade_date, close, ma20 and trend."""
    _check_tolerance(tolerance, 5)
    frame = with_lookbacks(series, require_trend=True, lags=MAX_LAG, prior=False)
    signal = F.when(dip_condition(tolerance, 1, UP), F.lit(BUY_RULE2)).when(
        dip_condition(tolerance, -1, DOWN), F.lit(SELL_RULE6)
    )
    hits = frame.withColumn("buy_or_sell", signal).where(F.col("buy_or_sell").isNotNull())
    return _restrict(hits, symbols).select(
        "symbol",
        F.col("trade_date").alias("signal_date"),
        "close",
        "ma20",
        "trend",
        F.lit(tolerance).alias("tolerance_days"),
        "buy_or_sell",
    )


def all_signals(frame: DataFrame, tolerances=(1, 2, 3, 4, 5), carry=()) -> DataFrame:
    """Every rule on a look-back frame in one pass: one output row per (row, signal, tolerance).

    ``carry`` names further columns of ``frame`` to keep.

    Each candidate is a conditional struct; the non-NULL ones are exploded, so
    the frame is scanned once however many rules and tolerances are checked.
    """
    candidates = [
        F.when(rule1_condition(), F.struct(F.lit(BUY_RULE1).alias("signal"), F.lit(0).alias("tolerance_days"))),
        F.when(rule5_condition(), F.struct(F.lit(SELL_RULE5).alias("signal"), F.lit(0).alias("tolerance_days"))),
    ]
    for t in tolerances:
        candidates.append(
            F.when(dip_condition(t, 1, UP), F.struct(F.lit(BUY_RULE2).alias("signal"), F.lit(t).alias("tolerance_days")))
        )
        candidates.append(
            F.when(dip_condition(t, -1, DOWN), F.struct(F.lit(SELL_RULE6).alias("signal"), F.lit(t).alias("tolerance_days")))
        )
    fired = F.filter(F.array(*candidates), lambda x: x.isNotNull())
    return (
        frame.withColumn("_fired", fired)
        .where(F.size("_fired") > 0)
        .select("*", F.explode("_fired").alias("_hit"))
        .select(
            "symbol",
            F.col("trade_date").alias("signal_date"),
            F.col("_hit.signal").alias("signal"),
            F.col("_hit.tolerance_days").alias("tolerance_days"),
            "close",
            "ma20",
            "trend",
            *carry,
        )
    )


def full_signal_scan(bars: DataFrame, symbols: Iterable[str] | None = None, carry=()) -> DataFrame:
    """All symbols in one job: ma20, computed trend, then every rule (rules 2 and 6 for T = 1..5).

    ``carry`` names further columns of ``bars`` to keep on the signal rows.
    """
    # The computed trend is defined exactly where ma20 is, so eligibility is
    # the trend's own partition flag and the windows share one sort.
    frame = with_lookbacks(computed_trend_bars(bars, carry), require_trend=True, lags=MAX_LAG, skip_flag="_undefined")
    return _restrict(all_signals(frame, carry=carry), symbols)


def other_granville_rules(
    bars: DataFrame, tolerance: int = 2, distance: Decimal | float = Decimal("0.10"), symbols: Iterable[str] | None = None
) -> DataFrame:
    """Rules 3, 4, 7 and 8 over bars with a defined ma20 and stored trend.

    Rule 3 (buy): in an uptrend the close comes down towards the average for
    ``tolerance`` rows, stays above it and turns up. Rule 7 (sell) mirrors it in
    a downtrend. Rule 4 (buy): in a downtrend the close is the share ``distance`` or more
    below the average, and was not on the row before. Rule 8 (sell) mirrors it.
    """
    _check_tolerance(tolerance, 5)
    if isinstance(distance, bool) or not isinstance(distance, (int, float, Decimal)) or not 0 < distance < 1:
        raise ValueError(f"distance must be above 0 and below 1; got {distance!r}")
    share = Decimal(str(distance))
    eligible = stored_trend_bars(bars).where(F.col("ma20").isNotNull() & F.col("trend").isNotNull())
    w = series_window()

    def turns(sign: int) -> Column:
        gaps = [F.col(f"_gap{k}") * sign for k in range(tolerance + 2)]
        cond = gaps[0] > gaps[1]
        for k in range(1, tolerance + 1):
            cond = cond & (gaps[k] < gaps[k + 1])
        for gap in gaps:
            cond = cond & (gap > 0)
        return cond

    frame = eligible.withColumn("_gap0", F.col("close") - F.col("ma20"))
    for k in range(1, tolerance + 2):
        frame = frame.withColumn(f"_gap{k}", F.lag("_gap0", k).over(w))
    frame = frame.withColumn("_low", F.col("close") <= F.col("ma20") * (1 - share))
    frame = frame.withColumn("_high", F.col("close") >= F.col("ma20") * (1 + share))
    frame = frame.withColumn("_was_low", F.lag("_low").over(w)).withColumn("_was_high", F.lag("_high").over(w))
    up, down = F.col("trend") == UP, F.col("trend") == DOWN
    fired = F.array(
        F.when(up & turns(1), F.lit(BUY_RULE3)),
        F.when(down & F.col("_low") & ~F.col("_was_low"), F.lit(BUY_RULE4)),
        F.when(down & turns(-1), F.lit(SELL_RULE7)),
        F.when(up & F.col("_high") & ~F.col("_was_high"), F.lit(SELL_RULE8)),
    )
    return _restrict(frame, symbols).select(
        "symbol",
        F.col("trade_date").alias("signal_date"),
        "close",
        "ma20",
        "trend",
        F.explode(F.filter(fired, lambda x: x.isNotNull())).alias("buy_or_sell"),
    )


def tolerance_sweep(bars: DataFrame) -> DataFrame:
    """Rule 2 and rule 6 signal counts for each dip length 1 to 5 (stored trends)."""
    frame = with_lookbacks(stored_trend_bars(bars), require_trend=True, lags=MAX_LAG, prior=False)
    hits = []
    for t in range(1, 6):
        hits.append(F.when(dip_condition(t, 1, UP), F.struct(F.lit(t).alias("t"), F.lit(BUY_RULE2).alias("s"))))
        hits.append(F.when(dip_condition(t, -1, DOWN), F.struct(F.lit(t).alias("t"), F.lit(SELL_RULE6).alias("s"))))
    fired = frame.select("symbol", F.explode(F.filter(F.array(*hits), lambda x: x.isNotNull())).alias("h"))
    return fired.groupBy(F.col("h.t").alias("tolerance_days"), F.col("h.s").alias("buy_or_sell")).agg(
        F.count(F.lit(1)).alias("signals"), F.countDistinct("symbol").alias("symbols")
    )
