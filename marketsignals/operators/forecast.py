"""How likely each signal is to pay, learned anew for every year from the signals before it.

A signal pays when the close 20 rows later lies on its side: above for a buy,
below for a sell. What the model sees of a signal is known on its date: the
rule, and how the price moved up to then, turned round for sells.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import BUY_RULE1, BUY_RULE2, SELL_RULE5
from .backtest import HOLDING_ROWS
from .indicators import series_window
from .signals import full_signal_scan

#: Rows over which past moves are measured.
PAST_ROWS = (1, 5, 20, 60)
#: How many signals weigh as much as the belief that nothing but the share that paid so far matters.
PRIOR_SIGNALS = 100

_FEATURES = ["is_buy1", "is_buy2", "is_sell5", "dip", "distance", "range", *(f"move_{n}" for n in PAST_ROWS)]


def _change(new: Column, old: Column) -> Column:
    """Relative change, 0 where unknown; prices may be absurd, so at most one either way."""
    change = F.try_divide(new.cast("double"), old.cast("double")) - 1
    return F.coalesce(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), change)), F.lit(0.0))


def signal_features(bars: DataFrame) -> DataFrame:
    """Every signal of the full scan with what its date knows, whether it ``paid`` and when that was known.

    ``paid`` is NULL while there is no close 20 rows later, and for a close of 0.
    """
    w = series_window()
    last = w.rowsBetween(1 - HOLDING_ROWS, 0)
    later = F.struct(F.lead("close", HOLDING_ROWS).over(w).alias("close"), F.lead("trade_date", HOLDING_ROWS).over(w).alias("date"))
    past = F.struct(
        F.max("close").over(last).alias("high"), F.min("close").over(last).alias("low"), *(F.lag("close", n).over(w).alias(f"_{n}") for n in PAST_ROWS)
    )
    signals = full_signal_scan(bars.withColumn("_later", later).withColumn("_past", past), carry=("_later", "_past"))
    side = F.when(F.col("signal").startswith("Buy"), 1.0).otherwise(-1.0)
    close = F.col("close")
    gain = side * (F.try_divide(F.col("_later.close").cast("double"), close.cast("double")) - 1)
    return signals.select(
        "symbol",
        "signal_date",
        "signal",
        "tolerance_days",
        (gain > 0).alias("paid"),
        F.when(gain.isNotNull(), F.year("_later.date")).alias("known_year"),
        *((F.col("signal") == rule).cast("double").alias(name) for rule, name in zip((BUY_RULE1, BUY_RULE2, SELL_RULE5), _FEATURES)),
        F.col("tolerance_days").cast("double").alias("dip"),
        (side * _change(close, F.col("ma20"))).alias("distance"),
        _change(F.col("_past.high"), F.col("_past.low")).alias("range"),
        *((side * _change(close, F.col(f"_past._{n}"))).alias(f"move_{n}") for n in PAST_ROWS),
    )


def forecast_signal_gains(signals: DataFrame) -> DataFrame:
    """Each signal with the ``past_share`` of earlier ones that paid, and the learned ``chance`` that it pays.

    ``signals`` is the output of ``signal_features``; it is read for every year,
    so write it first. A year's model learns from the signals whose outcome was
    known before that year. Years without any have no rows.
    """
    ready = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(signals.withColumn("label", F.col("paid").cast("double")))
    # One row for each pair of calendar years.
    counts = signals.groupBy(F.year("signal_date").alias("year"), "known_year").agg(
        F.count("paid").alias("known"), F.count(F.when(F.col("paid"), 1)).alias("paid")
    ).collect()
    forecasts = []
    for year in sorted({row["year"] for row in counts}):
        past = [row for row in counts if row["known_year"] is not None and row["known_year"] < year]
        if not past:
            continue
        known = sum(row["known"] for row in past)
        share = sum(row["paid"] for row in past) / known
        rows = ready.where(F.year("signal_date") == year)
        if 0 < share < 1:
            model = LogisticRegression(regParam=PRIOR_SIGNALS / known).fit(ready.where(F.col("known_year") < year))
            chance = vector_to_array("probability")[1]
            rows = model.transform(rows)
        else:
            chance = F.lit(share)
        forecasts.append(
            rows.select(
                "symbol", "signal_date", "signal", "tolerance_days", "paid", F.lit(share).alias("past_share"), chance.alias("chance")
            )
        )
    if not forecasts:
        none = F.lit(None).cast("double")
        keys = ("symbol", "signal_date", "signal", "tolerance_days", "paid")
        return signals.where("false").select(*keys, none.alias("past_share"), none.alias("chance"))
    out = forecasts[0]
    for more in forecasts[1:]:
        out = out.unionByName(more)
    return out


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per year, the mean squared error of ``chance`` beside that of ``past_share``, over signals with a known outcome."""
    paid = F.col("paid").cast("double")
    return forecasts.where("paid is not null").groupBy(F.year("signal_date").alias("year")).agg(
        F.count("*").alias("signals"),
        F.avg((F.col("chance") - paid) ** 2).alias("chance_error"),
        F.avg((F.col("past_share") - paid) ** 2).alias("past_share_error"),
    )
