"""Which signals were known when: every month's end is a cut, at which the bars landed so far are scanned again.

A symbol's bars change only at cuts before which one of its months got another
response. Each such cut begins a new version of the series; the stored bars
alone are version 0. All versions of all symbols are scanned in one job, as if
each were a symbol of its own. There are at most as many as calendar months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import clean_symbol
from ..operators.bars import arrival_rank, parse_rows, split_parsed
from ..operators.responses import cells_frame, choices_at_cuts, landed, payload_elements
from ..operators.signals import full_signal_scan
from ..sources.tables import write_table


def series_versions(choices: DataFrame) -> DataFrame:
    """Per symbol, its ``versions``: ``number``, the cut it is ``known_at`` (NULL for 0) and the ``next_at``."""
    cuts = choices.groupBy(clean_symbol("symbol").alias("symbol")).agg(F.sort_array(F.collect_set("known_at")).alias("cuts"))
    numbers = F.sequence(F.lit(0), F.size("cuts"))
    return cuts.select(
        "symbol",
        F.transform(
            numbers,
            lambda n: F.struct(
                n.alias("number"),
                F.when(n > 0, F.get("cuts", n - 1)).alias("known_at"),
                F.get("cuts", n).alias("next_at"),
            ),
        ).alias("versions"),
    )


def bars_by_version(stored: DataFrame, choices: DataFrame) -> DataFrame:
    """The closes of every version of every series; ``series`` is the symbol with its version.

    As in a load, a landed row takes the place of the stored one, an empty close included.
    """
    versions = series_versions(choices)
    span = ("known_at", "until")
    accepted, _ = split_parsed(parse_rows(cells_frame(payload_elements(choices, carry=span), carry=span)), carry=span)
    rank = arrival_rank()
    current = F.filter(
        "versions",
        lambda v: (v["known_at"] >= F.col("known_at")) & (F.col("until").isNull() | (v["known_at"] < F.col("until"))),
    )
    new = accepted.select("symbol", "trade_date", "close", *span, rank.alias("rank")).join(versions, "symbol")
    new = new.select("symbol", "trade_date", "close", "rank", F.explode(current).alias("version"))
    old = stored.select("symbol", "trade_date", "close").join(versions, "symbol")
    old = old.select(
        "symbol", "trade_date", "close", F.lit(None).cast(new.schema["rank"].dataType).alias("rank"), F.explode("versions").alias("version")
    )
    return (
        old.unionByName(new)
        .select(F.struct("symbol", "version").alias("series"), "trade_date", "close", "rank")
        # The scan's windows use the same partitions.
        .repartition("series")
        .groupBy("series", "trade_date")
        .agg(F.max_by("close", F.struct(F.col("rank").isNotNull(), "rank")).alias("close"))
    )


def signal_revisions(spark: SparkSession, stored: DataFrame, responses: DataFrame, work_dir: str) -> DataFrame:
    """The signals that each month's end added to those known before, or withdrew.

    ``known_at`` is the first day of the next month, in UTC. The first changes
    are those against the stored bars alone. Close, average and trend are those
    of the version that has the signal.
    """
    written = write_table(choices_at_cuts(landed(responses, with_rows=True)), f"{work_dir}/choices")
    bars = bars_by_version(stored, spark.read.parquet(written))
    signals = full_signal_scan(bars.withColumnRenamed("series", "symbol")).select(
        "symbol.*", "signal_date", "signal", "tolerance_days", "close", "ma20", "trend"
    )
    number = F.col("version.number")
    same = Window.partitionBy("symbol", "signal_date", "signal", "tolerance_days").orderBy(number)
    before, after = F.lag(number, 1, -1).over(same), F.lead(number, 1, -1).over(same)
    changes = F.array(
        F.when((number > 0) & (before != number - 1), F.struct(F.col("version.known_at").alias("known_at"), F.lit("added").alias("change"))),
        F.when(
            F.col("version.next_at").isNotNull() & (after != number + 1),
            F.struct(F.col("version.next_at").alias("known_at"), F.lit("withdrawn").alias("change")),
        ),
    )
    return (
        signals.withColumn("changes", changes)
        .select("*", F.inline(F.filter("changes", lambda change: change.isNotNull())))
        .select("known_at", "symbol", "signal_date", "signal", "tolerance_days", "change", "close", "ma20", "trend")
    )
