"""Index universe and listing history: snapshots, changes, as-of lookups.

Universe snapshots are dated (quarter ends); the universe on a date is the
latest snapshot at or before it. Date-to-snapshot lookups are as-of joins
done the Spark way: the distinct dates involved (bounded by the calendar, not
by the data volume) are tagged with the snapshot in effect using a running
``last(..., ignorenulls)`` window, and then joined back by equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import blank_to_null, clean_symbol, strip_space, utc_day_end


def _clean_constituents(constituents: DataFrame) -> DataFrame:
    """Constituents with trimmed symbols and names (empty names NULL), one row per trimmed symbol.

    When trimming makes two symbols equal the larger name wins, NULL last.
    """
    trimmed = constituents.select(
        "snapshot_date",
        strip_space("symbol").alias("symbol"),
        blank_to_null("name").alias("name"),
        "source",
    )
    best = F.max(F.struct(F.col("name").isNotNull().alias("_has"), "name", "source"))
    return trimmed.groupBy("snapshot_date", "symbol").agg(best.alias("v")).select(
        "snapshot_date", "symbol", "v.name", "v.source"
    )


def universe_snapshot(listing_feed: DataFrame, snapshot_date, source: str = "exchange_list") -> DataFrame:
    """Constituent rows for a date: every cleaned code listed by the end of that UTC day.

    Name is the code's latest message's name (ties: larger name), trimmed,
    empty as NULL; ``source`` is the parameter for every row.
    """
    day = F.lit(snapshot_date).cast("date")
    msgs = listing_feed.where(F.col("received_at") < utc_day_end(day)).select(
        clean_symbol("code").alias("symbol"), blank_to_null("name").alias("name"), "received_at"
    )
    msgs = msgs.where(F.col("symbol") != "")
    latest = msgs.groupBy("symbol").agg(F.max_by("name", F.struct("received_at", "name")).alias("name"))
    return latest.select(day.alias("snapshot_date"), "symbol", "name", F.lit(source).alias("source"))


def constituent_changes(constituents: DataFrame) -> DataFrame:
    """Symbols added, removed and renamed between consecutive snapshots."""
    clean = _clean_constituents(constituents)
    dates = clean.select("snapshot_date").distinct()
    # One row per snapshot date: a small, calendar-bounded table.
    ordered = dates.withColumn("prev_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))
    pairs = ordered.where(F.col("prev_date").isNotNull())
    later = clean.join(pairs, "snapshot_date").select("snapshot_date", "symbol", F.col("name").alias("new_name"))
    earlier = clean.join(pairs.withColumnRenamed("snapshot_date", "_next"), clean.snapshot_date == F.col("prev_date")).select(
        F.col("_next").alias("snapshot_date"), "symbol", F.col("name").alias("old_name"), F.lit(True).alias("_was")
    )
    later = later.withColumn("_is", F.lit(True))
    both = later.join(earlier, ["snapshot_date", "symbol"], "full_outer")
    change = (
        F.when(F.col("_was").isNull(), F.lit("added"))
        .when(F.col("_is").isNull(), F.lit("removed"))
        .when(~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("renamed"))
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "snapshot_date", "symbol", "change", "old_name", "new_name"
    )


def universe_as_of(constituents: DataFrame, as_of) -> DataFrame:
    """The universe in effect on ``as_of``: rows of the latest snapshot on or before it."""
    day = F.lit(as_of).cast("date")
    clean = _clean_constituents(constituents)
    latest = clean.where(F.col("snapshot_date") <= day).agg(F.max("snapshot_date").alias("snapshot_date"))
    return clean.join(F.broadcast(latest), "snapshot_date").select("symbol", "name", "source", "snapshot_date")


def snapshot_in_effect(dates: DataFrame, constituents: DataFrame, date_col: str = "signal_date") -> DataFrame:
    """Map each distinct date to the latest snapshot date at or before it (NULL before the first)."""
    snaps = constituents.select(F.col("snapshot_date").alias("d")).distinct().withColumn("_snap", F.col("d"))
    days = dates.select(F.col(date_col).alias("d")).distinct().withColumn("_snap", F.lit(None).cast("date"))
    timeline = snaps.unionByName(days)
    # Snapshot markers sort before same-day dates, so a date sees its own day's snapshot.
    w = Window.orderBy("d", F.col("_snap").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = timeline.withColumn("snapshot_date", F.last("_snap", ignorenulls=True).over(w))
    return tagged.groupBy(F.col("d").alias(date_col)).agg(F.max("snapshot_date").alias("snapshot_date"))


def universe_signals(signals: DataFrame, constituents: DataFrame) -> DataFrame:
    """Signals of symbols that belonged to the universe on the signal date."""
    clean = _clean_constituents(constituents)
    in_effect = snapshot_in_effect(signals, constituents)
    tagged = signals.join(in_effect, "signal_date").where(F.col("snapshot_date").isNotNull())
    members = clean.select("snapshot_date", "symbol", "name")
    return tagged.join(members, ["snapshot_date", "symbol"]).select(
        "symbol", "signal_date", "buy_or_sell", "snapshot_date", "name"
    )


def listing_history(listing_feed: DataFrame) -> DataFrame:
    """Dated spans of each symbol's (name, market) from the listing feed.

    A span starts at a symbol's first message and wherever (name, market)
    changes from the previous message (NULL equal to NULL). Identical messages
    count once. Messages per symbol are few, so the per-symbol window is small.
    """
    msgs = listing_feed.dropDuplicates().select(
        clean_symbol("code").alias("symbol"), "received_at", blank_to_null("name").alias("name"), "market"
    )
    msgs = msgs.where(F.col("symbol") != "")
    w = Window.partitionBy("symbol").orderBy(
        "received_at", F.col("name").asc_nulls_first(), F.col("market").asc_nulls_first()
    )
    prev_name, prev_market = F.lag("name").over(w), F.lag("market").over(w)
    first = F.row_number().over(w) == 1
    starts = msgs.withColumn(
        "_start", first | ~(F.col("name").eqNullSafe(prev_name) & F.col("market").eqNullSafe(prev_market))
    ).where(F.col("_start"))
    nxt = F.lead("received_at").over(Window.partitionBy("symbol").orderBy("received_at", F.col("name").asc_nulls_first(), F.col("market").asc_nulls_first()))
    return starts.select(
        "symbol",
        F.col("received_at").alias("valid_from"),
        nxt.alias("valid_to"),
        "name",
        "market",
    ).withColumn("is_current", F.col("valid_to").isNull())


def signals_with_names(signals: DataFrame, history: DataFrame) -> DataFrame:
    """Each signal with the listed name and market valid at the end of its UTC day (NULL when none)."""
    end = utc_day_end(F.col("signal_date"))
    spans = history.select(
        F.col("symbol").alias("_sym"), "valid_from", "valid_to", "name", "market"
    )
    cond = (
        (F.col("symbol") == F.col("_sym"))
        & (F.col("valid_from") < end)
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= end))
    )
    joined = signals.join(spans, cond, "left")
    return joined.select("symbol", "signal_date", "buy_or_sell", "name", "market")
