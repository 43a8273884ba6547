"""End-to-end loads: landed responses to cleaned bars merged into the bar table.

The stored table never carries stale averages: after a merge, moving averages
are recomputed per symbol over the whole merged history, so loading months
separately equals loading them at once and rows outside a reloaded range still
get averages from their true predecessors.

Stages that later stages read more than once (parsed payload rows) are written
to the job's work folder under ``spark.checkpoint.dir``; that cuts lineage, so
a lost executor recomputes from the written stage instead of from the raw
bodies, and each stage is parsed once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.bars import arrival_rank, dedup_bars, parse_elements, parse_rows, split_parsed
from ..operators.indicators import moving_averages
from ..operators.merge import merge_ranked, upsert_constituents
from ..operators.responses import (
    cells_frame,
    landed,
    month_manifest,
    payload_elements,
    resumed_choices,
    run_choices,
    select_from_landed,
    selected_elements,
    stopped_pairs,
)
from ..operators.universe import universe_snapshot
from ..schemas import BAR_COLUMNS, CONSTITUENTS, DAILY_PRICES, NAME_MAX_LENGTH, STORED_COLUMNS, SYMBOL_MAX_LENGTH
from ..sources.tables import create_tables, write_series, write_table


def with_averages(merged: DataFrame) -> DataFrame:
    """The merged bar table with all six moving averages recomputed, in storage column order."""
    return moving_averages(merged).select(*STORED_COLUMNS)


def merge_landed(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Stored bars with accepted payload rows merged in and the averages recomputed.

    Of several rows for a key the first to arrive counts; the merge picks it,
    so the rows need no de-duplication of their own.
    """
    ranked = accepted.withColumn("_rank", arrival_rank())
    return with_averages(merge_ranked(stored.select(*BAR_COLUMNS, "trend"), ranked))


def responses_in_range(responses: DataFrame, start_month=None, end_month=None) -> DataFrame:
    """Responses whose requested month lies in [start_month, end_month] (pushed to the scan)."""
    out = responses
    if start_month is not None:
        out = out.where(F.col("month") >= F.lit(start_month).cast("date"))
    if end_month is not None:
        out = out.where(F.col("month") <= F.lit(end_month).cast("date"))
    return out


def stage_landed(spark: SparkSession, responses: DataFrame, work_dir: str) -> DataFrame:
    """Parse every body once and write what ``landed`` gives, payload cells included, under ``work_dir``."""
    return spark.read.parquet(write_table(landed(responses, with_rows=True), f"{work_dir}/landed"))


def stage_rows(
    spark: SparkSession, elements: DataFrame, work_dir: str, counts: Observation | None = None
) -> DataFrame:
    """Write the typed payload rows of ``elements`` under ``work_dir`` and read them back.

    The written table cuts lineage, so a lost executor recomputes from it and
    later consumers never parse again. With ``counts`` the accepted and
    rejected rows are counted while they are written, without another pass.
    """
    rows = parse_elements(elements)
    if counts is not None:
        rows = rows.observe(
            counts,
            F.count(F.when(~F.col("short") & F.col("reason").isNull(), 1)).alias("accepted_rows"),
            F.count(F.when(~F.col("short") & F.col("reason").isNotNull(), 1)).alias("rejected_rows"),
        )
    return spark.read.parquet(write_table(rows, f"{work_dir}/payload_rows"))


def landed_rows(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects): the typed payload rows of the selected responses."""
    return split_parsed(parse_rows(cells_frame(selected_elements(responses))))


def landed_bars(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bars, rejects): clean bars from the selected responses and the rejected payload rows."""
    accepted, rejects = landed_rows(responses)
    return dedup_bars(accepted).select(*BAR_COLUMNS), rejects


def fetched_rows(responses: DataFrame) -> DataFrame:
    """Every accepted payload row of each run's choices, with the time of its fetch."""
    carry = ("fetched_at",)
    elements = payload_elements(run_choices(landed(responses, with_rows=True)), carry=carry)
    return split_parsed(parse_rows(cells_frame(elements, carry=carry)), carry=carry)[0]


def reload_range(stored: DataFrame, responses: DataFrame, start_month, end_month) -> DataFrame:
    """Reload a month range into the stored bars and recompute averages over the merged history.

    An inverted range loads nothing (the table comes back with fresh averages).
    """
    if start_month is not None and end_month is not None and _as_date(end_month) < _as_date(start_month):
        return with_averages(stored.select(*BAR_COLUMNS, "trend"))
    accepted, _ = landed_rows(responses_in_range(responses, start_month, end_month))
    return merge_landed(stored, accepted)


@dataclass
class ResumeResult:
    """Where a resumed load wrote its tables."""

    bars_path: str
    rejects_path: str
    open_pairs_path: str


def resume_load(
    spark: SparkSession, load_runs: DataFrame, responses: DataFrame, stored: DataFrame, work_dir: str
) -> ResumeResult:
    """Finish the runs that stopped part way, loading only the symbol-months they lack.

    1. Choose a response for every requested pair (``resumed_choices``).
    2. Write the payload rows of what the stopped runs had landed, then those of
       the pairs that later runs complete.
    3. Quarantine rejected rows and list the pairs that are still open.
    4. Merge both sets of rows into the stored bars at once, so that a day found
       in two months' bodies comes from the earlier month whichever was loaded
       first. Resuming again therefore changes nothing.
    """
    pairs = stopped_pairs(load_runs)
    chosen = write_table(resumed_choices(load_runs, landed(responses, with_rows=True)), f"{work_dir}/choices")
    choices = spark.read.parquet(chosen)
    before = stage_rows(spark, payload_elements(choices.where(~F.col("resumed"))), f"{work_dir}/before")
    resumed = stage_rows(spark, payload_elements(choices.where("resumed")), f"{work_dir}/resumed")
    accepted, rejects = split_parsed(before.unionByName(resumed))
    still_open = pairs.select("symbol", "month").join(choices, ["symbol", "month"], "left_anti")
    return ResumeResult(
        write_series(merge_landed(stored, accepted), f"{work_dir}/daily_bars"),
        write_table(rejects, f"{work_dir}/rejects"),
        write_table(still_open, f"{work_dir}/open_pairs"),
    )


def incremental_refresh(stored: DataFrame, load_runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Apply every incremental run's re-fetch to the stored bars in run order, then recompute averages.

    Equivalent to upserting run after run: the final value of a key is the one
    from the latest run (started_at, then run_id) that produced it, and within
    a run the first-arriving row. It is computed in one set-based pass: every
    run's bars get a precedence rank and one aggregation per key picks the
    winner.
    """
    runs = load_runs.where(F.col("run_kind") == "incremental").select("run_id", "started_at")
    own = responses.join(runs.select("run_id"), "run_id", "left_semi")
    elements = payload_elements(run_choices(landed(own, with_rows=True)), carry=("run_id",))
    accepted, _ = split_parsed(parse_rows(cells_frame(elements, carry=("run_id",))), carry=("run_id",))
    ranked = accepted.join(runs, "run_id").withColumn(
        "_rank", F.struct("started_at", "run_id", arrival_rank().alias("arrival"))
    )
    return with_averages(merge_ranked(stored.select(*BAR_COLUMNS, "trend"), ranked))


def load_summary(load_runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run: requested, usable, empty and missing months, bars accepted, and an ok/no_bars status."""
    pairs = month_manifest(load_runs).select("run_id", "symbol", "month")
    choices = run_choices(landed(responses, with_rows=True)).join(pairs, ["run_id", "symbol", "month"], "left_semi")
    elements = payload_elements(choices, carry=("run_id",))
    accepted, _ = split_parsed(parse_rows(cells_frame(elements, carry=("run_id",))), carry=("run_id",))
    bars = accepted.select("run_id", "trade_date", "symbol").distinct().groupBy("run_id").agg(
        F.count(F.lit(1)).alias("bars")
    )
    empty = ~F.coalesce((F.col("stat") == "OK") & (F.col("data_rows") > 0), F.lit(False))
    usable = choices.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("usable"), F.count(F.when(empty, 1)).alias("empty")
    )
    requested = pairs.groupBy("run_id").agg(F.count(F.lit(1)).alias("requested"))
    out = load_runs.select("run_id", "run_kind")
    for part in (requested, usable, bars):
        out = out.join(part, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_id",
        "run_kind",
        F.coalesce(F.col("requested"), zero).cast("bigint").alias("requested"),
        F.coalesce(F.col("usable"), zero).cast("bigint").alias("usable"),
        (F.coalesce(F.col("requested"), zero) - F.coalesce(F.col("usable"), zero)).cast("bigint").alias("missing"),
        F.coalesce(F.col("empty"), zero).cast("bigint").alias("empty"),
        F.coalesce(F.col("bars"), zero).cast("bigint").alias("bars"),
        F.when(F.coalesce(F.col("bars"), zero) == 0, F.lit("no_bars")).otherwise(F.lit("ok")).alias("status"),
    )


def fill_tables(spark: SparkSession, bars: DataFrame, constituents: DataFrame, root: str) -> dict[str, str]:
    """Create or reset the stored tables under ``root`` and fill them; returns their paths by name.

    Values are stored as given. A row with a text longer than its column goes
    to ``rejects`` instead, with the limit it breaks.
    """
    tables = create_tables(spark, root, reset=True)
    rejects = []
    for name, rows, limits in (
        ("daily_prices", with_averages(bars.select(*BAR_COLUMNS, "trend")), {"symbol": SYMBOL_MAX_LENGTH}),
        ("constituents", constituents, {"symbol": SYMBOL_MAX_LENGTH, "name": NAME_MAX_LENGTH, "source": NAME_MAX_LENGTH}),
    ):
        schema = DAILY_PRICES if name == "daily_prices" else CONSTITUENTS
        typed = rows.select(*(F.col(f.name).cast(f.dataType) for f in schema))
        broken = F.filter(
            F.array(*(F.when(F.length(c) > n, F.lit(f"{c}_length")) for c, n in limits.items())), lambda x: x.isNotNull()
        )
        judged = typed.withColumn("_broken", broken)
        judged.where(F.size("_broken") == 0).drop("_broken").write.mode("append").parquet(tables[name])
        rejects.append(
            judged.where(F.size("_broken") > 0).select(
                F.lit(name).alias("table_name"), F.to_json(F.struct(*schema.names)).alias("row"), F.col("_broken").alias("limits")
            )
        )
    tables["rejects"] = f"{root.rstrip('/')}/rejects"
    rejects[0].unionByName(rejects[1]).write.mode("overwrite").parquet(tables["rejects"])
    return tables


def stored_rows(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """The rows of both stored tables as one, with NULL in columns that a row's table lacks."""
    prices = spark.read.schema(DAILY_PRICES).parquet(tables["daily_prices"])
    members = spark.read.schema(CONSTITUENTS).parquet(tables["constituents"])
    both = prices.withColumnRenamed("trade_date", "row_date").withColumn("table_name", F.lit("prices")).unionByName(
        members.withColumnRenamed("snapshot_date", "row_date").withColumn("table_name", F.lit("constituents")),
        allowMissingColumns=True,
    )
    return both.select("table_name", "row_date", *(c for c in both.columns if c not in ("table_name", "row_date")))


@dataclass
class LoadResult:
    """Where an ingest run wrote its tables, and what it counted."""

    bars_path: str
    constituents_path: str
    rejects_path: str
    counts: dict = field(default_factory=dict)


class EmptyLoadError(RuntimeError):
    """A load accepted no bars at all."""


def ingest_history(
    spark: SparkSession,
    responses: DataFrame,
    stored: DataFrame,
    listing_feed: DataFrame,
    constituents: DataFrame,
    work_dir: str,
    snapshot_date,
) -> LoadResult:
    """Load landed responses into the bar table and refresh the universe.

    1. Parse the bodies once and write the chosen payload rows (with reject
       reasons) to the work folder, counting accepted and rejected rows while
       writing.
    2. Quarantine the rejected rows. Fail when no row was accepted.
    3. Merge the accepted rows into the stored bars, recompute the averages
       over the merged history and write the table clustered by symbol and
       sorted by date.
    4. Upsert a universe snapshot of the listing feed into the constituents.

    What was counted is returned and written to ``load_counts``.
    """
    counts = Observation("payload_rows")
    rows = stage_rows(spark, selected_elements(responses), work_dir, counts=counts)
    metrics = dict(counts.get)
    if metrics.get("accepted_rows", 0) == 0:
        raise EmptyLoadError("the load accepted no bars")
    accepted, rejects = split_parsed(rows)
    rejects_path = write_table(rejects, f"{work_dir}/rejects")
    stored_rows = Observation("stored_rows")
    merged = merge_landed(stored, accepted)
    bars_path = write_series(merged.observe(stored_rows, F.count(F.lit(1)).alias("bars")), f"{work_dir}/daily_bars")
    snapshot = universe_snapshot(listing_feed, snapshot_date, "exchange_list")
    constituents_path = write_table(upsert_constituents(constituents, snapshot), f"{work_dir}/constituents")
    metrics.update(stored_rows.get)
    spark.createDataFrame([metrics], ", ".join(f"{name} bigint" for name in metrics)).write.parquet(f"{work_dir}/load_counts")
    return LoadResult(bars_path, constituents_path, rejects_path, metrics)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def monthly_backfill_replay(spark: SparkSession, stored: DataFrame, responses: DataFrame, state_dir: str) -> DataFrame:
    """Rebuild the bar table by loading requested months one at a time in calendar order.

    The step for a month writes the bars that this month's responses give;
    ``table_after`` merges the steps up to any month into the stored bars. A
    later month never overrides a row loaded from an earlier one, which is the
    arrival order the one-shot load uses, so the final table equals loading
    everything at once.

    Bodies are parsed once, before the first step, into rows partitioned by
    month. A replay that stopped goes on after its last completed month without
    parsing again; a ``state_dir`` therefore belongs to one set of responses.
    What a stopped step left half written is never read.
    """
    rows = parse_elements(selected_elements(responses))
    parsed = _finished(spark, f"{state_dir}/parsed")
    if not parsed:
        path = f"{state_dir}/rows-{uuid.uuid4().hex[:8]}"
        rows.repartition("month", "symbol").write.partitionBy("month").parquet(path)
        parsed = [_finish(spark, f"{state_dir}/parsed", None, path)]
    accepted, _ = split_parsed(spark.read.schema(rows.schema).parquet(parsed[0][1]))
    done = {month for month, _ in _finished(spark, f"{state_dir}/steps")}
    # One row per calendar month.
    months = sorted(row["month"] for row in accepted.select("month").distinct().collect())
    for month in months:
        if month not in done:
            path = f"{state_dir}/{month.isoformat()}-{uuid.uuid4().hex[:8]}"
            bars = dedup_bars(accepted.where(F.col("month") == F.lit(month)))
            bars.select(*BAR_COLUMNS, "month").write.parquet(path)
            _finish(spark, f"{state_dir}/steps", month, path)
    return table_after(spark, stored, state_dir)


def table_after(spark: SparkSession, stored: DataFrame, state_dir: str, month: dt.date | None = None) -> DataFrame:
    """The bar table as the replay in ``state_dir`` had it after ``month`` (after its last step, if None)."""
    table = stored.select(*BAR_COLUMNS, "trend")
    paths = [path for step, path in _finished(spark, f"{state_dir}/steps") if month is None or step <= month]
    if not paths:
        return with_averages(table)
    steps = spark.read.parquet(*paths)
    return with_averages(merge_ranked(table, steps.withColumn("_rank", -F.unix_date("month"))))


def _finish(spark: SparkSession, log: str, month: dt.date | None, path: str) -> tuple[dt.date | None, str]:
    """Note in ``log`` that ``path`` is written completely."""
    note = spark.range(1, numPartitions=1).select(F.lit(month).cast("date").alias("month"), F.lit(path).alias("path"))
    note.write.mode("append").parquet(log)
    return month, path


def _finished(spark: SparkSession, log: str) -> list[tuple[dt.date | None, str]]:
    """What ``log`` notes: one row for each finished step; nothing when it was never written."""
    try:
        return [tuple(row) for row in spark.read.schema("month date, path string").parquet(log).collect()]
    except AnalysisException:
        return []
