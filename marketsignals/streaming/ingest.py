"""Continuous ingest: keep the merged bar table (and its signals) current as responses land.

Each micro-batch of landed responses is parsed once and appended, without its
bodies, to a table of what has landed; then only the symbols the batch touches are recomputed from everything landed
for them: selection, cleaning, de-duplication, the merge into the starting
bar table, the moving averages and, optionally, every Granville signal. Other
symbols' rows carry over unchanged. Because the recomputation starts from all
landed responses of a symbol, a re-fetch with a later fetch time replaces the
earlier choice, a late response for an old month re-merges that month and
every later average it affects, and signals no longer supported by restated
bars disappear. The result after the whole stream equals the one-shot load.

Landed responses lie in folders by a hash of their symbol, so a micro-batch reads
only those its symbols fall in. Results are added batch by batch (``BatchResults``):
the newest rows of a symbol count. Progress lives in the streaming checkpoint; a
batch that was stopped half way is simply run again, since landed copies count once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import clean_symbol, is_json_object, usable, utc_day
from ..operators.bars import parse_rows, split_parsed
from ..operators.responses import CELL_COLUMNS, cells_frame, landed, payload_elements, select_from_landed
from ..operators.signals import full_signal_scan
from ..plans.load import landed_rows, merge_landed, with_averages
from ..schemas import BAR_COLUMNS, EXCHANGE_RESPONSES
from .sources import BatchResults, batch_folder, with_batch


class BarTableUpdater:
    """``foreachBatch`` handler that recomputes the bars, rejects and signals of the symbols in each micro-batch."""

    def __init__(
        self, spark: SparkSession, base_bars: DataFrame, work_dir: str, with_signals: bool = False, buckets: int = 64
    ):
        self.spark = spark
        self.base = base_bars.select(*BAR_COLUMNS, "trend")
        self.buckets = buckets
        self.landed_path, self.touched_path, self.parsed_path = (f"{work_dir}/{name}" for name in ("landed", "touched", "parsed"))
        self.initial_bars = with_averages(self.base)
        self.initial_signals = full_signal_scan(self.initial_bars)
        _, no_rejects = landed_rows(spark.createDataFrame([], EXCHANGE_RESPONSES))
        self.bars = BatchResults(spark, f"{work_dir}/daily_bars", self.initial_bars.schema, ["symbol"])
        self.rejects = BatchResults(spark, f"{work_dir}/rejects", no_rejects.schema, ["symbol"])
        self.signals = None
        if with_signals:
            self.signals = BatchResults(spark, f"{work_dir}/signals", self.initial_signals.schema, ["symbol"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = landed(batch, with_rows=True).withColumn("clean", clean_symbol("symbol"))
        new = new.withColumn("bucket", F.pmod(F.xxhash64("clean"), F.lit(self.buckets)).cast("int"))
        own = batch_folder(self.landed_path, batch_id)
        new.write.partitionBy("bucket").parquet(own)
        codes = self.spark.read.schema(new.schema).parquet(own).select("clean", "bucket").distinct()
        # Written once, the codes are a small table that joins can hand to every task.
        touched = self._written(codes, self.touched_path, batch_id)
        # At most ``buckets`` small numbers.
        buckets = [row["bucket"] for row in touched.select("bucket").distinct().collect()]
        if not buckets:
            return
        light = self.spark.read.schema(with_batch(new.schema)).parquet(self.landed_path).where(F.col("bucket").isin(*buckets))
        chosen = select_from_landed(light.join(touched, ["clean", "bucket"], "left_semi"))
        typed = parse_rows(cells_frame(payload_elements(chosen)))
        # Bars and rejects both come from these rows; only rejected ones keep their texts.
        texts = {c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in CELL_COLUMNS}
        accepted, rejects = split_parsed(self._written(typed.withColumns(texts), self.parsed_path, batch_id))
        symbols = touched.select(F.col("clean").alias("symbol"))
        bars = self.bars.add(merge_landed(self.base.join(symbols, "symbol", "left_semi"), accepted), symbols, batch_id)
        self.rejects.add(rejects.withColumn("symbol", clean_symbol("symbol")), symbols, batch_id)
        if self.signals is not None:
            self.signals.add(full_signal_scan(bars), symbols, batch_id)

    def _written(self, rows: DataFrame, path: str, batch_id: int) -> DataFrame:
        """``rows`` written to a new folder under ``path`` and read back."""
        own = batch_folder(path, batch_id)
        rows.write.parquet(own)
        return self.spark.read.schema(rows.schema).parquet(own)

    def results(self) -> tuple[DataFrame, DataFrame | None]:
        """The current bars and signals, of every symbol."""
        signals = None if self.signals is None else self.signals.current(self.initial_signals)
        return self.bars.current(self.initial_bars), signals


def run_streaming_ingest(
    spark: SparkSession,
    stream: DataFrame,
    base_bars: DataFrame,
    work_dir: str,
    with_signals: bool = False,
    timeout_seconds: int | None = None,
    buckets: int = 64,
):
    """Run the ingest stream until the available input is consumed; return (bars, signals or None).

    The checkpoint under ``work_dir`` makes the run restartable: starting it
    again with the same ``work_dir`` resumes after the last finished batch.
    """
    updater = BarTableUpdater(spark, base_bars, work_dir, with_signals, buckets)
    run_to_end(updater, stream, work_dir, timeout_seconds)
    return updater.results()


class LatestPollsUpdater:
    """``foreachBatch`` handler that keeps the newest intraday version of each (symbol, trade_date) of poll runs.

    Each usable OK response is cleaned on its own; the value comes from the
    latest-fetched response containing the date (ties: larger response id;
    within a body the first position). ``versions`` is the number of distinct
    responses containing the date. A batch adds its cleaned rows to folders by
    trading day and recounts only the days of the symbols it brings, so the
    stream keeps no state and copies count once.
    """

    columns = "symbol string, trade_date date, shares bigint, close decimal(10,2), versions int, last_fetched_at timestamp"

    def __init__(self, spark: SparkSession, poll_runs: DataFrame, work_dir: str):
        self.spark = spark
        self.runs = poll_runs.select("run_id")
        self.versions_path = f"{work_dir}/versions"
        self.latest = BatchResults(spark, f"{work_dir}/latest", StructType.fromDDL(self.columns), ["symbol", "trade_date"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        polls = batch.join(self.runs, "run_id", "left_semi")
        elements = payload_elements(landed(polls, with_rows=True), carry=("fetched_at",))
        accepted, _ = split_parsed(parse_rows(cells_frame(elements, carry=("fetched_at",))), carry=("fetched_at",))
        new = accepted.select("symbol", "shares", "close", "fetched_at", "response_id", "position", "trade_date")
        own = batch_folder(self.versions_path, batch_id)
        new.repartition("trade_date").write.partitionBy("trade_date").parquet(own)
        touched = self.spark.read.schema(new.schema).parquet(own).select("symbol", "trade_date").distinct()
        # One row for each trading day that the batch has.
        days = [row["trade_date"] for row in touched.select("trade_date").distinct().collect()]
        if not days:
            return
        versions = self.spark.read.schema(with_batch(new.schema)).parquet(self.versions_path).where(F.col("trade_date").isin(days))
        order = F.struct("fetched_at", "response_id", (-F.col("position")).alias("p"))
        found = versions.join(touched, ["symbol", "trade_date"], "left_semi").groupBy("symbol", "trade_date").agg(
            F.max_by(F.struct("shares", "close"), order).alias("v"),
            F.countDistinct("response_id").cast("int").alias("versions"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        self.latest.add(found.select("*", "v.*"), touched, batch_id)

    def results(self) -> DataFrame:
        return self.latest.current()


class FetchHealthUpdater:
    """``foreachBatch`` handler that keeps hourly fetch-health counts per endpoint current.

    A batch adds its light rows, without bodies, to folders by fetch day and
    recounts the hours it touches from all rows landed for them. Late rows thus
    count in their own hour and copies once, while the stream keeps no state.
    Both tables have a folder for each batch, which a replay writes again.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.landed_path = f"{work_dir}/landed"
        self.counts_path = f"{work_dir}/counts"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        status = F.col("http_status")
        light = batch.where(F.col("fetched_at").isNotNull()).select(
            "response_id",
            F.window("fetched_at", "1 hour")["start"].alias("window_start"),
            "attempt",
            usable("http_status", "body").alias("is_usable"),
            (status.isNull() | (status != 200)).alias("has_failed"),
            ((status == 200) & ~is_json_object("body")).alias("is_bad"),
            utc_day("fetched_at").alias("fetch_day"),
        )
        own = f"{self.landed_path}/batch={batch_id}"
        light.repartition("fetch_day", "window_start").write.mode("overwrite").partitionBy("fetch_day").parquet(own)
        written = self.spark.read.schema(light.schema).parquet(own)
        # One row for each day that the batch has responses of.
        days = [row["fetch_day"] for row in written.select("fetch_day").distinct().collect()]
        landed = self.spark.read.schema(light.schema).parquet(self.landed_path).where(F.col("fetch_day").isin(days))
        counts = (
            landed.join(written.select("window_start").distinct(), "window_start", "left_semi")
            .dropDuplicates(["response_id"])
            .groupBy("window_start", "attempt")
            .agg(
                F.count(F.lit(1)).alias("responses"),
                F.count_if("is_usable").alias("usable"),
                F.count_if("has_failed").alias("failed"),
                F.count_if("is_bad").alias("bad_body"),
            )
        )
        counts.withColumn("as_of", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{self.counts_path}/batch={batch_id}"
        )

    def counts(self) -> DataFrame:
        """The newest counts of every hour and endpoint."""
        names = ["responses", "usable", "failed", "bad_body"]
        columns = "window_start timestamp, attempt int, " + ", ".join(f"{name} bigint" for name in names)
        try:
            written = self.spark.read.schema(f"{columns}, as_of bigint").parquet(self.counts_path)
        except AnalysisException:  # nothing has arrived yet
            return self.spark.createDataFrame([], columns)
        newest = written.groupBy("window_start", "attempt").agg(F.max_by(F.struct(*names), "as_of").alias("c"))
        return newest.select("window_start", "attempt", "c.*")


def run_to_end(updater, stream: DataFrame, work_dir: str, timeout_seconds: int | None = None) -> None:
    """Feed the available input to ``updater``; a restart with ``work_dir`` goes on from there."""
    query = (
        stream.writeStream.foreachBatch(updater)
        .option("checkpointLocation", f"{work_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_seconds)


def run_fetch_health(spark: SparkSession, stream: DataFrame, work_dir: str, timeout_seconds: int | None = None) -> DataFrame:
    """Count fetch health until the available input is consumed."""
    updater = FetchHealthUpdater(spark, work_dir)
    run_to_end(updater, stream, work_dir, timeout_seconds)
    return updater.counts()


def run_latest_polls(
    spark: SparkSession, stream: DataFrame, poll_runs: DataFrame, work_dir: str, timeout_seconds: int | None = None
) -> DataFrame:
    """Follow the poll runs until the available input is consumed."""
    updater = LatestPollsUpdater(spark, poll_runs, work_dir)
    run_to_end(updater, stream, work_dir, timeout_seconds)
    return updater.results()
