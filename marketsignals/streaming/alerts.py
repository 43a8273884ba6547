"""Alerts on load runs that fall silent before they have tried all that they were asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.responses import month_manifest
from .ingest import run_to_end
from .sources import BatchResults, batch_folder, with_batch

PATIENCE = "5 minutes"
_BUCKETS = 64


def run_silences(load_runs: DataFrame, landed: DataFrame, patience: str = PATIENCE) -> DataFrame:
    """Moments after which a run with open requests is not heard of for longer than ``patience``.

    A run is heard of when it starts and with every response it lands, usable or
    not; a request is open until one has landed for its symbol and month.
    ``resumed_at`` is the next such moment. Without one the silence may still be
    short: whoever reads it compares ``silent_since`` with the time.
    """
    requests = month_manifest(load_runs)
    answered = landed.groupBy("run_id", "symbol", "month").agg(F.min("fetched_at").alias("moment"))
    answered = answered.join(requests, ["run_id", "symbol", "month"], "left_semi").groupBy("run_id", "moment").agg(F.count("*").alias("closed"))
    heard = landed.select("run_id", F.col("fetched_at").alias("moment")).unionByName(
        load_runs.select("run_id", F.col("started_at").alias("moment"))
    )
    moments = heard.distinct().join(answered, ["run_id", "moment"], "left")
    in_time = Window.partitionBy("run_id").orderBy("moment")
    closed = F.sum(F.coalesce("closed", F.lit(0))).over(in_time)
    followed = moments.select("run_id", "moment", closed.alias("closed"), F.lead("moment").over(in_time).alias("resumed_at"))
    asked = requests.groupBy("run_id").agg(F.count("*").alias("requests"))
    late = F.col("resumed_at").isNull() | (F.col("resumed_at") > F.col("moment") + F.expr(f"INTERVAL {patience}"))
    return (
        followed.join(asked, "run_id")
        .where((F.col("requests") > F.col("closed")) & late)
        .select("run_id", F.col("moment").alias("silent_since"), (F.col("requests") - F.col("closed")).alias("open_requests"), "resumed_at")
    )


class StalledRunAlerts:
    """``foreachBatch`` handler that judges anew the runs each micro-batch has responses of.

    Only who answered what, and when, is kept of a response. ``alerts`` may be read
    after any batch, while the stream goes on.
    """

    columns = "run_id long, symbol string, month date, fetched_at timestamp"

    def __init__(self, spark: SparkSession, load_runs: DataFrame, work_dir: str, patience: str = PATIENCE):
        self.spark = spark
        self.runs = load_runs
        self.patience = patience
        self.landed_path = f"{work_dir}/landed"
        # Runs that nothing has landed for are silent since they started.
        self.unheard = run_silences(load_runs, spark.createDataFrame([], self.columns), patience)
        self.silences = BatchResults(spark, f"{work_dir}/silences", self.unheard.schema, ["run_id"])
        self.clock = BatchResults(spark, f"{work_dir}/clock", spark.createDataFrame([], "part int, latest timestamp").schema, ["part"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        light = batch.select("run_id", "symbol", "month", "fetched_at").distinct()
        light = light.withColumn("bucket", F.pmod(F.xxhash64("run_id"), F.lit(_BUCKETS)).cast("int"))
        own = batch_folder(self.landed_path, batch_id)
        light.write.partitionBy("bucket").parquet(own)
        new = self.spark.read.schema(light.schema).parquet(own)
        # At most ``_BUCKETS`` small numbers.
        buckets = [row["bucket"] for row in new.select("bucket").distinct().collect()]
        if not buckets:
            return
        touched = new.select("run_id").distinct()
        landed = self.spark.read.schema(with_batch(light.schema)).parquet(self.landed_path)
        landed = landed.where(F.col("bucket").isin(buckets)).join(touched, "run_id", "left_semi")
        runs = self.runs.join(touched, "run_id", "left_semi")
        self.silences.add(run_silences(runs, landed, self.patience), touched, batch_id)
        # Batches may be out of order, so each adds its own latest time.
        latest = new.agg(F.max("fetched_at").alias("latest")).withColumn("part", F.lit(batch_id).cast("int"))
        self.clock.add(latest, latest.select("part"), batch_id)

    def alerts(self) -> DataFrame:
        """Every silence that has lasted too long by the latest time that any response was fetched."""
        now = self.clock.current().agg(F.max("latest").alias("latest"))
        lasted = F.col("latest") > F.col("silent_since") + F.expr(f"INTERVAL {self.patience}")
        # One row with the time.
        return self.silences.current(self.unheard).join(F.broadcast(now), lasted).drop("latest")


def run_stalled_run_alerts(
    spark: SparkSession, stream: DataFrame, load_runs: DataFrame, work_dir: str, timeout_seconds: int | None = None
) -> DataFrame:
    """Watch the landing stream until the available input is consumed; a restart with ``work_dir`` goes on from there."""
    watcher = StalledRunAlerts(spark, load_runs, work_dir)
    run_to_end(watcher, stream, work_dir, timeout_seconds)
    return watcher.alerts()
