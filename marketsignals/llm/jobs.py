"""One runnable job per text operator: (spark, data_folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    decontaminate,
    language,
    line_dedup,
    neighbours,
    packing,
    quality,
    repetition,
    sharding,
    simhash,
    warc,
    wrappers,
)
from .common import Workspace


def _remainder(divisor: int):
    """A document's fold: the CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of 50 or more words of whole lines that occurred before."""
    return line_dedup.line_runs(read_table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences that hold every document."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(4) == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards whose row counts differ by one at most."""
    shards = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards=16)
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of them is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _remainder(5) == 0
    model = quality.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in 13-word windows of the benchmark, and of which items."""
    hits = decontaminate.benchmark_hits(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and list the records."""
    folder = Workspace(spark, "page-archive").path("warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_archive(spark, folder)
    revisit = F.col("record_type") == "revisit"
    length = F.regexp_extract(F.col("http_header").cast("string"), r"Content-Length: (\d+)", 1).cast("long")
    number = [F.regexp_extract(name, r"(-?\d+)$", 1).cast("long") for name in ("record_id", "refers_to")]
    return records.select(
        number[0].alias("page_id"),
        F.when(revisit, length).otherwise(F.length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index("digest", ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type",
        number[1].alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.page_texts(read_table(spark, data_dir, "pages"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document repeats, and whether the quality rules keep it."""
    judged = repetition.judge_texts(read_table(spark, data_dir, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "n_run_words", "longest_run")
