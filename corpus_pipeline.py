"""Turn raw documents into training sequences.

Each stage gets the documents that the one before kept and returns documents
again; the last returns packed sequences. Stages are written as Parquet in
between, in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsignals.llm import decontaminate, line_dedup, packing, quality, simhash
from marketsignals.llm.common import Workspace
from marketsignals.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, data_dir, "labels")))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one has; those with nothing else go."""
    return line_dedup.remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_distance=2)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    return decontaminate.remove_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences that hold every remaining document."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated passages", remove_repeated_passages),
    ("near duplicates", remove_near_duplicates),
    ("benchmark passages", remove_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.stage(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
