"""Dealing documents to shards on a consistent-hash ring with bounded loads.

Every shard owns many places on a ring; a document belongs to the first owner
clockwise of its own place. No shard takes more than its capacity: what
overflows a full shard continues clockwise to the next owner with room. Adding
a document or a shard therefore moves few others, and no shard is too large.

Only the number of documents on each of the ring's places is brought to the
driver, at most ``RING`` rows however many documents there are.
"""

from __future__ import annotations

import hashlib
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import Workspace, binary, quoted

RING = 1 << 15


def ring_owners(shards: int, points: int) -> list[tuple[int, int]]:
    """The places (place, shard) that shards own, in ring order; each shard owns ``points`` or slightly fewer."""
    owners: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()
            owners.setdefault(int.from_bytes(digest, "big") % RING, shard)
    return sorted(owners.items())


def deal(counts: dict[int, int], shards: int, points: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """Where the documents of each ring place go: (place, first, last, shard, slot of the first).

    ``first`` and ``last`` number the documents of a place from 1.
    """
    total = sum(counts.values())
    if slack:
        room = [math.ceil((1 + slack) * total / shards)] * shards
    else:
        room = [total // shards + (shard < total % shards) for shard in range(shards)]
    owners, filled, dealt = ring_owners(shards, points), [0] * shards, []
    waiting, at = [], 0
    for place in sorted(counts):
        while at < len(owners) and owners[at][0] < place:
            at += 1
        waiting.append((place, 1, at))
    while waiting:
        overflow = []
        for place, first, at in waiting:
            shard = owners[at % len(owners)][1]
            taken = min(counts[place] - first + 1, room[shard] - filled[shard])
            if taken:
                dealt.append((place, first, first + taken - 1, shard, filled[shard]))
                filled[shard] += taken
            if first + taken <= counts[place]:
                overflow.append((place, first + taken, at + 1))
        waiting = overflow
    return dealt


def assign_shards(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shards: int = 16,
    points: int = 64,
    slack: float = 0.0,
) -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    ``size`` is the text's UTF-8 length plus one; a null text counts as empty.
    ``slot`` numbers the rows of a shard from 0 without gaps. Capacity is
    ``1 + slack`` times the mean; without slack, shards differ by one row at
    most. Rows with equal or null ids share a ring place and are all kept.
    """
    spark = docs.sparkSession
    text = F.coalesce(binary(text_col), F.lit(b""))
    rows = Workspace(spark, "shards").stage(
        docs.select(
            F.col(quoted(id_col)).alias("id"),
            (F.length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
        ).withColumn("place", F.pmod(F.xxhash64("id"), F.lit(RING)).cast("int")),
        "rows",
    )
    counts = {row["place"]: row["count"] for row in rows.groupBy("place").count().collect()}
    names = ["place", "first", "last", "shard", "base"]
    dealt = spark.createDataFrame(
        pd.DataFrame(deal(counts, shards, points, slack), columns=names, dtype="int64"),
        "place long, first long, last long, shard long, base long",
    ).withColumn("place", F.col("place").cast("int"))
    order = Window.partitionBy("place").orderBy("id", "size", "text_crc32")
    # At most a few rows for each place of the ring.
    return (
        rows.withColumn("number", F.row_number().over(order))
        .join(F.broadcast(dealt), "place")
        .where("number between first and last")
        .select(
            F.col("id").alias(id_col),
            "size",
            "text_crc32",
            F.col("shard").cast("int").alias("shard"),
            (F.col("base") + F.col("number") - F.col("first")).alias("slot"),
        )
    )
