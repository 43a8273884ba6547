"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint takes, for each of 64 bits, the majority over the hashes
of its word shingles, so texts that share most shingles differ in few bits.
Texts are linked when their fingerprints differ in at most ``max_distance``
bits; a component is everything reachable over links.

Finding the links is a join on blocks: fingerprints are cut into blocks, two
more than can all be hit by the differing bits, so any close pair agrees on two whole
blocks. Equal fingerprints are collapsed before, so a text copied a million
times costs one row. A bucket of many fingerprints that agree on the same
blocks is not paired out: its members are gathered around the values that lie
half the distance away, which connects exactly the same fingerprints with a
number of rows proportional to the bucket.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from .common import Workspace, binary, map_rows, quoted
from .components import connected_components

SEED = 42
#: Buckets of up to this many fingerprints are compared pair by pair.
PAIRED_BUCKET = 32
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a text's lower-cased (A-Z) word shingles.

    Words are separated by ASCII white space. A text with fewer words than a
    shingle is one shingle; a text without words (or null) has fingerprint 0.
    A bit is set when more than half of the shingles' hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _CHUNK):
        part = words[start : min(start + _CHUNK, count) + shingle_words - 1]
        runs = zip(*(part[i:] for i in range(shingle_words)), strict=False) if len(part) >= shingle_words else [part]
        hashes = np.array([xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    schema = StructType([docs.schema[id_col], StructField("fingerprint", LongType())])

    def rows(batch):
        for row in batch:
            value = fingerprint(row["text"], shingle_words)
            yield row["id"], value - (1 << 64) if value >> 63 else value

    return map_rows(docs.select(F.col(quoted(id_col)).alias("id"), binary(text_col).alias("text")), rows, schema)


def close_pairs(prints: DataFrame, max_distance: int, work: Workspace) -> DataFrame:
    """Links (a, b) that connect the same values of distinct ``fingerprint`` as all close pairs do."""
    if max_distance < 0 or max_distance % 2 or max_distance > 6:
        raise ValueError("max_distance must be 0, 2, 4 or 6")
    blocks = max_distance + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:], strict=False)]
    shared = [_signed(a | b) for a, b in combinations(masks, 2)]
    keys = prints.select(
        "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in shared))).alias("choice", "key"),
    )
    # Written first, so that the join can split a crowded block.
    sizes = work.stage(keys.groupBy("choice", "key").agg(F.count("*").alias("members")).where("members > 1"), "sizes")
    shared_keys = work.stage(keys.join(sizes, ["choice", "key"]), "blocks")

    small = shared_keys.where(F.col("members") <= PAIRED_BUCKET)
    pairs = (
        small.withColumnRenamed("fingerprint", "a")
        .join(small.select("choice", "key", F.col("fingerprint").alias("b")), ["choice", "key"])
        .where("a < b")
        .select("a", "b")
    )
    # Two values at most max_distance apart meet in a value at most half of that from both.
    flips = [0]
    for n in range(1, max_distance // 2 + 1):
        flips += [sum(1 << i for i in bits) for bits in combinations(range(64), n)]
    around = F.filter(
        F.array(*(F.lit(_signed(flip)) for flip in flips)) if len(flips) <= 65 else _flip_array(flips),
        lambda flip: flip.bitwiseAND(F.element_at(F.array(*map(F.lit, shared)), F.col("choice") + 1)) == 0,
    )
    large = shared_keys.where(F.col("members") > PAIRED_BUCKET)
    met = large.select(
        "choice", F.col("fingerprint").alias("b"), F.explode(around).alias("flip")
    ).select("b", F.col("b").bitwiseXOR(F.col("flip")).alias("middle"))
    centres = met.groupBy("middle").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a < last")
    gathered = met.join(centres, "middle").where("a < b").select("a", "b")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return pairs.unionByName(gathered).where(distance <= max_distance).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, itself included.
    Null and empty texts have fingerprint zero and are linked like others.
    Rows with a null id get the component of their fingerprint. Other columns
    of ``docs`` are ignored; repeated rows give repeated results.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    name = quoted(id_col)
    prints = work.stage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = work.stage(prints.groupBy("fingerprint").agg(F.min(name).alias("first_id")), "classes")
    links = work.stage(close_pairs(classes.select("fingerprint"), max_distance, work), "links")
    roots = connected_components(links, work)
    grouped = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint").select(
        "fingerprint", "first_id", "root"
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("least_id"))
    linked = grouped.join(smallest, "root").select("fingerprint", "least_id")
    labels = work.stage(
        classes.join(linked, "fingerprint", "left").select(
            "fingerprint", F.coalesce("least_id", "first_id").alias("component_id")
        ),
        "labels",
    )
    return prints.join(labels, "fingerprint").select(
        F.col(name), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller id; columns unchanged."""
    found = near_duplicates(docs, id_col, text_col, **options)
    extra = found.where(F.col(quoted(id_col)) != F.col("component_id")).select(F.col(quoted(id_col)).alias("copy_id"))
    extra = Workspace(docs.sparkSession, "near-duplicates").stage(extra, "copies")
    # The copies grow with the corpus, so the join never relies on their fitting into a broadcast.
    return docs.join(extra.hint("merge"), docs[quoted(id_col)] == extra["copy_id"], "left_anti")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flip_array(flips: list[int]):
    return F.from_json(F.lit(str([_signed(flip) for flip in flips])), "array<bigint>")
