"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

Every conversation is a sequence of turns, and every distinct opening of one a
node. The trie is built by the van Emde Boas recursion. Sequences are cut at
half depth, the halves at half of theirs and so on, and all cuts of one width
are worked on at once:

* naming: in a lower half, what a turn ends is named relative to the cut; the
  name of the prefix that the cut ends then makes it a name in the whole trie.
  Upper tries and lower forests are thus built side by side.
* totals: what a lower half sums up to is grafted onto the rows above its cut.

So the number of steps is the logarithm of the longest conversation, and no
conversation, opening or node is ever gathered in one task. Each step is
written, so lost executors never replay earlier ones.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import Workspace, quoted

#: Ids in a row of an ending's id list: those that are equal without their last bits.
_ID_BITS = 12


def in_order(rows: DataFrame, key: str, order: list[str], work: Workspace) -> DataFrame:
    """``rows`` with ``place``, their number from 0 within ``key`` when sorted by ``order``, nulls first.

    Rows are dealt by ranges of key and order, so a key may have any number of rows.
    """
    dealt = work.stage(rows.repartitionByRange(key, *order).withColumn("part", F.spark_partition_id()), "sorted")
    sizes = dealt.groupBy(key, "part").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Only a partition's first key can have begun before it: one row for each partition at most.
    begun = sizes.withColumn("before", F.sum("rows").over(earlier)).where("before is not null").drop("rows")
    number = F.row_number().over(Window.partitionBy(key, "part").orderBy(*order)) - 1
    return (
        dealt.withColumn("place", number)
        .join(F.broadcast(begun), [key, "part"], "left")
        .withColumn("place", F.col("place") + F.coalesce("before", F.lit(0)))
        .drop("part", "before")
    )


def _hashes(*columns: Column) -> tuple[Column, Column]:
    """A 128-bit name in two halves."""
    return F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b")


def _segment(half: int) -> Column:
    """The number of the segment of two halves that a depth lies in."""
    return F.shiftright("depth", half.bit_length()).alias("segment")


def _in_segment(half: int) -> Column:
    return F.col("depth").bitwiseAND(2 * half - 1)


def name_prefixes(rows: DataFrame, deepest: int, work: Workspace) -> DataFrame:
    """``rows`` (conv, depth, a, b, ...) with (a, b) naming all turns down to ``depth`` instead of the last one."""
    done, half = [], 1
    while half <= deepest:
        lower = _in_segment(half) >= half
        cuts = rows.where(_in_segment(half) == half - 1).select(
            "conv", _segment(half), F.col("a").alias("cut_a"), F.col("b").alias("cut_b")
        )
        a, b = _hashes(F.col("cut_a"), F.col("cut_b"), F.col("a"), F.col("b"))
        named = rows.where(lower).withColumn("segment", _segment(half)).join(cuts, ["conv", "segment"])
        named = named.withColumns({"a": a, "b": b}).select(*rows.columns)
        # What lies above every later cut has its final name.
        done.append(rows.where(F.col("depth") < half))
        rows = work.stage(named.unionByName(rows.where(~lower & (F.col("depth") >= half))), "names")
        half *= 2
    for more in done:
        rows = rows.unionByName(more)
    return rows


def graft_totals(rows: DataFrame, deepest: int, sums: list[str], work: Workspace) -> DataFrame:
    """``rows`` (conv, turns, depth, ...) with each of ``sums`` added up over the conversation's rows from there down."""
    done, half = [], 1
    while half <= deepest:
        done.append(rows.where(F.col("turns") < half))
        rows = rows.where(F.col("turns") >= half)
        upper = _in_segment(half) < half
        below = rows.where(_in_segment(half) == half).select(
            "conv", _segment(half), *(F.col(name).alias(f"{name}_below") for name in sums)
        )
        grafted = rows.where(upper).withColumn("segment", _segment(half)).join(below, ["conv", "segment"], "left")
        grafted = grafted.withColumns({name: F.col(name) + F.coalesce(f"{name}_below", F.lit(0)) for name in sums})
        rows = work.stage(grafted.select(*rows.columns).unionByName(rows.where(~upper)), "totals")
        half *= 2
    for more in done:
        rows = rows.unionByName(more)
    return rows


def _ending_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined ids ``conv`` for each node (conv_id, depth), read in a stream."""
    ids = ends.groupBy("conv_id", "depth", F.shiftright("conv", _ID_BITS).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids")
    )
    sorted_ids = ids.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")

    def run(batches):
        node, digest = None, None
        for batch in batches:
            found = []
            for conv_id, depth, part in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids")), strict=True):
                if (conv_id, depth) == node:
                    digest.update(b",")
                else:
                    if node:
                        found.append((*node, digest.hexdigest()))
                    node, digest = (conv_id, depth), hashlib.sha256()
                digest.update(part.encode())
            yield _digest_rows(found)
        if node:
            yield _digest_rows([(*node, digest.hexdigest())])

    return sorted_ids.mapInArrow(run, "conv_id long, depth int, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("ends_sha256", pa.string())])
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct opening of a conversation, all columns but the last long.

    A node is named by ``conv_id``, the smallest conversation that begins so, and
    ``depth``, its number of turns; the root has depth 0 and holds every
    conversation. Also given are ``parent_conv_id`` (null for the root),
    ``n_convs`` that begin so, ``n_children``, ``n_leaves`` below or at the node,
    ``saved_tokens`` (the UTF-8 bytes of turns that need no second reading, in the
    whole subtree) and ``ends_sha256``, the hash of the sorted, comma-joined ids of
    the conversations that end there.

    Conversation ids are whole numbers. Turns are sorted by ``turn_col``, nulls
    first, equal ones by a hash of role and text; repeated rows are turns of
    their own. A null role or text is empty, and rows without a conversation id
    are left out. ``conversations`` may name conversations without turns. Other
    columns are ignored. An empty table has no nodes.
    """
    work = Workspace(turns.sparkSession, "prefix-trie")
    role, text = (F.coalesce(F.col(quoted(c)), F.lit("")) for c in (role_col, text_col))
    conv = F.col(quoted(conv_col)).cast("long").alias("conv")
    read = turns.select(conv, F.col(quoted(turn_col)).alias("turn"), *_hashes(role, text), F.octet_length(text).cast("long").alias("size"))
    placed = in_order(read.where("conv is not null"), "conv", ["turn", "a", "b"], work)
    placed = work.stage(placed.select("conv", (F.col("place") + 1).cast("int").alias("depth"), "a", "b", "size"), "turns")

    known = placed.select("conv", "depth")
    if conversations is not None:
        known = known.unionByName(conversations.select(conv, F.lit(0).alias("depth")).where("conv is not null"))
    lengths = work.stage(known.groupBy("conv").agg(F.max("depth").alias("turns")), "lengths")
    deepest = lengths.agg(F.max("turns")).first()[0] or 0
    nothing = F.lit(0).cast("long")
    roots = lengths.select("conv", "turns", F.lit(0).alias("depth"), *(nothing.alias(c) for c in ("a", "b", "size")))
    rows = work.stage(placed.join(lengths, "conv").unionByName(roots), "rows")

    named = name_prefixes(rows, deepest, work)
    name = ["depth", "a", "b"]
    nodes = work.stage(
        named.groupBy(*name).agg(
            F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size")
        ),
        "nodes",
    )
    members = work.stage(named.select("conv", "turns", *name).join(nodes, name).select("conv", "turns", "depth", "conv_id"), "members")

    above = members.select(F.col("conv").alias("conv_id"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    tree = work.stage(nodes.drop("a", "b").join(above, ["conv_id", "depth"], "left"), "tree")
    children = tree.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    tree = work.stage(
        tree.join(children.agg(F.count("*").alias("n_children")), ["conv_id", "depth"], "left").fillna(0, ["n_children"]),
        "tree",
    )

    # A node's own figures stand in the row of its smallest conversation.
    own = tree.select(
        F.col("conv_id").alias("conv"),
        "depth",
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
    )
    sums = ["saved_tokens", "n_leaves"]
    weighed = work.stage(members.join(own, ["conv", "depth"], "left").fillna(0, sums), "weights")
    totals = graft_totals(weighed, deepest, sums, work).groupBy("conv_id", "depth").agg(*(F.sum(c).alias(c) for c in sums))
    ends = _ending_hashes(members.where("depth = turns"))
    none = F.lit(hashlib.sha256().hexdigest())
    return (
        tree.join(totals, ["conv_id", "depth"])
        .join(ends, ["conv_id", "depth"], "left")
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            "parent_conv_id",
            *("n_convs", "n_children", "n_leaves", "saved_tokens"),
            F.coalesce("ends_sha256", none).alias("ends_sha256"),
        )
    )
