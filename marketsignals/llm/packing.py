"""Packing documents into training sequences of several permitted lengths.

Pieces are placed by decreasing length into the open sequence that they fill
best. When none has room, a new one is opened in the size that costs least for
what it can be expected to hold. At the end each sequence shrinks to the
smallest permitted length that holds its contents.

Pieces are packed in groups of bounded size, dealt evenly, so groups run in
parallel and waste at most their last few sequences.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from .common import Workspace, binary, quoted

#: Permitted sequence lengths in tokens, and pieces in a group, on average.
LENGTHS = (2048, 4096, 8192, 16384)
GROUP_PIECES = 50_000
#: At this length, attention costs as much as everything else that a model does with a token.
ATTENTION_LENGTH = 16384


def training_cost(length: int) -> float:
    """What a sequence costs in training: a part for each token and one for each pair of tokens."""
    return length * (1 + length / ATTENTION_LENGTH)


def pack(lengths: Sequence[int], costs: Mapping[int, float]) -> list[tuple[int, list[int]]]:
    """Sequences as (capacity, indexes of ``lengths``); no length may exceed the largest capacity.

    ``costs`` has the price of a sequence of each permitted capacity.
    """
    capacities = sorted(costs)
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    falling = [-lengths[i] for i in order]
    rest = [*accumulate((lengths[i] for i in reversed(order)), initial=0)][::-1]
    contents: list[list[int]] = []
    open_by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set when an open sequence has room for exactly r tokens
    for at, i in enumerate(order):
        size = lengths[i]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:

            def price(capacity: int, size: int = size, at: int = at) -> tuple[float, int]:
                spare = capacity - size
                later = rest[max(at + 1, bisect_left(falling, -spare))]
                return costs[capacity] / (size + min(spare, later) or 1), -capacity

            room = min((c for c in capacities if c >= size), key=price)
            sequence = len(contents)
            contents.append([])
        contents[sequence].append(i)
        open_by_room.setdefault(room - size, []).append(sequence)
        rooms |= 1 << (room - size)
    used = [sum(lengths[i] for i in members) for members in contents]
    return [(capacities[bisect_left(capacities, n)], members) for n, members in zip(used, contents, strict=True)]


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lengths: Sequence[int] = LENGTHS,
    costs: Mapping[int, float] | None = None,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``capacity``, ``used`` and ``pieces``.

    A piece is a document's id and the span (``start``, ``length``) of its
    tokens: the text's UTF-8 bytes and an end mark. Null and empty texts are an
    end mark alone. A document longer than the largest capacity is cut into
    several pieces; every token of every row is packed exactly once.
    ``costs`` has the price of each permitted length, by default ``training_cost``.
    """
    costs = dict(costs or {length: training_cost(length) for length in lengths})
    largest = max(costs)
    rows = Workspace(docs.sparkSession, "packing").stage(
        docs.select(
            F.col(quoted(id_col)).alias("id"),
            (F.coalesce(F.length(binary(text_col)), F.lit(0)) + 1).cast("long").alias("tokens"),
            F.monotonically_increasing_id().alias("number"),
        ),
        "lengths",
    )
    total = rows.agg(F.sum(F.ceil(F.col("tokens") / largest))).first()[0] or 0
    groups = -(-total // group_pieces) or 1
    pieces = rows.select(
        "number",
        "id",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(largest).cast("long"))).alias("start"),
        "tokens",
    ).select(F.pmod(F.xxhash64("number", "start"), F.lit(groups)).alias("group"), "number", "id", "start", F.least(F.lit(largest).cast("long"), F.col("tokens") - F.col("start")).alias("length"))

    def pack_group(key, table):
        import pyarrow as pa

        table = table.sort_by([("number", "ascending"), ("start", "ascending")])
        ids, starts, sizes = (table.column(name).to_pylist() for name in ("id", "start", "length"))
        found = pack(sizes, costs)
        group = key[0].as_py()
        return pa.table(
            [
                [(group << 32) + i for i in range(len(found))],
                [capacity for capacity, _ in found],
                [sum(sizes[i] for i in members) for _, members in found],
                pa.array(
                    [[{id_col: ids[i], "start": starts[i], "length": sizes[i]} for i in members] for _, members in found],
                    pa.list_(pa.struct([(id_col, table.schema.field("id").type), ("start", pa.int64()), ("length", pa.int64())])),
                ),
            ],
            names=["sequence_id", "capacity", "used", "pieces"],
        )

    piece = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("start", LongType()), StructField("length", LongType())])
    schema = StructType(
        [
            StructField("sequence_id", LongType()),
            StructField("capacity", LongType()),
            StructField("used", LongType()),
            StructField("pieces", ArrayType(piece)),
        ]
    )
    return pieces.groupBy("group").applyInArrow(pack_group, schema)
