"""Finding and removing benchmark passages in training texts.

Texts are lower-cased (A-Z) and cut into words of ASCII letters and digits
and any non-ASCII characters. Every run of ``window`` words of a benchmark
item is looked for in every document; an item with fewer words is one window.

The benchmark's windows are broadcast as a hash set: sorted arrays of hashes
that point to the words to compare. It takes at most ``INDEX_BYTES`` for each byte
of text, so its size is bounded: an item table larger than ``slice_bytes`` of
text is dealt into slices, and the documents are scanned once for each.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .common import Workspace, binary, map_rows, quoted

WINDOW = 13
SLICE_BYTES = 8 << 20
#: Memory of an index for each byte of benchmark text, if all words are short and different.
INDEX_BYTES = 32
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_WORDS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in _LOWER)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 20


def normal_words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a text."""
    return (text or b"").translate(_WORDS).split()


class WindowIndex:
    """The word windows of some benchmark items, ready to be looked up in texts."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        self.ids = [item for item, _ in items]
        texts = []
        for _, text in items:
            words = normal_words(text)
            texts.append(np.fromiter((self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words), np.uint32, len(words)))
        self.words = np.concatenate([*texts, np.zeros(0, np.uint32)])
        lengths = np.array([len(text) for text in texts], np.int64)
        first = np.cumsum(lengths) - lengths
        self.windows = {}
        for size in np.unique(np.minimum(lengths, window)).tolist():
            if size:
                chosen = np.flatnonzero(np.minimum(lengths, window) == size)
                counts = lengths[chosen] - size + 1
                owners = np.repeat(chosen, counts)
                places = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts) + first[owners]
                self.windows[size] = self._sorted(size, places, owners)

    def _sorted(self, size: int, places: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
        """Which slots are taken, each different window's hash and place, and where its items begin in a list of items."""
        rows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(self.words, size)[places])
        _, kept, window = np.unique(rows.view(f"V{4 * size}").ravel(), return_index=True, return_inverse=True)
        hashes = _rolling(rows[kept].T, size)
        order = np.argsort(hashes, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        pairs = np.unique(rank[window] * len(self.ids) + owners)
        starts = np.searchsorted(pairs, np.arange(len(order) + 1) * len(self.ids))
        slots = np.zeros(1 << _SLOT_BITS, bool)
        slots[_slot(hashes)] = True
        return slots, hashes[order], places[kept][order].astype(np.uint32), starts.astype(np.uint32), (pairs % len(self.ids)).astype(np.uint32)

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The merged spans [start, end) of words inside any occurring window, and their items."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint32, len(words))
        found, items = [], set()
        for size, (slots, known, places, starts, owners) in self.windows.items():
            if len(ids) < size:
                continue
            hashes = _rolling([ids[i : len(ids) - size + 1 + i] for i in range(size)], size)
            for start in np.flatnonzero(slots[_slot(hashes)]).tolist():
                at = np.searchsorted(known, hashes[start])
                while at < len(known) and known[at] == hashes[start]:
                    place = places[at]
                    if np.array_equal(self.words[place : place + size], ids[start : start + size]):
                        found.append((start, start + size))
                        items.update(self.ids[owner] for owner in owners[starts[at] : starts[at + 1]].tolist())
                        break
                    at += 1
        return merge_spans(found), items - {None}


def _rolling(columns, size: int) -> np.ndarray:
    value = columns[0].astype(np.uint64)
    for i in range(1, size):
        value *= _BASE
        value += columns[i]
    return value


def _slot(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _BASE) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def merge_spans(spans) -> list[tuple[int, int]]:
    """Sorted spans that neither overlap nor touch and cover the same words."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [tuple(span) for span in merged]


def is_contaminated(n_hit: int, n_words: int) -> bool:
    """A document is contaminated when at least a twentieth of its words lie in benchmark windows."""
    return n_hit > 0 and 20 * n_hit >= n_words


def benchmark_slices(items: DataFrame, id_col: str, text_col: str, window: int, slice_bytes: int):
    """Yield a broadcast window index for each slice of the benchmark; one of them if it is small."""
    spark = items.sparkSession
    chosen = items.select(F.col(quoted(id_col)).cast("string").alias("id"), binary(text_col).alias("text"))
    total = chosen.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = -(-total // slice_bytes) or 1
    for number in range(slices):
        part = chosen.where(F.pmod(F.xxhash64("id", "text"), F.lit(slices)) == number)
        yield spark.sparkContext.broadcast(WindowIndex([tuple(row) for row in part.collect()], window))


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Per document: ``id_col``, ``n_words``, ``n_hit``, ``spans`` of hit words and ``item_ids``.

    ``item_ids`` are distinct, cast to strings and sorted; items with a null
    id count as hits without an id. Null and empty texts have no words. Other
    columns are ignored, repeated rows give repeated results, and an empty
    benchmark hits nothing.
    """
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    schema = StructType(
        [
            docs.schema[id_col],
            StructField("n_words", LongType()),
            StructField("n_hit", LongType()),
            StructField("spans", ArrayType(span)),
            StructField("item_ids", ArrayType(StringType())),
        ]
    )
    scanned = docs.select(
        F.col(quoted(id_col)).alias("id"),
        binary(text_col).alias("text"),
        F.array().cast(ArrayType(span)).alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    carried = StructType([StructField("id", docs.schema[id_col].dataType), scanned.schema["text"], *schema[3:]])

    def scan(df: DataFrame, index, last: bool) -> DataFrame:
        def rows(batch):
            for row in batch:
                words = normal_words(row["text"])
                spans, found = index.value.find(words)
                spans = merge_spans([*spans, *((s["start"], s["end"]) for s in row["spans"])])
                found = sorted(found.union(row["item_ids"]))
                counts = (len(words), sum(end - start for start, end in spans)) if last else (row["text"],)
                yield row["id"], *counts, [{"start": start, "end": end} for start, end in spans], found

        return map_rows(df, rows, schema if last else carried)

    slices = benchmark_slices(items, item_id_col, item_text_col, window, slice_bytes)
    return _scan_slices(scanned, slices, scan)


def _scan_slices(df: DataFrame, slices, scan) -> DataFrame:
    """Apply ``scan(df, index, last)`` for each slice; what earlier slices found is written in between."""
    work = Workspace(df.sparkSession, "benchmark-slices")
    index = next(slices)
    for following in slices:
        df = work.stage(scan(df, index, False), "slice")
        index.unpersist()
        index = following
    return scan(df, index, True)


def cut_words(text: str, spans: list[Row] | list[tuple[int, int]]) -> str:
    """``text`` without the characters from the first to the last word of each span."""
    data = text.encode()
    places = [match.span() for match in _WORD.finditer(data)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def remove_benchmark(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    slice_bytes: int = SLICE_BYTES,
    spans_only: bool = False,
) -> DataFrame:
    """``docs`` without contaminated documents, or, with ``spans_only``, without the hit passages.

    Rows are filtered where they are read, with no shuffle; the columns stay
    as they are. With ``spans_only`` every document stays and only the hit
    words are cut from its text.
    """
    span = "array<struct<start: bigint, end: bigint>>"
    wrapped = docs.select(
        F.struct(*(F.col(quoted(c)) for c in docs.columns)).alias("doc"), F.array().cast(span).alias("spans")
    )
    place = docs.columns.index(text_col)

    def scan(df: DataFrame, index, last: bool) -> DataFrame:
        def run(batches):
            for batch in batches:
                doc, before = batch.column("doc"), batch.column("spans").to_pylist()
                texts, spans, keep = doc.field(place).to_pylist(), [], []
                for i, text in enumerate(texts):
                    words = normal_words(text.encode() if text else None)
                    hits = merge_spans([*index.value.find(words)[0], *((s["start"], s["end"]) for s in before[i])])
                    spans.append([{"start": start, "end": end} for start, end in hits])
                    keep.append(not last or spans_only or not is_contaminated(sum(e - s for s, e in hits), len(words)))
                    if last and spans_only and hits:
                        texts[i] = cut_words(text, hits)
                if last and spans_only:
                    columns = [doc.field(i) for i in range(doc.type.num_fields)]
                    columns[place] = pa.array(texts, columns[place].type)
                    doc = pa.StructArray.from_arrays(columns, fields=list(doc.type))
                found = pa.array(spans, batch.schema.field("spans").type)
                yield pa.RecordBatch.from_arrays([doc, found], schema=batch.schema).filter(pa.array(keep, pa.bool_()))

        return df.mapInArrow(run, df.schema)

    slices = benchmark_slices(items, item_id_col, item_text_col, window, slice_bytes)
    return _scan_slices(wrapped, slices, scan).select("doc.*")
