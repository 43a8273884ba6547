"""Quality rules for texts that repeat themselves.

The words of a text are ordered as a suffix array. Neighbours with a long common
prefix are the places of a maximal repeated run of words; the spans of all such
runs together are what the text repeats. A text fails when these cover too much
of it or when a single run is too long, besides plain limits on its length and
on words in repeated windows of fixed length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from .common import binary, map_rows, quoted
from .suffixes import chunks, covered, longest_repeats, numbered

SYMBOLS = b"#*$%&|<>"
#: ASCII white space, and the bytes that continue a UTF-8 character.
_UNCOUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_run_words", "longest_run")


def plain_counts(text: bytes) -> tuple[int, int, int]:
    """Characters in words, symbols, and lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(text.translate(None, _UNCOUNTED)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def repeat_counts(texts: list[list[bytes]], window: int, least_run: int) -> list[tuple[int, int, int]]:
    """Per text: words in repeated windows, words in repeated runs of ``least_run`` words, and the longest run."""
    numbers, starts = numbered(texts)
    longest = longest_repeats(numbers)
    in_windows, in_runs = (np.add.reduceat(covered(longest, n), starts, dtype=np.int64) for n in (window, least_run))
    return list(zip(in_windows.tolist(), in_runs.tolist(), np.maximum.reduceat(longest, starts).tolist(), strict=True))


def judge_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 20,
    window: int = 8,
    max_window_percent: int = 30,
    least_run: int = 5,
    max_run_percent: int = 25,
    max_run_words: int = 100,
) -> DataFrame:
    """Per row: ``id_col``, the counts named in ``COUNTS``, ``base_failed`` and ``kept``.

    Words stand between ASCII white space. ``n_repeat_words`` are words in
    windows of ``window`` words that the text has twice or more, ``n_run_words``
    those in repeated runs of at least ``least_run`` words; ``longest_run`` is the
    length of the longest run that occurs twice. A text fails the base rules with
    fewer than ``min_words`` words or more than ``max_window_percent`` of them in
    repeated windows. It is kept if it passes these and neither limit on runs is
    passed. Null and empty texts have no words and fail. Repeated rows give
    repeated results; other columns are ignored.
    """
    schema = StructType([docs.schema[id_col], *(StructField(name, LongType()) for name in COUNTS)])

    def count(batch):
        rows = iter(batch)
        for texts in chunks([row["text"] for row in batch]):
            for words, repeats in zip(texts, repeat_counts(texts, window, least_run), strict=True):
                row = next(rows)
                yield row["id"], len(words), *plain_counts(row["text"] or b""), *repeats

    counts = map_rows(docs.select(F.col(quoted(id_col)).alias("id"), binary(text_col).alias("text")), count, schema)
    words = F.col("n_words")
    failed = (words < min_words) | (100 * F.col("n_repeat_words") > max_window_percent * words)
    repeats = (100 * F.col("n_run_words") > max_run_percent * words) | (F.col("longest_run") > max_run_words)
    return counts.withColumn("base_failed", failed.cast(BooleanType())).withColumn("kept", ~failed & ~repeats)
