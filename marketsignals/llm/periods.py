"""Periodic runs of words in texts: a phrase said over and over.

A dictionary of basic factors names, for each power of two, the equal stretches
of that many words. Where a stretch occurs again within a window of twice its
length, the distance to the next occurrence proposes a period; places in a row
with the same distance form one progression, which spans the whole run. A
period between half a stretch and a whole one is complete at that length, so
each run is taken there and once only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .common import binary, map_rows, quoted
from .suffixes import chunks, numbered

#: A run has its period at least this many times, and this many words.
MIN_REPEATS = 4
MIN_WORDS = 6


def _repeated(head: np.ndarray, tail: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose (head, tail) occurs again, in groups by place, and the first place of each one's group."""
    order = np.lexsort((places, tail, head))
    head, tail, places = head[order], tail[order], places[order]
    opens = np.append(True, (np.diff(head) != 0) | (np.diff(tail) != 0))[: len(places)]
    first = places[np.maximum.accumulate(np.where(opens, np.arange(len(places)), 0))] if len(places) else places
    again = ~(opens & np.append(opens[1:], True)[: len(opens)])
    return places[again], first[again]


def find_runs(numbers: np.ndarray, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all maximal runs, by start and period.

    ``numbers`` are words with end marks, as ``suffixes.numbered`` lays them
    out. ``min_repeats`` must be 3 or more: shorter runs do not repeat every
    stretch that would tell their period.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")
    found, width = [np.zeros((0, 3), np.int64)], 1
    places, first = _repeated(numbers, numbers, np.arange(len(numbers)))
    while len(places):
        step = np.diff(places)
        near = (np.diff(first) == 0) & (2 * step > width) & (step <= width)
        start, period = places[:-1][near], step[near]
        order = np.argsort(start)
        start, period = start[order], period[order]
        opens = np.flatnonzero(np.append(True, (np.diff(start) != 1) | (np.diff(period) != 0))[: len(start)])
        places_in_row = np.diff(np.append(opens, len(start)))
        found.append(np.stack([start[opens], places_in_row - 1 + width + period[opens], period[opens]], axis=1))
        # A stretch of twice the length is two named ones side by side.
        name = np.full(len(numbers) + width, -1, np.int64)
        name[places] = first
        double = places[name[places + width] >= 0]
        places, first = _repeated(name[double], name[double + width], double)
        width *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run has after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()] if runs else words


def periodic_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_repeats: int = MIN_REPEATS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Per row: ``id_col``, its ``runs`` and ``text``, its words with each run cut to one period.

    Words stand between ASCII white space and are joined by one space in
    ``text``. A run is a stretch of words in which those ``period`` words apart
    are equal, that no neighbouring word extends, with its smallest period; it
    has at least ``min_words`` words and ``min_repeats`` periods. ``runs`` have
    ``start`` (a word's number from 0), ``length`` and ``period``, sorted by
    start and period. Null and empty texts have no words and no runs. Repeated
    rows give repeated results; other columns are ignored.
    """
    names = ("start", "length", "period")
    run = StructType([StructField(name, LongType()) for name in names])
    schema = StructType([docs.schema[id_col], StructField("runs", ArrayType(run)), StructField("text", StringType())])

    def find(batch):
        rows = iter(batch)
        for texts in chunks([row["text"] for row in batch]):
            numbers, starts = numbered(texts)
            runs = find_runs(numbers, min_repeats, min_words)
            bounds = np.searchsorted(runs[:, 0], np.append(starts, len(numbers))).tolist()
            for i, words in enumerate(texts):
                own = runs[bounds[i] : bounds[i + 1]] - [starts[i], 0, 0]
                own = [tuple(r) for r in own.tolist()]
                text = b" ".join(collapsed(words, own)).decode()
                yield next(rows)["id"], [dict(zip(names, r, strict=True)) for r in own], text

    return map_rows(docs.select(F.col(quoted(id_col)).alias("id"), binary(text_col).alias("text")), find, schema)


def most_repeated(runs):
    """Of an array of runs, the one with the most periods, the first of several; null if there is none."""
    return F.reduce(
        runs,
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
