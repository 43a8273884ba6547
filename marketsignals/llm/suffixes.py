"""Suffix arrays and word factors of many texts at once, in numpy.

The words of a few texts are laid out in a row as numbers, with an end mark
after each text. Two words have the same number only if they are equal and in
the same text, and every end mark has its own, so whatever repeats does so
within one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np

#: Words worked on at once; a longer text is worked on alone.
CHUNK_WORDS = 1 << 18


def chunks(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """The words of each text, between ASCII white space, in lists of texts of about ``CHUNK_WORDS`` words."""
    held, size = [], 0
    for text in texts:
        held.append((text or b"").split())
        size += len(held[-1])
        if size >= CHUNK_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words as numbers, each text with an end mark, and where each text starts."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(words) + 1 for words in texts], out=starts[1:])
    numbers = np.arange(starts[-1])
    for words, start in zip(texts, starts.tolist(), strict=False):
        first: dict[bytes, int] = {}
        numbers[start : start + len(words)] = list(map(first.setdefault, words, count(start)))
    return numbers, starts[:-1]


def suffix_array(numbers: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffixes in sorted order, and for 1, 2, 4 ... words the rank of what starts at each place.

    Prefix doubling: suffixes that agree on ``width`` words are told apart by
    the ranks of what follows these. Only suffixes that still share a rank go on.
    """
    order = np.argsort(numbers, kind="stable")
    rank = np.empty(len(numbers), np.int32)
    opens = np.diff(numbers[order], prepend=-1) != 0
    rank[order] = np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))
    ranks, width = [rank], 1
    places = _shared(opens)
    while len(places):
        suffixes = order[places]
        head, tail = rank[suffixes], rank[suffixes + width]
        by_tail = np.lexsort((tail, head))
        suffixes, head, tail = suffixes[by_tail], head[by_tail], tail[by_tail]
        order[places] = suffixes
        opens = (np.diff(head, prepend=-1) != 0) | (np.diff(tail, prepend=-1) != 0)
        rank = rank.copy()
        rank[suffixes] = places[np.maximum.accumulate(np.where(opens, np.arange(len(places)), 0))]
        ranks.append(rank)
        places = places[_shared(opens)]
        width *= 2
    return order, ranks


def _shared(opens: np.ndarray) -> np.ndarray:
    """Places in groups of two or more, where ``opens`` marks the first of each group."""
    return np.flatnonzero(~(opens & np.append(opens[1:], True)))


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many words each suffix in ``order`` has in common with the one before it; 0 for the first."""
    common = np.zeros(len(order), np.int64)
    pairs = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    a, b = order[pairs - 1], order[pairs]
    for level in range(len(ranks) - 1, -1, -1):
        same = np.flatnonzero(ranks[level][a + common[pairs]] == ranks[level][b + common[pairs]])
        common[pairs[same]] += 1 << level
    return common


def longest_repeats(numbers: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest run of words from there that its text has elsewhere, too."""
    order, ranks = suffix_array(numbers)
    common = common_prefixes(order, ranks)
    longest = np.empty(len(numbers), np.int64)
    longest[order] = np.maximum(common, np.append(common[1:], 0))
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which places lie in a repeated run of ``least`` words or more."""
    places = np.arange(len(longest))
    reach = np.maximum.accumulate(np.where(longest >= least, places + longest, 0))
    return reach > places
