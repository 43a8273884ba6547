"""Repeated words, periodic runs and conversation prefixes, held against plain recounts on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketsignals.llm import periods, prefix_trie, repetition, suffixes


def phrases(seed: int, texts: int) -> list[str]:
    """Invented texts of few different words in which phrases repeat."""
    chance = random.Random(seed)
    made = []
    for _ in range(texts):
        words = []
        for _ in range(chance.randint(0, 5)):
            phrase = chance.choices(["a", "b", "ç", "d#"][: chance.randint(1, 4)], k=chance.randint(1, 9))
            words += (phrase * chance.randint(1, 8))[: chance.randint(1, 70)]
        made.append("".join(word + chance.choice([" ", " ", "\n", "\t "]) for word in words))
    return made


ODD = [None, "", " \n\t", "x", "w " * 40_000, "no-break space is\x00 part of a word", "a b\na b\n\n \na b "]


def longest_elsewhere(words: list[str]) -> list[int]:
    longest = [0] * len(words)
    for i in range(len(words)):
        for j in range(i):
            n = 0
            while i + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            longest[i], longest[j] = max(longest[i], n), max(longest[j], n)
    return longest


def test_suffix_array_is_sorted_and_counts_common_words():
    for text in phrases(1, 40):
        words = text.encode().split()
        numbers, starts = suffixes.numbered([words, [b"a"], words])
        order, ranks = suffixes.suffix_array(numbers)
        tails = [numbers[i:].tolist() for i in order]
        assert tails == sorted(tails)
        common = [next(k for k in range(len(a)) if a[k] != b[k]) for a, b in zip(tails[1:], tails, strict=False)]
        assert suffixes.common_prefixes(order, ranks).tolist() == [0, *common]
        assert suffixes.longest_repeats(numbers)[: len(words)].tolist() == longest_elsewhere(words)


def test_texts_that_repeat_themselves_fail(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "CHUNK_WORDS", 200)
    chance = random.Random(2)
    fresh = lambda n: [f"w{chance.randrange(10**6)}" for _ in range(n)]
    passage = fresh(120)
    values = [*phrases(3, 60), *(v for v in ODD if v is None or len(v) < 1000)]
    values += [" ".join(fresh(300)), " ".join([*passage, *fresh(900), *passage]), " ".join([*passage[:7], *fresh(9)] + passage[:7])]
    docs = spark.createDataFrame(list(enumerate(values)), "doc_id int, text string").withColumn("n_words", F.lit("not read"))
    rows = {r["doc_id"]: r for r in repetition.judge_texts(docs).collect()}
    for i, text in enumerate(values):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        longest = longest_elsewhere(words)

        def within(least, longest=longest):
            return len({i + k for i, n in enumerate(longest) if n >= least for k in range(n)})

        row, n = rows[i], len(words)
        assert row["n_words"] == n and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row["n_dup_lines"] == sum(line in lines[:k] for k, line in enumerate(lines))
        assert (row["n_repeat_words"], row["n_run_words"]) == (within(8), within(5))
        assert row["longest_run"] == max(longest, default=0)
        assert row["base_failed"] == (n < 20 or 100 * within(8) > 30 * n)
        assert row["kept"] == (not row["base_failed"] and 100 * within(5) <= 25 * n and max(longest) <= 100)
    last = len(values)
    assert [rows[i]["kept"] for i in range(last - 3, last)] == [True, False, False]
    assert not rows[last - 2]["base_failed"] and not rows[last - 1]["base_failed"]
    assert repetition.judge_texts(docs.where("false")).count() == 0


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_periodic_runs_are_all_found_once(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "CHUNK_WORDS", 300)
    values = [*phrases(4, 150), *(v for v in ODD if v is None or len(v) < 1000)]
    docs = spark.createDataFrame(list(enumerate(values)), "doc_id int, text string")
    rows = {r["doc_id"]: r for r in periods.periodic_runs(docs).withColumn("best", periods.most_repeated("runs")).collect()}
    several = 0
    for i, text in enumerate(values):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        assert [tuple(run) for run in rows[i]["runs"]] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert rows[i]["text"] == " ".join(word for k, word in enumerate(words) if k not in gone)
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=None)
        assert (rows[i]["best"] and tuple(rows[i]["best"])) == best
        several += len(runs) > 1
    assert several > 30
    assert periods.periodic_runs(docs.where("false")).count() == 0


def test_one_long_run_and_too_few_repeats():
    numbers, _ = suffixes.numbered([[b"w"] * 40_000])
    assert periods.find_runs(numbers).tolist() == [[0, 40_000, 1]]
    with pytest.raises(ValueError, match="3 or more"):
        periods.find_runs(np.arange(3), min_repeats=2)


def plain_trie(turns: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    members = defaultdict(list)
    for conv, said in sorted(turns.items()):
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)

    def below(prefix):
        saved, leaves = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0, not children[prefix]
        for child in children[prefix]:
            more = below(child)
            saved, leaves = saved + more[0], leaves + more[1]
        return saved, leaves

    nodes = {}
    for prefix, convs in members.items():
        saved, leaves = below(prefix)
        ends = ",".join(str(c) for c in convs if len(turns[c]) == len(prefix))
        parent = members[prefix[:-1]][0] if prefix else None
        counts = (len(convs), len(children[prefix]), leaves, saved)
        nodes[convs[0], len(prefix)] = (parent, *counts, sha256(ends.encode()).hexdigest())
    return nodes


def test_prefixes_of_made_up_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_ID_BITS", 2)
    chance = random.Random(5)
    said = [("user", "hi"), ("user", "hé"), ("userh", "i"), ("", ""), ("assistant", "hi")]
    turns = {conv: chance.choices(said[: chance.randint(1, 5)], k=chance.randint(1, 11)) for conv in range(-4, 60)}
    turns |= {conv: turns[7] for conv in range(100, 130)} | {200: [said[0]] * 70}
    rows = [(c, t if t else None, r or None, x or None, 0) for c, s in turns.items() for t, (r, x) in enumerate(s)]
    chance.shuffle(rows)
    # A row without a conversation, and a column named like one of the result's.
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", 0)], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(3,), (300,), (None,)], "conv_id long")
    found = {(r[0], r[1]): tuple(r)[2:] for r in prefix_trie.prefix_trie(table, ids).collect()}
    assert found == plain_trie(turns | {300: []})
    assert prefix_trie.prefix_trie(table.where("false")).count() == 0


def test_repeated_and_equal_turns_are_turns_of_their_own(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "user", "b"), (2, 5, "user", "b"), (2, 6, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = prefix_trie.prefix_trie(table).orderBy("depth", "conv_id").collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"]) for r in found] == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 1)]
