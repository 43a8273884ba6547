"""Text operators on small made-up rows, held against plain recounts of what they promise."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marketsignals.llm import decontaminate, language, line_dedup, packing, quality, sharding, simhash

SCHEMA = "doc_id long, text string, source string, score int"


def texts(seed: int = 0) -> list[str | None]:
    """Invented lines, runs of lines that several texts share, copies and odd texts."""
    chance = random.Random(seed)
    words = ["".join(chance.choices("abcdeéß", k=chance.randint(1, 6))) for _ in range(60)]
    lines = [" ".join(chance.choices(words, k=chance.randint(0, 9))) for _ in range(80)]
    made = []
    for _ in range(60):
        text = chance.choices(lines, k=chance.randint(1, 12))
        if made and chance.random() < 0.6:
            other = chance.choice(made).split("\n")
            start = chance.randrange(len(other))
            text[1:1] = other[start : start + chance.randint(1, 8)]
        made.append("\n".join(text))
    made += [made[3], made[3], made[5] + " x", "", None, " \n\n ", "\n".join(["one two"] * 9), "İ É\x00 z", "w " * 30_000]
    return made


def frame(spark, values):
    rows = [(i, text, "s", None) for i, text in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def without_repeats(values: list[str | None], least: int) -> list[str | None]:
    """The texts without each run of lines that occurred before; what overlaps its first occurrence stays up to its end."""
    split = [None if text is None else text.split("\n") for text in values]
    first: dict[tuple, tuple[int, int]] = {}
    gone = [set() for _ in values]
    for k, lines in enumerate(split):
        for at in range(len(lines or [])):
            for end in range(at + 1, len(lines) + 1):
                if sum(len(line.split()) for line in lines[at:end]) >= least:
                    other, start = first.setdefault(tuple(lines[at:end]), (k, at))
                    if (other, start) < (k, at):
                        gone[k] |= set(range(max(at, start + end - at) if other == k else at, end))
    return [
        None if lines is None else "\n".join(line for i, line in enumerate(lines) if i not in gone[k])
        for k, lines in enumerate(split)
    ]


def test_a_line_said_many_times_keeps_one_run(spark):
    values = ["\n".join(["one two three four five six seven eight nine ten"] * 12), "\n".join(["a b c d e f", "g h i j k"] * 9)]
    found = line_dedup.line_runs(frame(spark, values)).orderBy("doc_id").collect()
    assert [len(r["text"].split("\n")) for r in found] == [5, 9]


def test_line_runs_go_where_they_occurred_before(spark):
    values = texts()
    found = {r["doc_id"]: r for r in line_dedup.line_runs(frame(spark, values), min_words=12).collect()}
    expected = without_repeats(values, 12)
    assert [found[i]["text"] for i in range(len(values))] == expected
    assert sum(bool(r["spans"]) for r in found.values()) > 10


def test_line_dedup_of_an_empty_table_and_clashing_columns(spark):
    docs = frame(spark, []).withColumnRenamed("source", "spans").withColumnRenamed("score", "doc")
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns == docs.columns and found.count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_all_that_links_reach(spark):
    values = texts(1)
    prints = [plain_fingerprint(text) for text in values]
    least = list(range(len(values)))
    for _ in values:
        for a in range(len(values)):
            for b in range(len(values)):
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    least[a] = min(least[a], least[b])
    found = {r["doc_id"]: r for r in simhash.near_duplicates(frame(spark, values)).collect()}
    assert [found[i]["fingerprint"] for i in range(len(values))] == [f"{p:016x}" for p in prints]
    assert [found[i]["component_id"] for i in range(len(values))] == least


@pytest.mark.parametrize("paired", [1, 1000])
def test_crowded_blocks_connect_the_same_fingerprints(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", paired)
    chance = random.Random(2)
    centres = [chance.getrandbits(64) for _ in range(4)]
    values = {c ^ sum(1 << chance.randrange(64) for _ in range(chance.randint(0, 3))) & (2**64 - 1) for c in centres * 12}
    signed = sorted(v - 2**64 if v >> 63 else v for v in values)
    work = simhash.Workspace(spark, "test")
    links = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2, work)
    roots = {r["node"]: r["root"] for r in simhash.connected_components(links, work).collect()}
    least = {v: v for v in signed}
    for _ in signed:
        for a in signed:
            for b in signed:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                    least[a] = min(least[a], least[b])
    assert {v: roots.get(v, v) for v in signed} == least


def test_benchmark_words_are_counted_in_one_slice_or_many(spark):
    values = texts(3)
    items = [(1, values[0]), (10, "a  b-C!"), (2, None), (None, values[2]), (1, values[4]), (3, "...")]
    bench = spark.createDataFrame(items, "item_id int, text string")
    pattern = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    words_of = lambda text: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])] |= {str(item)} - {"None"}
    expected = []
    for text in [*values, "x A b c y"]:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])]
        expected.append((len(words), len(hit), sorted(found)))
    docs = frame(spark, [*values, "x A b c y"])
    for size in (1 << 20, 300):
        rows = decontaminate.benchmark_hits(docs, bench, slice_bytes=size).orderBy("doc_id").collect()
        assert [(r["n_words"], r["n_hit"], r["item_ids"]) for r in rows] == expected
    kept = [r["doc_id"] for r in decontaminate.remove_benchmark(docs, bench).orderBy("doc_id").collect()]
    assert kept == [i for i, (n, hit, _) in enumerate(expected) if not (hit and 20 * hit >= n)]
    cut = decontaminate.remove_benchmark(docs, bench, spans_only=True).orderBy("doc_id").collect()
    assert len(cut) == len(expected) and cut[-1]["text"] == "x  y" and cut[-1]["source"] == "s"


def test_every_token_is_packed_once(spark):
    values = texts(4)
    rows = packing.pack_documents(frame(spark, values), lengths=(64, 128, 512), group_pieces=30).collect()
    covered = defaultdict(list)
    for row in rows:
        assert row["used"] == sum(p["length"] for p in row["pieces"]) <= row["capacity"]
        assert row["capacity"] == min(c for c in (64, 128, 512) if c >= row["used"])
        for piece in row["pieces"]:
            covered[piece["doc_id"]].append((piece["start"], piece["length"]))
    for i, text in enumerate(values):
        at = 0
        for start, length in sorted(covered[i]):
            assert start == at
            at += length
        assert at == len((text or "").encode()) + 1
    assert packing.pack_documents(frame(spark, [])).count() == 0


def plain_best_fit(sizes: list[int], costs: dict[int, float]) -> list[tuple[int, list[int]]]:
    """Every piece by falling size into the fullest sequence with room, or the one that is cheapest for what may come."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    bins: list[tuple[int, list[int]]] = []
    for at, i in enumerate(order):
        room = [capacity - sum(sizes[j] for j in members) for capacity, members in bins]
        fitting = [(r, k) for k, r in enumerate(room) if r >= sizes[i]]
        if fitting:
            least = min(fitting)[0]
            # Of equal ones, that which came to this room last.
            k = max((k for r, k in fitting if r == least), key=lambda k: order.index(bins[k][1][-1]))
            bins[k][1].append(i)
            continue

        def price(capacity: int) -> tuple[float, int]:
            later = sum(sizes[j] for j in order[at + 1 :] if sizes[j] <= capacity - sizes[i])
            return costs[capacity] / (sizes[i] + min(capacity - sizes[i], later)), -capacity

        bins.append((min((c for c in costs if c >= sizes[i]), key=price), [i]))
    return [(min(c for c in costs if c >= sum(sizes[j] for j in members)), members) for _, members in bins]


def test_packing_equals_a_plain_best_fit():
    chance = random.Random(11)
    costs = {length: packing.training_cost(length) for length in (32, 64, 128)}
    for _ in range(60):
        sizes = [min(128, int(chance.expovariate(0.05)) + 1) for _ in range(chance.randint(1, 60))]
        assert packing.pack(sizes, costs) == plain_best_fit(sizes, costs)


def test_ids_that_cannot_be_null_and_very_long_texts_are_packed(spark):
    docs = spark.range(3).selectExpr("id as doc_id", "repeat('x', 5000) as text")
    assert not docs.schema["doc_id"].nullable
    rows = packing.pack_documents(docs, lengths=(64,), group_pieces=40).collect()
    assert sum(len(row["pieces"]) for row in rows) == 3 * 79
    # The pieces of one text are dealt to several groups.
    assert len({row["sequence_id"] >> 32 for row in rows}) > 2


def test_benchmark_index_keeps_its_memory_bound():
    texts = [" ".join(f"{n:x}" for n in range(k, k + 60_000)).encode() for k in (0, 60_000)]
    tracemalloc.start()
    index = decontaminate.WindowIndex([("a", texts[0]), ("b", texts[1]), ("c", texts[1])])
    held = tracemalloc.get_traced_memory()[0] - (1 << 20)
    tracemalloc.stop()
    assert held < decontaminate.INDEX_BYTES * sum(map(len, [*texts, texts[1]]))
    assert index.find(texts[1].split()[100:113]) == ([(0, 13)], {"b", "c"})


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark):
    values = texts(5)
    rows = sharding.assign_shards(frame(spark, values), shards=7).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        assert row["size"] == len((values[row["doc_id"]] or "").encode()) + 1
    assert sorted(row["doc_id"] for row in rows) == list(range(len(values)))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(frame(spark, [])).count() == 0


def test_a_new_shard_moves_few_documents():
    counts = {place: 3 for place in range(0, sharding.RING, 16)}
    before, after = (
        {(p, n): shard for p, first, last, shard, _ in sharding.deal(counts, k, 64, 0.25) for n in range(first, last + 1)}
        for k in (10, 11)
    )
    assert sum(before[x] != after[x] for x in before) < 0.3 * len(before)


def test_languages_and_odd_texts(spark):
    chance = random.Random(6)
    parts = {"aa": ["the", "ing", "wh", "er"], "bb": ["sch", "ung", "ä", "ein"], "cc": ["eau", "ç", "oi", "que"]}

    def text(lang):
        return " ".join("".join(chance.choices(parts[lang], k=3)) for _ in range(20))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 !?", None), (903, "ж", None)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 60 or doc_id >= 900"))
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3 and found[903]["lang_pred"] in parts
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.train(docs.where("false")).predict([b"text"]) == [("und", 0.0)]


def test_quality_is_learned_from_text_alone(spark):
    chance = random.Random(7)
    good = [" ".join("".join(chance.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(150)]
    bad = [f"{chance.choice('abc')}{'#$%'[i % 3]} " * 40 for i in range(150)]
    docs = frame(spark, [*good, *bad, None, "", "x"])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 2)] + [(301, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, model).collect()}
    assert len(scores) == 303 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.5) == (i < 150) for i in range(300))
    assert quality.keep_good(docs.where("doc_id < 300"), model, threshold=0.5).count() == 150
    flat = quality.fit(np.zeros((0, 3)), np.zeros(0))
    assert 0 <= flat.score(np.zeros((1, 3)))[0] <= 1
