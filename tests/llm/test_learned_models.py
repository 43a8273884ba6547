"""Language kernel, quality trees, shard ring and vector graph, held against plain versions of the same sums."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketsignals.llm import language, neighbours, quality, sharding


def grams(text: str) -> set[bytes]:
    data = text.lower().encode()
    return {data[i : i + n] for n in (1, 2, 3) for i in range(len(data) - n + 1)}


def test_folded_weights_equal_plain_kernel_ridge_regression():
    chance = random.Random(1)
    texts = ["".join(chance.choices("abcd", weights=w, k=chance.randint(3, 14))) for w in ([6, 3, 1, 1], [1, 1, 3, 6]) * 20]
    labels = ["first", "second"] * 20
    model = language.fit(np.stack([language.presence(t.encode()) for t in texts]), labels, landmarks=40, ridge=0.01)

    def kernel(a: str, b: str) -> float:
        return len(grams(a) & grams(b)) / math.sqrt(len(grams(a)) * len(grams(b)))

    # With every text as a landmark, the map loses nothing.
    among = np.array([[kernel(a, b) for b in texts] for a in texts])
    targets = np.array([[label == name for name in model.languages] for label in labels], float)
    solved = np.linalg.solve(among + 0.01 * len(texts) * np.eye(len(texts)), targets)
    asked = ["".join(chance.choices("ABCD", k=chance.randint(1, 20))) for _ in range(30)]
    plain = np.array([[kernel(a, b) for b in texts] for a in asked]) @ solved
    for (name, score), values in zip(model.predict([a.encode() for a in asked]), plain, strict=True):
        assert score == pytest.approx(min(1, max(0, values.max())), abs=2e-3)
        assert name == model.languages[values.argmax()] or abs(values[0] - values[1]) < 2e-3


def test_trees_in_arrays_score_like_a_walk_from_node_to_node():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(400, 5)).round(1)
    labels = (features[:, 0] * features[:, 1] + rng.normal(size=400) / 4 > 0).astype(float)
    model = quality.fit(features, labels, trees=12, depth=3)
    for row, score in zip(features, model.score(features), strict=True):
        total = model.start
        for feature, limit, leaf in zip(model.feature, model.limit, model.leaf, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += leaf[node - len(feature)]
        assert score == pytest.approx(1 / (1 + math.exp(-total)))
    assert np.mean((model.score(features) > 0.5) == labels) > 0.85


def test_a_tree_takes_the_split_with_the_largest_gain():
    rng = np.random.default_rng(3)
    for _ in range(20):
        features = rng.integers(0, 6, size=(80, 3)).astype(float)
        labels = (features[:, rng.integers(3)] + rng.normal(size=80) > 2.5).astype(float)
        model = quality.fit(features, labels, trees=1, depth=1)
        chance = 1 / (1 + math.exp(-model.start))
        slope, bend = labels - chance, chance * (1 - chance)
        part = lambda rows: slope[rows].sum() ** 2 / (bend * rows.sum() + 1)
        gains = {}
        for f in range(3):
            for value in range(5):
                right = features[:, f] > value
                if min(right.sum(), (~right).sum()) * bend >= 1:
                    gains[f, value] = part(right) + part(~right)
        right = features[:, model.feature[0, 0]] > model.limit[0, 0]
        assert part(right) + part(~right) == pytest.approx(max(gains.values()))


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_documents_walk_clockwise_past_full_shards_only(slack):
    chance = random.Random(4)
    counts = {place: chance.choice([1, 1, 2, 40]) for place in chance.sample(range(sharding.RING), 300)}
    shards, total = 7, sum(counts.values())
    found = {
        (place, n): (shard, slot + n - first)
        for place, first, last, shard, slot in sharding.deal(counts, shards, 8, slack)
        for n in range(first, last + 1)
    }
    # One document after the other tries its own owner; those left over try the next one, and so on.
    ring = sharding.ring_owners(shards, 8)
    room = [math.ceil((1 + slack) * total / shards) if slack else total // shards + (s < total % shards) for s in range(shards)]
    filled, expected = [0] * shards, {}
    left, step = [(place, n) for place in sorted(counts) for n in range(1, counts[place] + 1)], 0
    while left:
        still = []
        for place, n in left:
            own = next((i for i, (at, _) in enumerate(ring) if at >= place), 0)
            shard = ring[(own + step) % len(ring)][1]
            if filled[shard] < room[shard]:
                expected[place, n] = shard
                filled[shard] += 1
            else:
                still.append((place, n))
        left, step = still, step + 1
    by_place = lambda dealt: sorted((place, shard) for (place, _), shard in dealt.items())
    assert by_place({key: shard for key, (shard, _) in found.items()}) == by_place(expected)
    assert sorted(found.values()) == [(s, slot) for s in range(shards) for slot in range(filled[s])]


def test_one_large_graph_finds_nine_of_ten_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(20_000, 16)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 50 == 0, shard_rows=20_000, least_shards=1).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    mine = {(r["query_id"], r["vec_id"]) for r in found}
    best = {(q, int(i)) for q in range(0, 20_000, 50) for i in np.argsort(-(unit @ unit[q]))[:6] if i != q}
    assert len(mine) == len(best) == 2000
    assert len(mine & best) >= 1800
