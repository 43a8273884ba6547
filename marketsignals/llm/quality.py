"""A text quality classifier: boosted trees over statistics of whole texts.

The trees are grown on histograms of binned features and flattened into
arrays, so a batch of texts walks all trees at once in a few numpy steps.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from .common import binary, hash_share, map_rows, quoted

#: Bound of the labelled sample that the model is fitted on.
TRAINING_TEXTS = 12_000
THRESHOLD = 0.3
_KINDS = np.zeros((256, 7), np.int64)
for _byte in range(256):
    _char = chr(_byte)
    _KINDS[_byte] = [
        _byte < 128 and _char.islower(),
        _byte < 128 and _char.isupper(),
        48 <= _byte <= 57,
        _byte >= 128,
        _char in " \t\r\f\v",
        _char in ".,;:'\"-?",
        _byte < 128 and _char.isprintable() and not _char.isalnum() and _char not in " .,;:'\"-?",
    ]


def statistics(text: bytes | None) -> list[float]:
    """Shares of kinds of characters, and how long, varied and repeated words and lines are."""
    text = text or b""
    size = max(1, len(text))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    n, distinct = max(1, len(words)), set(words)
    return [
        *(counts @ _KINDS / size).tolist(),
        np.log1p(len(text)),
        np.log1p(len(words)),
        (size - counts[32] - counts[10]) / n,
        len(distinct) / n,
        len(distinct) / np.sqrt(n),
        sum(map(len, distinct)) / max(1, len(distinct)),
        sum(map(eq, words, words[1:])) / n,
        len(words) / len(lines),
        len(set(lines)) / len(lines),
        float(counts[33:127].max() / size),
    ]


@dataclass
class Trees:
    """Complete binary trees of one depth; node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        trees, inner = self.feature.shape
        node = np.zeros((len(features), trees), np.int64)
        rows, tree = np.arange(len(features))[:, None], np.arange(trees)[None]
        for _ in range((inner + 1).bit_length() - 1):
            right = features[rows, self.feature[tree, node]] > self.limit[tree, node]
            node = 2 * node + 1 + right
        total = self.start + self.leaf[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(
    features: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64
) -> Trees:
    """Grow trees on the gradients of the logistic loss; without both labels the score is constant."""
    inner, columns = (1 << depth) - 1, features.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = Trees(
        np.zeros((trees, inner), np.int64),
        np.full((trees, inner), np.inf),
        np.zeros((trees, inner + 1)),
        float(np.log(share / (1 - share))),
    )
    if len(np.unique(labels)) < 2:
        return model
    cuts = np.quantile(features, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], features[:, f]) for f in range(columns)], axis=1)
    total = np.full(len(labels), model.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            place = (((node - first)[:, None] * columns + np.arange(columns)) * bins + binned).ravel()
            g, h = (
                np.bincount(place, np.repeat(x, columns), width * columns * bins).reshape(width, columns, bins)
                for x in (slope, bend)
            )
            left_g, left_h = g.cumsum(axis=2)[..., :-1], h.cumsum(axis=2)[..., :-1]
            all_g, all_h = g.sum(axis=2, keepdims=True), h.sum(axis=2, keepdims=True)
            gain = _gain(left_g, left_h) + _gain(all_g - left_g, all_h - left_h) - _gain(all_g, all_h)
            gain[(left_h < 1) | (all_h - left_h < 1)] = 0
            flat = gain.reshape(width, -1)
            best = flat.argmax(axis=1)
            feature, cut = np.divmod(best, bins - 1)
            useful = flat[np.arange(width), best] > 1e-6
            model.feature[tree, first : first + width] = feature
            model.limit[tree, first : first + width] = np.where(useful, cuts[cut, feature], np.inf)
            limit_bin = np.where(useful, cut, bins)
            at = node - first
            node = 2 * node + 1 + (binned[np.arange(len(node)), feature[at]] > limit_bin[at])
        leaf = node - inner
        sums = [np.bincount(leaf, x, inner + 1) for x in (slope, bend)]
        model.leaf[tree] = rate * sums[0] / (sums[1] + 1)
        total += model.leaf[tree, leaf]
    return model


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    texts: int = TRAINING_TEXTS,
) -> Trees:
    """Fit on at most about ``texts`` documents with a label, chosen by a hash of their id.

    Documents without a label and null labels are not used; repeated rows count once.
    """
    named = labels.select(F.col(quoted(id_col)).alias("key"), F.col(quoted(label_col)).alias("label")).dropna()
    share = min(1.0, texts / max(1, named.count()))
    named = named.where(hash_share(F.col("key"), share))
    # The sample is bounded by ``texts``, so it can be broadcast however large the tables are.
    sample = docs.select(F.col(quoted(id_col)).alias("key"), binary(text_col).alias("text")).join(
        F.broadcast(named), "key"
    )

    def rows(batch):
        return [(row["key"], float(row["label"]), statistics(row["text"])) for row in batch]

    schema = StructType(
        [
            StructField("key", docs.schema[id_col].dataType),
            StructField("label", DoubleType()),
            StructField("features", ArrayType(DoubleType())),
        ]
    )
    found = sorted(map(tuple, map_rows(sample, rows, schema).distinct().collect()))
    features = np.array([row[2] for row in found]).reshape(len(found), len(statistics(b"")))
    return fit(features, np.array([row[1] for row in found]))


def score(docs: DataFrame, model: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher is better) of every row, null and empty texts included."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch):
        scores = shared.value.score(np.array([statistics(row["text"]) for row in batch])) if batch else []
        return [(row["id"], float(value)) for row, value in zip(batch, scores, strict=True)]

    schema = StructType([docs.schema[id_col], StructField("score", DoubleType())])
    return map_rows(docs.select(F.col(quoted(id_col)).alias("id"), binary(text_col).alias("text")), rows, schema)


def keep_good(docs: DataFrame, model: Trees, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with their columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                texts = batch.column(place).cast(pa.binary()).to_pylist()
                scores = shared.value.score(np.array([statistics(text) for text in texts]))
                yield batch.filter(pa.array(scores >= threshold))

    return docs.mapInArrow(run, docs.schema)
