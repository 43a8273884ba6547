"""Language identification with a string kernel.

Two texts are similar by the n-grams of bytes that are present in both, for
several n at once, over the root of how many each has. A sample of training
texts serves as landmarks: the kernel between them gives a Nystroem map, in
which one ridge regression per language is solved. Since the kernel is a
product of presence vectors, landmarks and weights fold into one matrix, and a
batch of texts is scored with a single matrix product.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .common import binary, map_rows, quoted

UNDETERMINED = "und"
SIZES = (1, 2, 3)
SLOT_BITS = 15
#: Bounds of the sample that the model is fitted on.
TRAINING_TEXTS = 3000
LANDMARKS = 256
_BATCH = 128
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def presence(text: bytes) -> np.ndarray:
    """One byte per hash slot: 1 where the text has an n-gram of that slot."""
    data = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    slots = np.zeros(1 << SLOT_BITS, np.uint8)
    grams = data
    for size in range(1, max(SIZES) + 1):
        if size > 1:
            grams = (grams[:-1] << np.uint32(8)) | data[size - 1 :]
        if size in SIZES:
            hashed = (grams + np.uint32(size << 27)) * np.uint32(2654435761)
            slots[hashed >> np.uint32(32 - SLOT_BITS)] = 1
    return slots


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (
        _ASCII_LETTER.search(text) is not None or any(map(str.isalpha, text.decode("utf-8", "replace")))
    )


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a row for each slot, a column for each language

    def predict(self, texts: list[bytes | None]) -> list[tuple[str, float]]:
        """The language of each text and the regression's value for it, held within 0 and 1."""
        found = [(UNDETERMINED, 0.0)] * len(texts)
        known = [i for i, text in enumerate(texts) if has_letter(text)] if self.languages else []
        for start in range(0, len(known), _BATCH):
            part = known[start : start + _BATCH]
            grams = np.stack([presence(texts[i]) for i in part])
            values = (grams.astype(np.float32) @ self.weights) / np.sqrt(grams.sum(axis=1, dtype=np.int64))[:, None]
            best = values.argmax(axis=1)
            for i, k, value in zip(part, best, values[np.arange(len(part)), best], strict=True):
                found[i] = self.languages[k], float(min(1.0, max(0.0, value)))
        return found


def fit(grams: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on presence vectors of training texts."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << SLOT_BITS, 0), np.float32))
    norm = 1 / np.sqrt(np.maximum(1, grams.sum(axis=1, dtype=np.int64)))
    chosen = np.random.default_rng(0).permutation(len(grams))[:landmarks]
    marks = grams[chosen].astype(np.float32) * norm[chosen, None].astype(np.float32)
    kernel = np.concatenate([grams[i : i + _BATCH].astype(np.float32) @ marks.T for i in range(0, len(grams), _BATCH)])
    kernel = kernel * norm[:, None]
    values, vectors = np.linalg.eigh(kernel[chosen].astype(np.float64))
    kept = values > 1e-8 * values.max()
    nystroem = vectors[:, kept] / np.sqrt(values[kept])
    mapped = kernel @ nystroem
    targets = np.array([[label == language for language in languages] for label in labels], np.float64)
    penalty = ridge * len(grams) * np.eye(mapped.shape[1])
    solved = np.linalg.solve(mapped.T @ mapped + penalty, mapped.T @ targets)
    return LanguageModel(languages, (marks.T @ (nystroem @ solved)).astype(np.float32))


def train(
    docs: DataFrame, text_col: str = "text", label_col: str = "lang", key_col: str = "doc_id", texts: int = TRAINING_TEXTS
) -> LanguageModel:
    """Fit on at most about ``texts`` labelled rows, as many of each language as there are.

    They are chosen by a hash of key and text; repeated rows count once.
    """
    named = docs.select(
        F.col(quoted(label_col)).cast("string").alias("label"), binary(text_col).alias("text"), F.col(quoted(key_col)).alias("key")
    ).where("label is not null and length(text) > 0")
    counts = {row["label"]: row["count"] for row in named.groupBy("label").count().collect()}
    if not counts:
        return fit(np.zeros((0, 1 << SLOT_BITS), np.uint8), [])
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts / len(counts) / n))))
    sample = named.where(
        F.pmod(F.xxhash64(F.lit("sample"), "key", "text"), F.lit(1_000_000)) < share[F.col("label")] * 1_000_000
    ).select("label", "text")

    def rows(batch):
        for row in batch:
            if has_letter(row["text"]):
                yield row["label"], np.packbits(presence(row["text"])).tobytes()

    found = sorted(map_rows(sample, rows, "label string, grams binary").distinct().collect())
    packed = np.frombuffer(b"".join(row["grams"] for row in found), np.uint8).reshape(len(found), -1)
    grams = np.unpackbits(packed, axis=1) if found else np.zeros((0, 1 << SLOT_BITS), np.uint8)
    return fit(grams, [row["label"] for row in found])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) for every row.

    A null text, one without a letter, or any text under a model without
    languages is ``und`` with score 0. Only the text is looked at; repeated
    rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType(
        [docs.schema[id_col], StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    )

    def rows(batch):
        found = shared.value.predict([row["text"] for row in batch])
        return [(row["id"], *pair) for row, pair in zip(batch, found, strict=True)]

    return map_rows(docs.select(F.col(quoted(id_col)).alias("id"), binary(text_col).alias("text")), rows, schema)
