"""Learn the stored trend labels from each bar's recent price and average path.

The procedure that wrote the stored labels was lost; the labels themselves
survive, with stale and legacy spellings. This job recovers a labeller from
them with a distributed decision forest (Spark ML), using only features a bar
can know on its own date: the up/down move counts of several averages over a
few look-backs, and the position of close against the averages.

Held-out rows are those of symbols whose last character is an odd digit;
the model trains on the others, so no symbol is seen in both sets.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import normalize_trend
from .indicators import moving_averages, side
from .trend import trailing_moves

FEATURE_AVERAGES = ("ma5", "ma10", "ma20", "ma60")
FEATURE_LOOKBACKS = (3, 5, 10)


def trend_features(bars: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per bar: move counts of several averages and the sides of close, plus the normalised stored label."""
    out = moving_averages(bars.select("symbol", "trade_date", "close", "trend"))
    names: list[str] = []
    for ma in FEATURE_AVERAGES:
        moved = trailing_moves(out, ma, FEATURE_LOOKBACKS)
        renames = {}
        for L in FEATURE_LOOKBACKS:
            renames[f"ups_{L}"] = f"{ma}_ups_{L}"
            renames[f"downs_{L}"] = f"{ma}_downs_{L}"
        out = moved.withColumnsRenamed(renames)
        names += list(renames.values())
        out = out.withColumn(f"{ma}_side", side("close", ma))
        names.append(f"{ma}_side")
    filled = {n: F.coalesce(F.col(n).cast("double"), F.lit(-1.0)) for n in names}
    out = out.withColumns(filled).withColumn("label", normalize_trend("trend"))
    return out, names


def held_out(symbol: str = "symbol"):
    """True for symbols whose last character is an odd digit."""
    return F.substring(F.col(symbol), -1, 1).isin("1", "3", "5", "7", "9")


def learn_stored_trend(bars: DataFrame, trees: int = 40, depth: int = 8, seed: int = 7) -> DataFrame:
    """Held-out rows with their stored label and the label predicted by a forest trained on the rest."""
    feats, names = trend_features(bars)
    labelled = feats.where(F.col("label").isNotNull())
    train = labelled.where(~held_out())
    test = labelled.where(held_out())
    indexer = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label_index", featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed
    )
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    labels = model.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    scored = back.transform(model.transform(test))
    return scored.select("symbol", "trade_date", "label", "predicted")
