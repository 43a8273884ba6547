"""Costly columns that later filters use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with its columns ``names`` computed before anything filters on them.

    A filter moves below a projection and computes the columns it needs there once
    more, for every use of each part of them. It does not move below a generator.
    """
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.inline(F.array(F.struct(*names)))).select(*df.columns)
