"""Bounded-memory frequency summaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.explore import ranked_top


def heavy_hitters(df: DataFrame, key: str, k: int, epsilon: float = 0.0005) -> DataFrame:
    """Approximate top-``k`` values of ``key`` with counts.

    Every task keeps a frequent-items sketch of a few times ``1/epsilon``
    counters, whatever the number of distinct values, and the sketches are
    merged. An estimate is off by at most about ``epsilon * N`` (N = rows).
    """
    tracked = max(k, math.ceil(4 / epsilon))
    top = df.where(F.col(key).isNotNull()).select(F.expr(f"approx_top_k(`{key}`, {k}, {tracked})").alias("top"))
    found = top.select(F.explode("top").alias("t")).select(F.col("t.item").alias(key), F.col("t.count").cast("long").alias("events"))
    return ranked_top(found, key, "events", k)
