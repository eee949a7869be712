"""RFM scoring rules: quartile scores, the three-digit code and segment names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment names by RFM score (3 = best ... 10 and above = worst). The apostrophe
# in "Can’t Lose Them" is U+2019.
SEGMENT_BY_SCORE = [
    (9, "Hibernating"),
    (8, "Can’t Lose Them"),
    (7, "About To Sleep"),
    (6, "Promising"),
    (5, "Potential Loyalist"),
    (4, "Loyal Customers"),
]
LOST = "Lost"
CHAMPIONS = "Champions"


def recency_score(value: Column, q25: Column, q50: Column, q75: Column) -> Column:
    """1 for the most recent quarter (at or below q25) ... 4 above q75."""
    return (F.when(value <= q25, 1).when(value <= q50, 2).when(value <= q75, 3)
            .otherwise(4).cast("int"))


def value_score(value: Column, q25: Column, q50: Column, q75: Column) -> Column:
    """4 at or below q25 ... 1 above q75 (large frequency or spend scores best)."""
    return (F.when(value <= q25, 4).when(value <= q50, 3).when(value <= q75, 2)
            .otherwise(1).cast("int"))


def rfm_code(r: Column, f: Column, m: Column) -> Column:
    """Three-digit text such as ``'142'``."""
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))


def rfm_label(score: Column) -> Column:
    """Segment name for a score from 3 to 12."""
    expr = F.when(score >= 10, F.lit(LOST))
    for value, name in SEGMENT_BY_SCORE:
        expr = expr.when(score == value, F.lit(name))
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(CHAMPIONS)))
