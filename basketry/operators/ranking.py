"""Exact ranks, running totals and quantiles without a single-partition window.

A window ordered over a whole table runs in one task. These operators instead
range-partition the rows by (group keys, order column) — Spark samples the
data for range bounds and places each row by binary search — and tag every
row with its range. Each range is then totalled (a small table), the totals
become per-range offsets, and the final window runs within one range at a
time. The number of ranges follows ``spark.sql.shuffle.partitions``, so work
per task stays bounded as the data grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import checkpoint_dir

MIN_RANGES = 16


def range_count(df: DataFrame) -> int:
    """Twice the configured shuffle width (at least 16)."""
    shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(MIN_RANGES, 2 * shuffle)


def _with_ranges(df: DataFrame, keys: list[str], order: list[str], ranges: int) -> DataFrame:
    """Tag rows with ``_range``, ascending in (keys, order).

    The tagged rows are checkpointed to the session's checkpoint folder: the
    range bounds come from sampling, and freezing the tags keeps them identical
    for the totals and the windows that both read them.
    """
    checkpoint_dir(df.sparkSession)
    tagged = df.repartitionByRange(ranges, *keys, *order).withColumn("_range", F.spark_partition_id())
    return tagged.checkpoint(eager=True)


def running_totals(df: DataFrame, keys: list[str], order_col: str, weights: dict[str, Column],
                   tiebreak: list[str] | None = None, ranges: int | None = None) -> DataFrame:
    """Inclusive running sums of ``weights`` by ascending ``order_col`` within ``keys``.

    Adds ``cum_<name>`` (sum over rows ordered before or equal to the row, ties
    in ``order_col`` broken by ``tiebreak``) and ``total_<name>`` (group total).
    ``order_col`` may be of any orderable type (strings order by code point).
    """
    tiebreak = tiebreak or []
    base = df
    for name, expr in weights.items():
        base = base.withColumn(f"_w_{name}", expr)
    tagged = _with_ranges(base, keys, [order_col, *tiebreak], ranges or range_count(df))
    part_keys = [*keys, "_range"]
    range_totals = tagged.groupBy(*part_keys).agg(
        *[F.sum(f"_w_{name}").alias(f"_rt_{name}") for name in weights])
    by_range = Window.partitionBy(*keys).orderBy("_range")
    offsets = range_totals.select(
        *part_keys,
        *[F.coalesce(F.sum(f"_rt_{name}").over(by_range.rowsBetween(Window.unboundedPreceding, -1)),
                     F.lit(0)).alias(f"_off_{name}") for name in weights],
        *[F.sum(f"_rt_{name}").over(Window.partitionBy(*keys)).alias(f"total_{name}") for name in weights])
    within = Window.partitionBy(*part_keys).orderBy(order_col, *tiebreak).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # ``offsets`` has a row per group and range: small for few groups, which adaptive execution finds out by itself.
    result = tagged.join(offsets, part_keys)
    for name in weights:
        result = result.withColumn(f"cum_{name}", F.col(f"_off_{name}") + F.sum(f"_w_{name}").over(within))
    return result.drop("_range", *[f"_w_{n}" for n in weights], *[f"_off_{n}" for n in weights])


def row_ranks(df: DataFrame, keys: list[str], order_col: str, tiebreak: list[str],
              ranges: int | None = None) -> DataFrame:
    """1-based rank of each row by (``order_col``, ``tiebreak``) within ``keys``, plus group size ``n``."""
    ranked = running_totals(df, keys, order_col, {"rows": F.lit(1).cast("long")}, tiebreak, ranges)
    return ranked.withColumnRenamed("cum_rows", "rank").withColumnRenamed("total_rows", "n")


def exact_quantiles(values: DataFrame, key: str, value_col: str, probs: list[float],
                    ranges: int | None = None) -> DataFrame:
    """Linearly interpolated quantiles per ``key`` group (position (n-1)p, as ``percentile``).

    Returns one row per (key, p) with columns ``key``, ``p``, ``quantile``.
    Values are first reduced to (value, multiplicity), then the two order
    statistics around each position are located from running multiplicities.
    """
    weighted = values.where(F.col(value_col).isNotNull()).groupBy(key, value_col).agg(
        F.count("*").alias("_mult"))
    cum = running_totals(weighted, [key], value_col, {"m": F.col("_mult")}, ranges=ranges)
    # Positions needed per group: floor and floor + 1 of (n - 1) p.
    spark = values.sparkSession
    targets = spark.createDataFrame([(float(p),) for p in probs], "p double")
    totals = weighted.groupBy(key).agg(F.sum("_mult").alias("n"))
    pos = (totals.crossJoin(targets)
           .withColumn("_pos", (F.col("n") - 1) * F.col("p"))
           .withColumn("_lo", F.floor("_pos").cast("long"))
           .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("n") - 1))
           .withColumn("_frac", F.col("_pos") - F.col("_lo")))
    wanted = pos.select(key, "p", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), F.col("_lo").alias("rank0")),
        F.struct(F.lit("hi").alias("side"), F.col("_hi").alias("rank0")))).alias("t")
    ).select(key, "p", "t.side", "t.rank0")
    # The value at 0-based rank r is the one whose multiplicity span [cum - m, cum) holds r.
    hits = (cum.join(wanted, key)
            .where((F.col("cum_m") - F.col("_mult") <= F.col("rank0")) & (F.col("rank0") < F.col("cum_m")))
            .groupBy(key, "p").agg(
                F.max(F.when(F.col("side") == "lo", F.col(value_col))).alias("_x_lo"),
                F.max(F.when(F.col("side") == "hi", F.col(value_col))).alias("_x_hi")))
    return (hits.join(pos.select(key, "p", "_frac"), [key, "p"])
            .select(key, "p", (F.col("_x_lo").cast("double")
                               + F.col("_frac") * (F.col("_x_hi").cast("double") - F.col("_x_lo").cast("double")))
                    .alias("quantile")))
