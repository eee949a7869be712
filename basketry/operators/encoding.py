"""Integer codes for categorical columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import row_ranks


def code_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, code) for every listed column.

    A value's code is its 0-based rank among the column's distinct non-null
    values in code-point order; null (value null) gets the number of values.
    All columns are ranked in one pass: their distinct values are stacked and
    ranked per column with range-partitioned running counts. The table has one
    row per distinct value, as small as the vocabularies (brands and categories
    come from a bounded catalogue).
    """
    stacked = reduce(lambda a, b: a.unionByName(b), [
        df.select(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    values = stacked.where(F.col("value").isNotNull()).distinct()
    ranked = row_ranks(values, ["column"], "value", []).select(
        "column", "value", (F.col("rank") - 1).cast("int").alias("code"))
    null_codes = ranked.groupBy("column").agg(F.count("*").cast("int").alias("code")).select(
        "column", F.lit(None).cast("string").alias("value"), "code")
    # Columns without any non-null value still get a null code of 0.
    spark = df.sparkSession
    every = spark.createDataFrame([(c,) for c in columns], "column string")
    missing = every.join(null_codes, "column", "left_anti").select(
        "column", F.lit(None).cast("string").alias("value"), F.lit(0).alias("code"))
    return ranked.unionByName(null_codes).unionByName(missing)


def apply_codes(df: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each column by its code; values missing from the table (unseen) get the null code."""
    out = df
    for c in columns:
        mine = table.where(F.col("column") == c)
        unknown = mine.where(F.col("value").isNull()).select(F.col("code").alias(f"_unk_{c}"))
        known = mine.where(F.col("value").isNotNull()).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        out = (out.withColumn(f"_v_{c}", F.col(c).cast("string"))
               .join(known, f"_v_{c}", "left")
               .crossJoin(F.broadcast(unknown))
               .withColumn(c, F.coalesce(F.col(f"_code_{c}"), F.col(f"_unk_{c}")))
               .drop(f"_v_{c}", f"_code_{c}", f"_unk_{c}"))
    return out.select(*df.columns)


def label_encode(df: DataFrame, columns: list[str]) -> DataFrame:
    """Codes fitted on ``df`` itself and applied to it."""
    return apply_codes(df, code_table(df, columns), columns)
