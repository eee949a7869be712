"""Table profiles: row and null counts per column, and narrower numeric types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Signed integer types by width in bytes, narrowest first, with their ranges.
INTEGER_TYPES = [("tinyint", 1, -128, 127), ("smallint", 2, -32768, 32767),
                 ("int", 4, -2147483648, 2147483647),
                 ("bigint", 8, -9223372036854775808, 9223372036854775807)]
FLOAT_MAX = 3.4028234663852886e38
WIDTHS = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8, "float": 4, "double": 8}


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: SQL type name, table row count, non-null and null counts.

    All counts come from a single aggregate pass; the wide result row is then
    unpivoted.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])
    long = counts.unpivot("_rows", df.columns, "column_name", "non_null_count")
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields], "column_name string, data_type string")
    return (long.join(F.broadcast(types), "column_name")
            .select("column_name", "data_type", F.col("_rows").alias("row_count"),
                    F.col("non_null_count").cast("long"),
                    (F.col("_rows") - F.col("non_null_count")).alias("null_count")))


def _suggest_integer(lo, hi):
    expr = F.lit("bigint")
    for name, _, tmin, tmax in reversed(INTEGER_TYPES):
        expr = F.when((F.lit(tmin).cast("double") < lo) & (hi < F.lit(tmax).cast("double")), F.lit(name)).otherwise(expr)
    return expr


def narrow_numeric_types(df: DataFrame) -> DataFrame:
    """Per numeric column: min, max, the narrowest type strictly containing both, and bytes saved."""
    numeric = [f for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    stats = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.struct(F.min(f.name).cast("double").alias("lo"), F.max(f.name).cast("double").alias("hi")).alias(f.name)
        for f in numeric])
    rows = []
    for f in numeric:
        current = f.dataType.simpleString()
        lo, hi = F.col(f"{f.name}.lo"), F.col(f"{f.name}.hi")
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            suggested = F.when((lo > F.lit(-FLOAT_MAX)) & (hi < F.lit(FLOAT_MAX)), F.lit("float")).otherwise("double")
            if current == "float":
                suggested = F.lit("float")
        else:
            suggested = _suggest_integer(lo, hi)
        suggested = F.when(lo.isNull(), F.lit(current)).otherwise(suggested)
        rows.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(current).alias("current_type"),
                             lo.alias("min_value"), hi.alias("max_value"), suggested.alias("suggested_type")))
    width = F.create_map(*[x for k, v in WIDTHS.items() for x in (F.lit(k), F.lit(v))])
    return (stats.select("_rows", F.explode(F.array(*rows)).alias("r"))
            .select("r.*", (F.col("_rows") * (width[F.col("r.current_type")] - width[F.col("r.suggested_type")]))
                    .cast("long").alias("bytes_saved")))
