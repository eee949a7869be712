"""Writing result tables and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketry.session import output_path


def write_table(df: DataFrame, table: str, path: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written copy.

    Reading the copy back cuts the lineage: later steps and retried tasks start
    from the stored files instead of recomputing the plan. Without a path, the
    table goes to a fresh folder below the session's checkpoint directory.
    """
    spark = df.sparkSession
    target = path or output_path(spark, table)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)
