"""Columnar datasets: replace-on-write Parquet sinks and their scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_dataset(df: DataFrame, location: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite", only_present_partitions: bool = False) -> None:
    """Write ``df`` as Parquet, replacing whatever the location held.

    With ``partition_by`` the dataset is laid out in Hive-style folders.  By
    default an overwrite replaces the whole dataset; with
    ``only_present_partitions=True`` it replaces just the partitions that
    ``df`` has rows for and leaves the others untouched.
    """
    writer = df.write.mode(mode).option(
        "partitionOverwriteMode", "dynamic" if only_present_partitions else "static"
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def read_dataset(spark: SparkSession, location: str, schema=None) -> DataFrame:
    """Scan a Parquet dataset (partition columns, if any, come back as columns)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(location)


def cluster_by_partition(df: DataFrame, column: str) -> DataFrame:
    """Group rows by a partition column before a partitioned write.

    Written straight from an unrelated shuffle, every task would write one
    file per partition value it holds (tasks times values files).  The
    ``rebalance`` hint shuffles by the column and lets AQE size the result:
    a hot value is split over several tasks, small values share one, so
    files come out near the advisory partition size.
    """
    return df.hint("rebalance", column)
