"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricefold.session import scratch_location

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query that runs meanwhile as soon as the query ends.

    Otherwise they stay on disk until the driver happens to collect its garbage.
    """
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def saved(rows: DataFrame, label: str) -> DataFrame:
    """The rows, computed once into a new folder below the checkpoint folder and read from there.

    Later steps then start from files that a lost executor does not take away,
    and Spark knows the table's size when it plans joins with it.
    """
    location = scratch_location(rows.sparkSession, label)
    with shuffles_dropped(rows.sparkSession):
        rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
