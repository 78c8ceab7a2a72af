"""Tables that are replaced as a whole or in part without ever being incomplete.

Each write goes to a new folder ``snapshot=<number>-<kind>`` below the table's
location.  The ``_SUCCESS`` file that Spark adds when all tasks are done makes it
valid; until then, and if the job dies, readers see the table as it was.  An ``all``
snapshot replaces everything before it, a ``part`` snapshot only the partitions that
it holds.  Folders that no longer count are left to the storage's expiry rules.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SNAPSHOT = re.compile(r"snapshot=(\d+)-(all|part)$")


def _listed(spark: SparkSession, location: str) -> list[str]:
    """Names of the files and folders directly below a location, none if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    system = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not system.exists(path):
        return []
    return [status.getPath().getName() for status in system.listStatus(path)]


def _numbered(names: list[str]) -> list[tuple[int, str, str]]:
    return sorted((int(m[1]), m[2], m[0]) for m in map(_SNAPSHOT.match, names) if m)


def write_snapshot(rows: DataFrame, location: str, partition_by: str | None = None, whole: bool = True) -> None:
    """Replace the table, or with ``whole=False`` the partitions that ``rows`` has, in one step.

    One writer at a time: two that start together take the same number, and the second fails.
    """
    taken = _numbered(_listed(rows.sparkSession, location))
    number = taken[-1][0] + 1 if taken else 1
    writer = rows.write.mode("error").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{location}/snapshot={number:08d}-{'all' if whole else 'part'}")


def current_folders(spark: SparkSession, location: str, partition_by: str | None = None) -> list[str]:
    """The folders that make up the table now: whole snapshots, or one for each partition."""
    found: dict[str, str] = {}
    for _, kind, name in reversed(_numbered(_listed(spark, location))):
        inside = _listed(spark, f"{location}/{name}")
        if "_SUCCESS" not in inside:
            continue
        if not partition_by:
            return [f"{location}/{name}"]
        for partition in inside:
            if partition.startswith(f"{partition_by}="):
                found.setdefault(partition, f"{location}/{name}/{partition}")
        if kind == "all":
            break
    return sorted(found.values())


def read_snapshot(spark: SparkSession, location: str, schema: T.StructType | None = None,
                  partition_by: str | None = None) -> DataFrame:
    """The table as last completed.

    ``schema`` gives its columns, the partition column included, and is needed where
    the table may be empty or not yet written.
    """
    folders = current_folders(spark, location, partition_by)
    if not folders:
        if schema is None:
            raise FileNotFoundError(f"no completed snapshot in {location}")
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", location if partition_by else folders[0])
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*folders).drop("snapshot")
