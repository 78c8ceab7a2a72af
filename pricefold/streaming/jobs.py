"""Structured Streaming jobs that keep master and its reports current.

Files landing in storage (quote tables or zip archives) are read as file
streams.  The stream checkpoint records which files were handed to which
micro-batch, and each job's output is either a transactional file sink or
an idempotent keyed merge, so a job can be stopped and restarted at any
point without losing or repeating input.

No watermark is used: a quote is never dropped for arriving late.  The
master rule keeps the first row per key under a fixed order, which makes
every merge independent of arrival order; a restated quote simply competes
with the stored row.  Rollups are recomputed from the merged master for
the quote months that a batch touched, so they always equal a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricefold.operators.dashboard import dashboard_tables, monthly_sums
from pricefold.operators.rollups import prices_by_date
from pricefold.plans.merge import (
    MONTH,
    merge_into_master,
    partition_filter,
    quote_month,
    stored_master,
)
from pricefold.plans.pipelines import parse_archives
from pricefold.schema import ARCHIVE_SCHEMA, QUOTE_COLUMNS, QUOTE_SCHEMA, RAW_QUOTE_SCHEMA
from pricefold.sources.files import cluster_by_partition
from pricefold.sources.snapshots import read_snapshot, write_snapshot

PRICES_BY_DATE = "prices_by_date"
MONTHLY_SUMS = "monthly_sums"


def stream_quote_files(spark: SparkSession, location: str, pattern: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw quote Parquet files landing under ``location``, as a stream."""
    reader = spark.readStream.schema(RAW_QUOTE_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location)


def stream_archive_table_files(spark: SparkSession, location: str, pattern: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of archive rows (path, modification_time, length, content) as a stream."""
    reader = spark.readStream.schema(ARCHIVE_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location)


def _run(writer, once: bool) -> StreamingQuery:
    """Start the stream; with ``once`` process everything available, then stop."""
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def ingest_archives(archives: DataFrame, sink: str, checkpoint: str,
                    csv_options: dict[str, str] | None = None, once: bool = True) -> StreamingQuery:
    """Append the parsed quote rows of each newly landed archive to a Parquet sink.

    The file sink commits each micro-batch atomically through its metadata
    log and the source log remembers processed files, so every archive's
    rows land exactly once across restarts.
    """
    rows = parse_archives(archives, csv_options)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, once)


def refresh_rollups(spark: SparkSession, master_location: str, rollup_root: str,
                    months: list) -> None:
    """Recompute the rollups a merge touched, from the stored master.

    Daily prices and monthly sums are partitioned by quote month like master,
    so only ``months`` are read and rewritten.
    """
    if not months:
        return
    in_months = stored_master(spark, master_location).where(partition_filter(MONTH, months))
    daily = prices_by_date(in_months).withColumn(MONTH, quote_month())
    sums = monthly_sums(in_months).withColumn(MONTH, F.col("year") * 100 + F.col("month_num"))
    for name, rollup in ((PRICES_BY_DATE, daily), (MONTHLY_SUMS, sums)):
        write_snapshot(cluster_by_partition(rollup, MONTH), f"{rollup_root}/{name}", MONTH, whole=False)


def maintain_master(spark: SparkSession, quotes: DataFrame, master_location: str,
                    checkpoint: str, rollup_root: str | None = None,
                    once: bool = True) -> StreamingQuery:
    """Keyed upsert of a quote stream into the stored master (and its rollups).

    Each micro-batch is reduced by the master rule and merged with the
    touched month partitions under the keep-first rule.  Replaying a batch
    after a failure merges the same rows again, which changes nothing.
    """

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.select(*QUOTE_COLUMNS).persist()
        try:
            months = merge_into_master(spark, batch, master_location, rule="keep_first")
            if rollup_root:
                refresh_rollups(spark, master_location, rollup_root, months)
        finally:
            batch.unpersist()

    writer = quotes.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(writer, once)


def maintain_master_from_archives(spark: SparkSession, archives: DataFrame, master_location: str,
                                  checkpoint: str, csv_options: dict[str, str] | None = None,
                                  once: bool = True) -> StreamingQuery:
    """Keep master current as archives land: unzip, parse and upsert each batch."""
    rows = parse_archives(archives, csv_options).select(*QUOTE_COLUMNS)
    return maintain_master(spark, rows, master_location, checkpoint, once=once)


def current_prices_by_date(spark: SparkSession, rollup_root: str) -> DataFrame:
    """The maintained daily rollup (``date, name, avg_price, avg_max, avg_min``)."""
    schema = prices_by_date(spark.createDataFrame([], QUOTE_SCHEMA)).withColumn(MONTH, quote_month()).schema
    return read_snapshot(spark, f"{rollup_root}/{PRICES_BY_DATE}", schema, MONTH).drop(MONTH)


def current_watchlist_trends(spark: SparkSession, rollup_root: str, keywords: DataFrame) -> DataFrame:
    """Yearly trends of the names the keywords match in the current master.

    Monthly sums are kept for every name and added up to years, so a name that
    starts matching later shows all its years at once.
    """
    schema = monthly_sums(spark.createDataFrame([], QUOTE_SCHEMA)).withColumn(MONTH, F.lit(0)).schema
    sums = read_snapshot(spark, f"{rollup_root}/{MONTHLY_SUMS}", schema, MONTH)
    return dashboard_tables(sums, keywords)["yearly_trends"].select("year", "name", "average", "maximum", "minimum")
