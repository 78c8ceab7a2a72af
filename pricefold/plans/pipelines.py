"""Whole jobs: transform, archive ingest, publish, reports and the full refresh.

Every dataset a job writes is derived from one dedupe.  The cleaned table
is written once and read back; master and the rollups are built from what
was written, so the staged datasets always agree with each other and the
raw input is scanned and shuffled only once.  Reruns overwrite.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.operators.cleaning import master_table, with_master
from pricefold.operators.quality import price_range_violations
from pricefold.operators.reports import (
    commodity_catalog,
    monthly_seasonality,
    price_volatility,
    status_rows,
    watchlist_summary,
    with_reports,
    yearly_spread,
    yearly_trends,
)
from pricefold.operators.rollups import prices_by_date, prices_by_location, product_metadata
from pricefold.operators.selection import (
    keyword_match,
    latest_year,
    latest_year_rows,
    on_watchlist,
)
from pricefold.schema import QUOTE_COLUMNS, QUOTE_SCHEMA
from pricefold.sources.archives import archive_lines
from pricefold.sources.csv import malformed_lines, parse_quote_lines
from pricefold.sources.files import read_dataset, write_dataset
from pricefold.sources.jdbc import count_rows, write_table

STAGED_DATASETS = {
    "cleaned": "stage1/cleaned",
    "master": "stage2/master",
    "prices_by_date": "stage3/prices_by_date",
    "prices_by_location": "stage3/prices_by_location",
    "metadata": "stage3/metadata",
}

# Database tables loaded by the publish job, with the column types they declare
# (Spark SQL type names; the JDBC dialect maps them to the database's own).
PUBLISHED_TABLES = {
    "master": ("master", "date DATE, maximum FLOAT, minimum FLOAT, average FLOAT"),
    "prices_by_date": ("prices_by_date", "date DATE, avg_price DOUBLE, avg_max DOUBLE, avg_min DOUBLE"),
    "prices_by_location": ("prices_by_location", "avg_price DOUBLE"),
    "metadata": ("metadata", None),
}

REPORTS = [
    "watchlist",
    "yearly_trends",
    "price_volatility",
    "monthly_seasonality",
    "commodity_catalog",
    "watchlist_summary",
]


def write_many(outputs: dict[str, DataFrame], max_parallel: int = 4) -> None:
    """Write independent datasets as concurrent Spark jobs; the first error is raised.

    Each output is a small job of its own (a rollup, a report); submitting
    them together lets their tasks share the cluster instead of waiting for
    one another.  Locations are the keys.
    """
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = [pool.submit(write_dataset, df, location) for location, df in outputs.items()]
        for f in futures:
            f.result()


def staged_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{STAGED_DATASETS[dataset]}"


def write_staged(spark: SparkSession, raw: DataFrame, output: str) -> DataFrame:
    """Clean ``raw`` quotes and write the five staged datasets; returns master as written."""
    write_dataset(master_table(raw), staged_path(output, "cleaned"))
    # Master holds exactly the cleaned rows, so it and the rollups are all
    # derived from the written cleaned table, as concurrent jobs.
    cleaned = read_dataset(spark, staged_path(output, "cleaned")).select(*QUOTE_COLUMNS)
    write_many({
        staged_path(output, "master"): cleaned,
        staged_path(output, "prices_by_date"): prices_by_date(cleaned),
        staged_path(output, "prices_by_location"): prices_by_location(cleaned),
        staged_path(output, "metadata"): product_metadata(cleaned),
    })
    return read_dataset(spark, staged_path(output, "master"))


def staged_status(spark: SparkSession, output: str) -> DataFrame:
    """Row counts of the five staged datasets (``output, n_rows``)."""
    parts = {name: read_dataset(spark, staged_path(output, name)) for name in STAGED_DATASETS}
    return status_rows(parts).select(F.col("report").alias("output"), "n_rows")


def run_transform(spark: SparkSession, raw: DataFrame, output: str) -> DataFrame:
    """Transform job: raw quotes to the five staged datasets; returns master as written."""
    return write_staged(spark, raw, output)


def parse_archives(archives: DataFrame, csv_options: dict[str, str] | None = None) -> DataFrame:
    """Typed quote rows (with ``path, member, line_number``) from archive rows."""
    return parse_quote_lines(archive_lines(archives), csv_options)


def write_checked_master(raw: DataFrame, output: str) -> None:
    """Write master to ``output/master`` and its price faults beside it, to ``output/price_range_violations``."""
    write_dataset(master_table(raw), f"{output}/master")
    written = read_dataset(raw.sparkSession, f"{output}/master", QUOTE_SCHEMA)
    write_dataset(price_range_violations(written), f"{output}/price_range_violations")


def write_parsed_archives(archives: DataFrame, output: str, csv_options: dict[str, str] | None = None) -> None:
    """Write the parsed rows to ``output/quotes`` and the malformed lines beside them, to ``output/malformed``.

    Every line is parsed, a malformed one too.  The archives are unpacked once.
    """
    lines = archive_lines(archives).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_many({
            f"{output}/quotes": parse_quote_lines(lines, csv_options),
            f"{output}/malformed": malformed_lines(lines, csv_options),
        })
    finally:
        lines.unpersist()


def run_archive_transform(spark: SparkSession, archives: DataFrame, output: str,
                          csv_options: dict[str, str] | None = None) -> DataFrame:
    """Archive ingest: zip files to the staged datasets; returns master as written."""
    rows = parse_archives(archives, csv_options).select(*QUOTE_COLUMNS)
    return write_staged(spark, rows, output)


def run_publish(spark: SparkSession, staged_root: str, url: str,
                properties: dict[str, str] | None = None, table_prefix: str = "",
                nan_to_null: bool = False, connections: int | None = None,
                batch_size: int = 10_000) -> DataFrame:
    """Load master and the three rollups into database tables; rows per table (``dataset, n_rows``).

    Tables are created with declared types when absent and truncated on
    reload, so reruns replace rows without duplicating them.  Any failed
    write raises and stops the job.  The database counts what it holds
    afterwards.  ``connections`` caps the connections open at a time.
    """
    counts = []
    for dataset, (table, types) in PUBLISHED_TABLES.items():
        df = read_dataset(spark, staged_path(staged_root, dataset))
        name = f"{table_prefix}{table}"
        write_table(df, url, name, properties, column_types=types, keep_definition=True,
                    nan_to_null=nan_to_null, batch_size=batch_size, num_partitions=connections)
        counts.append((dataset, count_rows(spark, url, name, properties)))
    return spark.createDataFrame(counts, "dataset string, n_rows bigint")


def run_reports(spark: SparkSession, master: DataFrame, keywords: DataFrame,
                output: str) -> DataFrame:
    """Write every report table (empty ones keep their schema); one status row each.

    ``master`` needs only the columns name, date and the three prices.  The watchlist
    and the yearly trends are written first and read back for the reports that
    build on them.  Master is grouped before names are selected, when few rows
    are left to join.
    """
    root = output.rstrip("/")

    def written(name: str) -> DataFrame:
        return read_dataset(spark, f"{root}/{name}")

    write_dataset(keyword_match(master, keywords), f"{root}/watchlist")
    watch = written("watchlist")
    write_dataset(on_watchlist(yearly_trends(master), watch).select("year", "name", "average", "maximum", "minimum"),
                  f"{root}/yearly_trends")
    season = monthly_seasonality(latest_year_rows(master, latest_year(master)))
    reports = {
        "price_volatility": price_volatility(yearly_spread(written("yearly_trends"))),
        "monthly_seasonality": on_watchlist(season, watch).select("month_num", "month", "name", "average"),
        "commodity_catalog": commodity_catalog(master),
        "watchlist_summary": watchlist_summary(watch),
    }
    write_many({f"{root}/{name}": df for name, df in reports.items()})
    return status_rows({name: written(name) for name in REPORTS})


def run_refresh(spark: SparkSession, archives: DataFrame, keywords: DataFrame,
                staged_root: str, reports_root: str, url: str,
                properties: dict[str, str] | None = None, table_prefix: str = "",
                nan_to_null: bool = False,
                csv_options: dict[str, str] | None = None, connections: int | None = None,
                batch_size: int = 10_000) -> DataFrame:
    """Archives to staged datasets, database tables and reports, stage by stage.

    A stage starts only after the previous one has written everything; an
    error in any stage propagates and stops the job.  Returns one
    ``(stage, output, n_rows)`` row per written output.
    """
    master = run_archive_transform(spark, archives, staged_root, csv_options)
    transform = staged_status(spark, staged_root)
    publish = run_publish(spark, staged_root, url, properties, table_prefix, nan_to_null,
                          connections, batch_size)
    report = run_reports(spark, master, keywords, reports_root)
    return (
        transform.select(F.lit("transform").alias("stage"), "output", "n_rows")
        .unionByName(publish.select(F.lit("publish").alias("stage"),
                                    F.col("dataset").alias("output"), "n_rows"))
        .unionByName(report.select(F.lit("report").alias("stage"),
                                   F.col("report").alias("output"), "n_rows"))
    )


# Equivalent SQL (DuckDB dialect) of what the jobs return.

TRANSFORM_JOB_SQL = with_master("SELECT * FROM master")

PUBLISH_JOB_SQL = with_master("""
SELECT 'master' AS dataset, count(*) AS n_rows FROM master
UNION ALL SELECT 'prices_by_date', count(*) FROM (SELECT DISTINCT date, name FROM master)
UNION ALL SELECT 'prices_by_location', count(*) FROM (SELECT DISTINCT location, name FROM master)
UNION ALL SELECT 'metadata', count(*)
  FROM (SELECT DISTINCT name_original, name, type, color, unit FROM master)
""")

REPORT_JOB_SQL = with_reports("""
SELECT report, n_rows, n_rows = 0 AS is_empty FROM (
  SELECT 'watchlist' AS report, count(*) AS n_rows FROM watch
  UNION ALL SELECT 'yearly_trends', count(*) FROM trends
  UNION ALL SELECT 'price_volatility', count(*) FROM volatility
  UNION ALL SELECT 'monthly_seasonality', count(*) FROM season
  UNION ALL SELECT 'commodity_catalog', count(*) FROM names
  UNION ALL SELECT 'watchlist_summary', 1)
""")
