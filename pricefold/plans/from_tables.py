"""Ready-made jobs over a folder of source tables, one function per result.

Each function takes a session and the folder holding the source tables
(``price_quotes``, ``quote_archives``, ``watch_keywords``,
``commodity_searches``, ``budget_requests``, one Parquet dataset each) and
returns the result as a DataFrame.  Jobs whose purpose is to write
(staged datasets, database tables, streams) write under a fresh folder in
the session's checkpoint directory and return what they read back.
Database jobs use an in-process Derby memory database private to the job.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.functions import calendar_columns
from pricefold.operators import (
    approx,
    cleaning,
    dashboard,
    outliers,
    places,
    prompts,
    quality,
    reports,
    revisions,
    rollups,
    search,
    selection,
    series,
    versions,
)
from pricefold.plans import merge, pipelines
from pricefold.plans.checks import stage_consistency
from pricefold.schema import PRICE_COLUMNS, QUOTE_COLUMNS, RAW_QUOTE_COLUMNS
from pricefold.session import materialize, scratch_location
from pricefold.sources import archives as archive_source
from pricefold.sources import csv as csv_source
from pricefold.sources import files, jdbc, snapshots
from pricefold.streaming import jobs as streams

SEARCH_TERM = "Tomato"
LATE_AFTER_DAYS = 7
VISIBLE_SERIES = 3
# Quotes received from this instant on form the newer batch of the merge job.
MERGE_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)

DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "price_quotes").select(*RAW_QUOTE_COLUMNS)


def master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.master_table(raw_quotes(spark, tables_dir))


def labelled_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes before the dedupe, which keeps a row of every label, day and place.

    So the days and places of master can be read off them, and every name in master
    is among theirs.
    """
    return cleaning.drop_null_keys(raw_quotes(spark, tables_dir))


def keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "watch_keywords")


def archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_source.spread_archives(table(spark, tables_dir, "quote_archives"))


def _instant(moment: dt.datetime) -> Column:
    return F.timestamp_seconds(F.lit(int(moment.timestamp())))


def private_database() -> tuple[str, dict[str, str]]:
    """URL and properties of a new in-process memory database (no server, no port)."""
    name = f"pricefold_{uuid.uuid4().hex[:12]}"
    return f"jdbc:derby:memory:{name};create=true", {"driver": DERBY_DRIVER}


def watch_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All quoted names that a keyword matches, to select master's rows or reports by."""
    return selection.matched_names(labelled_quotes(spark, tables_dir), keywords(spark, tables_dir))


def latest_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows of the latest year.

    The day is part of the listing key, so other years are left out before the dedupe.
    """
    raw = labelled_quotes(spark, tables_dir)
    return cleaning.master_table(selection.latest_year_rows(raw, selection.latest_year(raw)))


def _trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    trends = reports.yearly_trends(master(spark, tables_dir))
    return selection.on_watchlist(trends, watch_names(spark, tables_dir)).select(
        "year", "name", "average", "maximum", "minimum"
    )


def _seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    season = reports.monthly_seasonality(latest_master(spark, tables_dir))
    return selection.on_watchlist(season, watch_names(spark, tables_dir)).select(
        "month_num", "month", "name", "average"
    )


def _daily_watch_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.on_watchlist(series.daily_prices(master(spark, tables_dir)), watch_names(spark, tables_dir))


# Cleaning and rollups ------------------------------------------------------

def drop_null_keys(spark, tables_dir):
    return cleaning.drop_null_keys(raw_quotes(spark, tables_dir))


def dedupe_quotes(spark, tables_dir):
    return cleaning.dedupe_quotes(raw_quotes(spark, tables_dir))


def prices_by_date(spark, tables_dir):
    return rollups.prices_by_date(master(spark, tables_dir))


def prices_by_location(spark, tables_dir):
    return rollups.prices_by_location(master(spark, tables_dir))


def product_metadata(spark, tables_dir):
    return rollups.product_metadata(master(spark, tables_dir))


def calendar_columns_of_master(spark, tables_dir):
    return calendar_columns(master(spark, tables_dir))


# Watchlist and reports -----------------------------------------------------

def keyword_match(spark, tables_dir):
    return selection.keyword_match(master(spark, tables_dir), keywords(spark, tables_dir))


def keyword_match_pairs(spark, tables_dir):
    return selection.keyword_pairs(master(spark, tables_dir), keywords(spark, tables_dir))


def watchlist_rows(spark, tables_dir):
    return selection.watchlist_rows(master(spark, tables_dir), watch_names(spark, tables_dir))


def latest_year(spark, tables_dir):
    return selection.latest_year(labelled_quotes(spark, tables_dir))


def latest_year_rows(spark, tables_dir):
    return selection.watchlist_rows(latest_master(spark, tables_dir), watch_names(spark, tables_dir))


def yearly_trends(spark, tables_dir):
    return _trends(spark, tables_dir)


def yearly_spread(spark, tables_dir):
    return reports.yearly_spread(_trends(spark, tables_dir))


def price_volatility(spark, tables_dir):
    return reports.price_volatility(reports.yearly_spread(_trends(spark, tables_dir)))


def volatility_ranking(spark, tables_dir):
    return reports.volatility_ranking(price_volatility(spark, tables_dir))


def monthly_seasonality(spark, tables_dir):
    return _seasonality(spark, tables_dir)


def seasonality_order(spark, tables_dir):
    return reports.seasonality_order(_seasonality(spark, tables_dir))


def leading_series_trends(spark, tables_dir):
    return reports.leading_series(_trends(spark, tables_dir), "year", VISIBLE_SERIES).select(
        "year", "name", "average", "maximum", "minimum", "series_rank", "visible"
    )


def leading_series_seasonality(spark, tables_dir):
    return reports.leading_series(_seasonality(spark, tables_dir), "month_num", VISIBLE_SERIES).select(
        "month_num", "month", "name", "average", "series_rank", "visible"
    )


def watchlist_price_movers(spark, tables_dir):
    return reports.price_movers(_trends(spark, tables_dir))


def place_price_spread(spark, tables_dir):
    return reports.place_price_spread(master(spark, tables_dir))


def price_moving_averages(spark, tables_dir):
    return series.moving_averages(_daily_watch_prices(spark, tables_dir))


def monthly_inflation(spark, tables_dir):
    return series.monthly_inflation(master(spark, tables_dir))


def monthly_price_forecast(spark, tables_dir):
    latest = selection.latest_year(labelled_quotes(spark, tables_dir))
    forecast = series.monthly_forecast(master(spark, tables_dir), latest)
    return selection.on_watchlist(forecast, watch_names(spark, tables_dir))


def price_co_movement(spark, tables_dir):
    return series.price_co_movement(watchlist_rows(spark, tables_dir))


def place_price_levels(spark, tables_dir):
    return places.place_price_levels(master(spark, tables_dir))


def reporting_gaps(spark, tables_dir):
    return places.reporting_gaps(labelled_quotes(spark, tables_dir))


def commodity_catalog(spark, tables_dir):
    return reports.commodity_catalog(master(spark, tables_dir))


def commodity_lookup(spark, tables_dir):
    return selection.commodity_lookup(master(spark, tables_dir), SEARCH_TERM)


def commodity_history(spark, tables_dir):
    return reports.commodity_history(selection.commodity_lookup(master(spark, tables_dir), SEARCH_TERM))


def watchlist_summary(spark, tables_dir):
    m = master(spark, tables_dir)
    return reports.watchlist_summary(selection.matched_names(m, keywords(spark, tables_dir)))


def report_notices(spark, tables_dir):
    sums = materialize(dashboard.monthly_sums(master(spark, tables_dir)))
    return dashboard.report_notices(sums, keywords(spark, tables_dir), SEARCH_TERM)


def report_revisions(spark, tables_dir):
    raw = raw_quotes(spark, tables_dir)
    old = raw.where(F.col("received_at") < _instant(MERGE_CUTOFF))
    return revisions.report_revisions(cleaning.master_table(old), cleaning.master_table(raw), keywords(spark, tables_dir))


def unnamed_quotes(spark, tables_dir):
    return selection.unnamed_quotes(master(spark, tables_dir))


# Searches and prompts ------------------------------------------------------

def searches(spark, tables_dir):
    return table(spark, tables_dir, "commodity_searches")


def history_all_commodities(spark, tables_dir):
    return search.history_all_commodities(master(spark, tables_dir))


def search_history_batch(spark, tables_dir):
    return search.search_history_batch(searches(spark, tables_dir), master(spark, tables_dir))


def search_misses(spark, tables_dir):
    return search.search_misses(searches(spark, tables_dir), master(spark, tables_dir))


def search_suggestions(spark, tables_dir):
    names = selection.catalog_names(master(spark, tables_dir))
    return search.search_suggestions(search_misses(spark, tables_dir), names)


def search_report_batch(spark, tables_dir):
    return search.search_report_batch(searches(spark, tables_dir), master(spark, tables_dir))


def display_labels(spark, tables_dir):
    return search.display_labels(searches(spark, tables_dir))


def budget_prompts(spark, tables_dir):
    summary = watchlist_summary(spark, tables_dir)
    return prompts.budget_prompts(table(spark, tables_dir, "budget_requests"), summary)


def budget_price_list(spark, tables_dir):
    return series.budget_price_list(table(spark, tables_dir, "budget_requests"), _daily_watch_prices(spark, tables_dir))


def budget_rejects(spark, tables_dir):
    return prompts.budget_rejects(table(spark, tables_dir, "budget_requests"))


# Data quality and approximate aggregates ----------------------------------

def late_quote_report(spark, tables_dir):
    return quality.late_quote_report(raw_quotes(spark, tables_dir), LATE_AFTER_DAYS)


def repeated_deliveries(spark, tables_dir):
    return quality.repeated_deliveries(raw_quotes(spark, tables_dir))


def conflicting_quote_keys(spark, tables_dir):
    return quality.conflicting_quote_keys(raw_quotes(spark, tables_dir))


def price_range_violations(spark, tables_dir):
    out = scratch_location(spark, "checked")
    pipelines.write_checked_master(raw_quotes(spark, tables_dir), out)
    return files.read_dataset(spark, f"{out}/price_range_violations")


def price_outliers(spark, tables_dir):
    return outliers.price_outliers(master(spark, tables_dir))


def quote_version_history(spark, tables_dir):
    location = scratch_location(spark, "quote-versions")
    history = versions.quote_versions(raw_quotes(spark, tables_dir))
    snapshots.write_snapshot(history, location)
    return snapshots.read_snapshot(spark, location, history.schema)


def archive_reconciliation(spark, tables_dir):
    landed = pipelines.parse_archives(archive_rows(spark, tables_dir)).select(*QUOTE_COLUMNS)
    return revisions.reconcile(cleaning.master_table(landed), master(spark, tables_dir))


def multi_unit_labels(spark, tables_dir):
    return quality.multi_unit_labels(master(spark, tables_dir))


def name_case_variants(spark, tables_dir):
    return quality.name_case_variants(master(spark, tables_dir))


def approx_distinct_places(spark, tables_dir):
    return approx.approx_distinct_places(master(spark, tables_dir))


def approx_yearly_price_quantiles(spark, tables_dir):
    return approx.approx_yearly_price_quantiles(watchlist_rows(spark, tables_dir))


# Archives -----------------------------------------------------------------

def archive_ingest(spark, tables_dir):
    return archive_source.archive_lines(archive_rows(spark, tables_dir))


def archive_member_inventory(spark, tables_dir):
    return archive_source.archive_members(archive_rows(spark, tables_dir))


def csv_scan(spark, tables_dir):
    return csv_source.parse_quote_lines(archive_source.archive_lines(archive_rows(spark, tables_dir)))


def malformed_line_report(spark, tables_dir):
    out = scratch_location(spark, "parsed")
    pipelines.write_parsed_archives(archive_rows(spark, tables_dir), out)
    return files.read_dataset(spark, f"{out}/malformed")


def archive_field_repairs(spark, tables_dir):
    return csv_source.field_repairs(archive_source.archive_lines(archive_rows(spark, tables_dir)))


# Jobs that write ------------------------------------------------------------

def transform_job(spark, tables_dir):
    return pipelines.run_transform(spark, raw_quotes(spark, tables_dir), scratch_location(spark, "staged"))


def archive_transform_job(spark, tables_dir):
    out = scratch_location(spark, "staged")
    return pipelines.run_archive_transform(spark, archive_rows(spark, tables_dir), out)


def stage_consistency_check(spark, tables_dir):
    out = scratch_location(spark, "staged")
    pipelines.run_transform(spark, raw_quotes(spark, tables_dir), out)
    return stage_consistency(spark, out)


def parquet_sink(spark, tables_dir):
    out = scratch_location(spark, "master")
    files.write_dataset(master(spark, tables_dir), out)
    return files.read_dataset(spark, out)


def partitioned_master_write(spark, tables_dir):
    out = scratch_location(spark, "master-by-year")
    merge.write_master_by_year(master(spark, tables_dir), out)
    stored = files.read_dataset(spark, out, merge.BY_YEAR_SCHEMA)
    return stored.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def master_merge_upsert(spark, tables_dir):
    raw = raw_quotes(spark, tables_dir)
    cutoff = _instant(MERGE_CUTOFF)
    location = scratch_location(spark, "master")
    merge.write_master(cleaning.master_table(raw.where(F.col("received_at") < cutoff)), location)
    batch = raw.where(F.col("received_at") >= cutoff)
    merge.merge_into_master(spark, batch, location, rule="replace")
    return merge.read_master(spark, location)


def report_job(spark, tables_dir):
    # The columns that reports read, saved for as long as the session refers to them.
    prices = materialize(master(spark, tables_dir).select("name", "date", *PRICE_COLUMNS))
    return pipelines.run_reports(spark, prices, keywords(spark, tables_dir), scratch_location(spark, "reports"))


def jdbc_sink(spark, tables_dir):
    url, props = private_database()
    jdbc.write_table(master(spark, tables_dir), url, "master", props, nan_to_null=True)
    return jdbc.read_table(spark, url, "master", props, partition_column="date").select(*QUOTE_COLUMNS)


def jdbc_typed_sink(spark, tables_dir):
    url, props = private_database()
    # Loaded twice, so computed once and saved.
    daily = materialize(rollups.prices_by_date(master(spark, tables_dir)))
    types = pipelines.PUBLISHED_TABLES["prices_by_date"][1]
    for _ in range(2):
        jdbc.write_table(daily, url, "prices_by_date", props, column_types=types,
                         keep_definition=True, nan_to_null=True)
    return jdbc.read_table(spark, url, "prices_by_date", props, partition_column="date").select(
        "date", "name", "avg_price", "avg_max", "avg_min"
    )


def jdbc_scan(spark, tables_dir):
    url, props = private_database()
    jdbc.write_table(master(spark, tables_dir), url, "master", props, nan_to_null=True)
    return jdbc.read_table(spark, url, "master", props, partition_column="date",
                           num_partitions=8).select(*QUOTE_COLUMNS)


def publish_job(spark, tables_dir):
    staged = scratch_location(spark, "staged")
    pipelines.run_transform(spark, raw_quotes(spark, tables_dir), staged)
    url, props = private_database()
    return pipelines.run_publish(spark, staged, url, props, nan_to_null=True)


def end_to_end_refresh(spark, tables_dir):
    url, props = private_database()
    return pipelines.run_refresh(
        spark,
        archive_rows(spark, tables_dir),
        keywords(spark, tables_dir),
        scratch_location(spark, "staged"),
        scratch_location(spark, "reports"),
        url,
        props,
        nan_to_null=True,
    )


# Streams ------------------------------------------------------------------
# A path with a pattern is read alike whether the table is one file or a folder of files.

def incremental_archive_ingest(spark, tables_dir):
    sink = scratch_location(spark, "parsed-quotes")
    stream = streams.stream_archive_table_files(spark, f"{tables_dir}/quote_archives.parque[t]")
    streams.ingest_archives(stream, sink, f"{sink}-checkpoint")
    return files.read_dataset(spark, sink)


def streaming_archive_master(spark, tables_dir):
    location = scratch_location(spark, "master")
    stream = streams.stream_archive_table_files(spark, f"{tables_dir}/quote_archives.parque[t]")
    streams.maintain_master_from_archives(spark, stream, location, f"{location}-checkpoint")
    return merge.read_master(spark, location)


def _maintained(spark, tables_dir, rollup_root=None):
    location = scratch_location(spark, "master")
    stream = streams.stream_quote_files(spark, f"{tables_dir}/price_quotes.parque[t]")
    streams.maintain_master(spark, stream, location, f"{location}-checkpoint", rollup_root)
    return location


def streaming_master_upsert(spark, tables_dir):
    return merge.read_master(spark, _maintained(spark, tables_dir))


def streaming_prices_by_date(spark, tables_dir):
    rollup_root = scratch_location(spark, "rollups")
    _maintained(spark, tables_dir, rollup_root)
    return streams.current_prices_by_date(spark, rollup_root)


def streaming_watchlist_trends(spark, tables_dir):
    rollup_root = scratch_location(spark, "rollups")
    _maintained(spark, tables_dir, rollup_root)
    return streams.current_watchlist_trends(spark, rollup_root, keywords(spark, tables_dir))


# Equivalent SQL (DuckDB dialect) of the database round trips: the database
# used here cannot store NaN, so NaN prices come back as null.

MASTER_WITHOUT_NAN_SQL = cleaning.with_master("""
SELECT name_original, name, type, color, location, date, unit,
       CASE WHEN isnan(maximum) THEN NULL ELSE maximum END AS maximum,
       CASE WHEN isnan(minimum) THEN NULL ELSE minimum END AS minimum,
       CASE WHEN isnan(average) THEN NULL ELSE average END AS average
FROM master
""")

PRICES_BY_DATE_WITHOUT_NAN_SQL = f"""
SELECT date, name,
       CASE WHEN isnan(avg_price) THEN NULL ELSE avg_price END AS avg_price,
       CASE WHEN isnan(avg_max) THEN NULL ELSE avg_max END AS avg_max,
       CASE WHEN isnan(avg_min) THEN NULL ELSE avg_min END AS avg_min
FROM ({rollups.PRICES_BY_DATE_SQL}) daily
"""
