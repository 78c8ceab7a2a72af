"""The dashboard's figures from one small table of monthly sums.

Every report groups quotes by name and a part of the calendar.  Sums and counts per
name and month serve all of them, so master is read once however many are wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefold.functions import nan_to_null
from pricefold.operators.selection import matched_names, on_watchlist
from pricefold.schema import PRICE_COLUMNS


def monthly_sums(master: DataFrame) -> DataFrame:
    """Quotes, and sums and counts of the three prices, per name and month of each year."""
    sums = [f(nan_to_null(c)).alias(f"{c}_{name}") for c in PRICE_COLUMNS for name, f in (("sum", F.sum), ("n", F.count))]
    return master.groupBy("name", F.year("date").alias("year"), F.month("date").alias("month_num")).agg(
        F.count("*").alias("n_quotes"), *sums
    )


def _mean(column: str) -> Column:
    return F.try_divide(F.sum(f"{column}_sum"), F.sum(f"{column}_n"))


def dashboard_tables(sums: DataFrame, keywords: DataFrame) -> dict[str, DataFrame]:
    """Watchlist, trends, volatility and seasonality, from ``monthly_sums``."""
    latest = sums.agg(F.max("year").alias("latest_year"))
    watch = matched_names(sums, keywords)
    watched = on_watchlist(sums, watch).where(F.col("year").isNotNull())
    trends = watched.groupBy("name", "year").agg(*[_mean(c).alias(c) for c in PRICE_COLUMNS])
    in_latest = watched.join(F.broadcast(latest), F.col("year") == F.col("latest_year"))
    return {
        "watchlist": watch,
        "yearly_trends": trends,
        "price_volatility": trends.groupBy("name").agg(F.avg(F.col("maximum") - F.col("minimum")).alias("spread")),
        "monthly_seasonality": in_latest.groupBy("name", "year", "month_num").agg(_mean("average").alias("average")),
    }


def report_notices(sums: DataFrame, keywords: DataFrame, term: str) -> DataFrame:
    """One ``report, n_rows, is_empty`` row per dashboard report and for the search for ``term``."""
    counts = [
        table.agg(F.count("*").alias("n_rows")).select(F.lit(report).alias("report"), "n_rows")
        for report, table in dashboard_tables(sums, keywords).items()
    ]
    found = sums.where(F.lower("name") == F.lower(F.lit(term))).agg(F.coalesce(F.sum("n_quotes"), F.lit(0)).alias("n_rows"))
    rows = found.select(F.lit("commodity_search").alias("report"), "n_rows")
    for count in counts:
        rows = rows.union(count)
    return rows.withColumn("is_empty", F.col("n_rows") == 0)
