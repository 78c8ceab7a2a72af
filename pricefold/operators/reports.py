"""Dashboard reports: yearly trends, volatility, seasonality, history and catalog.

Reports skip missing values the way the dashboard does: rows without a date
or name are left out, and a NaN price counts as missing rather than making
a whole mean NaN.  Means are per quote, in double precision; units are
never converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefold.functions import month_name, nan_to_null
from pricefold.operators.ranking import global_rank
from pricefold.operators.selection import catalog_names, with_master, with_watchlist
from pricefold.session import materialize


def yearly_trends(watch_rows: DataFrame) -> DataFrame:
    """Mean average, high and low price per calendar year and name."""
    return (
        watch_rows.where(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"), "name")
        .agg(
            F.avg(nan_to_null("average")).alias("average"),
            F.avg(nan_to_null("maximum")).alias("maximum"),
            F.avg(nan_to_null("minimum")).alias("minimum"),
        )
    )


def yearly_spread(trends: DataFrame) -> DataFrame:
    """Yearly trends plus ``spread``, the difference of the mean high and mean low."""
    return trends.withColumn("spread", F.col("maximum") - F.col("minimum"))


def price_volatility(spread: DataFrame) -> DataFrame:
    """Per name, the unweighted mean of its yearly spreads (each year weighs one)."""
    return spread.groupBy("name").agg(F.avg("spread").alias("spread"))


def volatility_ranking(volatility: DataFrame) -> DataFrame:
    """Names ranked by spread, widest first, null spreads last, ties by name."""
    return global_rank(volatility, [F.col("spread").desc_nulls_last(), F.col("name").asc()])


def monthly_seasonality(latest_rows: DataFrame) -> DataFrame:
    """Mean average price per month and name; months without quotes are absent."""
    return (
        latest_rows.groupBy(F.month("date").alias("month_num"), "name")
        .agg(F.avg(nan_to_null("average")).alias("average"))
        .select("month_num", month_name("month_num").alias("month"), "name", "average")
    )


def seasonality_order(seasonality: DataFrame) -> DataFrame:
    """Seasonality with its calendar-order rank (month number, then name)."""
    return global_rank(seasonality, [F.col("month_num").asc(), F.col("name").asc()])


def leading_series(report: DataFrame, period: str, k: int = 3) -> DataFrame:
    """Flag the first ``k`` series (names) by first period, then name; others start hidden.

    The per-name first period is a small aggregate (one row per name), ranked
    and joined back to every report row.  The report is saved first, as both
    steps read it.
    """
    report = materialize(report)
    firsts = report.groupBy("name").agg(F.min(period).alias("__pf_first"))
    ranks = global_rank(
        firsts, [F.col("__pf_first").asc(), F.col("name").asc()], "series_rank"
    ).select("name", "series_rank")
    return report.join(ranks, "name").withColumn("visible", F.col("series_rank") <= k)


def commodity_catalog(master: DataFrame) -> DataFrame:
    """Distinct non-null names with their code-point rank, for autocomplete."""
    return global_rank(catalog_names(master), [F.col("name").asc()])


def commodity_history(lookup_rows: DataFrame) -> DataFrame:
    """Per calendar year, the mean average price of the looked-up rows."""
    return (
        lookup_rows.where(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"))
        .agg(F.avg(nan_to_null("average")).alias("average"))
    )


def watchlist_summary(names: DataFrame) -> DataFrame:
    """One row: the watchlist names in code-point order joined by ``", "``.

    The list holds one entry per watchlist name; an empty list gives ``""``.
    """
    return names.agg(
        F.coalesce(
            F.array_join(F.array_sort(F.collect_set("name")), ", "), F.lit("")
        ).alias("commodities")
    )


def price_movers(trends: DataFrame) -> DataFrame:
    """Each yearly trend row beside the same name's previous year present.

    ``change`` is the difference of the yearly mean average prices and
    ``change_ratio`` that difference over the previous mean; both are null
    for a name's first year.  The window is partitioned by name over yearly
    rows, so each group holds one row per year.
    """
    w = Window.partitionBy("name").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_avg = F.lag("average").over(w)
    return trends.select(
        "year", "name", "average",
        prev_year.alias("previous_year"),
        prev_avg.alias("previous_average"),
    ).withColumns({
        "change": F.col("average") - F.col("previous_average"),
        "change_ratio": F.try_divide(
            F.col("average") - F.col("previous_average"), F.col("previous_average")
        ),
    })


def place_price_spread(master: DataFrame) -> DataFrame:
    """Per quote day and name, how far the places' mean prices lie apart.

    Each place's mean average price (NaN as missing) is taken first, then
    the day's lowest and highest place means, their spread and the number
    of places with a mean.  Both steps aggregate partially before their
    shuffles, so a busy commodity or day never lands whole on one task.
    """
    per_place = (
        master.where(F.col("date").isNotNull() & F.col("name").isNotNull()
                     & F.col("location").isNotNull())
        .groupBy("date", "name", "location")
        .agg(F.avg(nan_to_null("average")).alias("__pf_place_avg"))
        .where(F.col("__pf_place_avg").isNotNull())
    )
    return per_place.groupBy("date", "name").agg(
        F.count(F.lit(1)).alias("n_places"),
        F.min("__pf_place_avg").alias("lowest"),
        F.max("__pf_place_avg").alias("highest"),
    ).withColumn("spread", F.col("highest") - F.col("lowest"))


def status_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """One ``(report, n_rows, is_empty)`` row per named report, in one query."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("report"), "n_rows"
        )
        for name, df in reports.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("is_empty", F.col("n_rows") == 0)


# Equivalent SQL (DuckDB dialect) of the reports, built on the watchlist CTEs.

REPORT_CTES = """,
trends AS (
  SELECT CAST(year(date) AS INTEGER) AS year, name,
         avg(CASE WHEN isnan(average) THEN NULL ELSE average END) AS average,
         avg(CASE WHEN isnan(maximum) THEN NULL ELSE maximum END) AS maximum,
         avg(CASE WHEN isnan(minimum) THEN NULL ELSE minimum END) AS minimum
  FROM watch_rows WHERE date IS NOT NULL GROUP BY 1, 2),
spread AS (SELECT *, maximum - minimum AS spread FROM trends),
volatility AS (SELECT name, avg(spread) AS spread FROM spread GROUP BY name),
season AS (
  SELECT CAST(month(date) AS INTEGER) AS month_num, monthname(date) AS month, name,
         avg(CASE WHEN isnan(average) THEN NULL ELSE average END) AS average
  FROM latest_rows GROUP BY 1, 2, 3),
lookup AS (SELECT * FROM master WHERE lower(name) = lower('Tomato'))
"""


def with_reports(body: str) -> str:
    return with_watchlist(REPORT_CTES + body)


YEARLY_TRENDS_SQL = with_reports("SELECT * FROM trends")

YEARLY_SPREAD_SQL = with_reports("SELECT * FROM spread")

PRICE_VOLATILITY_SQL = with_reports("SELECT * FROM volatility")

VOLATILITY_RANKING_SQL = with_reports("""
SELECT name, spread,
       CAST(row_number() OVER (ORDER BY spread DESC NULLS LAST, name) AS INTEGER) AS rank
FROM volatility
""")

MONTHLY_SEASONALITY_SQL = with_reports("SELECT * FROM season")

SEASONALITY_ORDER_SQL = with_reports("""
SELECT *, CAST(row_number() OVER (ORDER BY month_num, name) AS INTEGER) AS rank FROM season
""")

LEADING_SERIES_TRENDS_SQL = with_reports("""
SELECT t.*, r.series_rank, r.series_rank <= 3 AS visible
FROM trends t JOIN (
  SELECT name, CAST(row_number() OVER (ORDER BY min(year), name) AS INTEGER) AS series_rank
  FROM trends GROUP BY name) r USING (name)
""")

LEADING_SERIES_SEASONALITY_SQL = with_reports("""
SELECT s.*, r.series_rank, r.series_rank <= 3 AS visible
FROM season s JOIN (
  SELECT name, CAST(row_number() OVER (ORDER BY min(month_num), name) AS INTEGER) AS series_rank
  FROM season GROUP BY name) r USING (name)
""")

COMMODITY_CATALOG_SQL = with_watchlist("""
SELECT name, CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS rank FROM names
""")

COMMODITY_HISTORY_SQL = with_reports("""
SELECT CAST(year(date) AS INTEGER) AS year,
       avg(CASE WHEN isnan(average) THEN NULL ELSE average END) AS average
FROM lookup WHERE date IS NOT NULL GROUP BY 1
""")

WATCHLIST_SUMMARY_SQL = with_reports("""
SELECT coalesce(string_agg(name, ', ' ORDER BY name), '') AS commodities FROM watch
""")

REPORT_NOTICES_SQL = with_reports("""
SELECT report, n_rows, n_rows = 0 AS is_empty FROM (
  SELECT 'watchlist' AS report, count(*) AS n_rows FROM watch
  UNION ALL SELECT 'yearly_trends', count(*) FROM trends
  UNION ALL SELECT 'price_volatility', count(*) FROM volatility
  UNION ALL SELECT 'monthly_seasonality', count(*) FROM season
  UNION ALL SELECT 'commodity_search', count(*) FROM lookup)
""")

CALENDAR_COLUMNS_SQL = with_master("""
SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month_num,
       monthname(date) AS month
FROM master
""")

PRICE_MOVERS_SQL = with_reports("""
SELECT year, name, average,
       CAST(lag(year) OVER (PARTITION BY name ORDER BY year) AS INTEGER) AS previous_year,
       lag(average) OVER (PARTITION BY name ORDER BY year) AS previous_average,
       average - lag(average) OVER (PARTITION BY name ORDER BY year) AS change,
       CASE WHEN lag(average) OVER (PARTITION BY name ORDER BY year) = 0 THEN NULL
            ELSE (average - lag(average) OVER (PARTITION BY name ORDER BY year))
                 / lag(average) OVER (PARTITION BY name ORDER BY year) END AS change_ratio
FROM trends
""")

PLACE_PRICE_SPREAD_SQL = with_master("""
SELECT date, name, count(*) AS n_places, min(place_avg) AS lowest, max(place_avg) AS highest,
       max(place_avg) - min(place_avg) AS spread
FROM (
  SELECT date, name, location,
         avg(CASE WHEN isnan(average) THEN NULL ELSE average END) AS place_avg
  FROM master
  WHERE date IS NOT NULL AND name IS NOT NULL AND location IS NOT NULL
  GROUP BY date, name, location)
WHERE place_avg IS NOT NULL
GROUP BY date, name
""")
