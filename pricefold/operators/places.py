"""Places beside each other: how dear they are, and when they stopped sending quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefold.operators.cleaning import with_master
from pricefold.operators.series import is_price


def place_price_levels(master: DataFrame) -> DataFrame:
    """How dear each place is for the same goods (``location, n_quotes, price_level``).

    A quote is compared with the geometric mean of all quotes for its label, day and
    unit; those quoted at one place only are left out.  The level is the geometric
    mean of a place's comparisons: 0.9 means a tenth cheaper than usual.  A group
    compared here holds at most one quote per place, as master does.
    """
    quoted = master.where(F.col("date").isNotNull() & F.col("location").isNotNull() & is_price("average"))
    peers = Window.partitionBy("date", "name_original", "unit")
    log_price = F.log(F.col("average").cast("double"))
    compared = quoted.select(
        "location",
        (log_price - F.avg(log_price).over(peers)).alias("log_ratio"),
        (F.min("location").over(peers) != F.max("location").over(peers)).alias("elsewhere"),
    )
    return compared.where("elsewhere").groupBy("location").agg(
        F.count("*").alias("n_quotes"), F.exp(F.avg("log_ratio")).alias("price_level")
    )


def reporting_gaps(quotes: DataFrame, days: int = 30) -> DataFrame:
    """Runs of more than ``days`` days on which a place sent no quote.

    ``location, last_date, next_date, silent_days``; a run that has not ended has no
    next date and lasts until the greatest date of all places.  Quotes are reduced to
    the days of each place first, so a busy place weighs no more than the calendar.
    """
    sent = quotes.select("location", "date").where(F.col("location").isNotNull() & F.col("date").isNotNull()).distinct()
    greatest = quotes.where(F.col("location").isNotNull()).agg(F.max("date").alias("greatest"))
    following = F.lead("date").over(Window.partitionBy("location").orderBy("date"))
    runs = sent.withColumn("next_date", following).join(F.broadcast(greatest))
    end = F.coalesce(F.date_sub("next_date", 1), "greatest")
    return runs.select(
        "location", F.col("date").alias("last_date"), "next_date", F.date_diff(end, "date").alias("silent_days")
    ).where(F.col("silent_days") > days)


# Equivalent SQL (DuckDB dialect, over a ``price_quotes`` view).

PLACE_PRICE_LEVELS_SQL = with_master("""
, quoted AS (
  SELECT * FROM master
  WHERE date IS NOT NULL AND location IS NOT NULL AND average > 0 AND isfinite(average)),
peers AS (
  SELECT name_original, date, unit, avg(ln(CAST(average AS DOUBLE))) AS usual, count(DISTINCT location) AS places
  FROM quoted GROUP BY ALL)
SELECT q.location, count(*) AS n_quotes, exp(avg(ln(CAST(q.average AS DOUBLE)) - p.usual)) AS price_level
FROM quoted q JOIN peers p ON q.name_original = p.name_original AND q.date = p.date AND q.unit IS NOT DISTINCT FROM p.unit
WHERE places > 1 GROUP BY q.location
""")

REPORTING_GAPS_SQL = with_master("""
, sent AS (SELECT DISTINCT location, date FROM master WHERE location IS NOT NULL AND date IS NOT NULL),
runs AS (
  SELECT location, date AS last_date, lead(date) OVER (PARTITION BY location ORDER BY date) AS next_date FROM sent)
SELECT *, CAST(coalesce(next_date - 1, (SELECT max(date) FROM sent)) - last_date AS INTEGER) AS silent_days
FROM runs WHERE coalesce(next_date - 1, (SELECT max(date) FROM sent)) - last_date > 30
""")
