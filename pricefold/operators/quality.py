"""Data-quality side tables: what the dedupe discards and what looks wrong.

Each check is an aggregation or a filter; none removes rows from master.
Raw rows that are grouped by nearly all their columns hardly get fewer by it, so
they are dealt to tasks by their listing first and grouped there, not in whole
splits of the input as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.functions import delay_days
from pricefold.operators.cleaning import with_master
from pricefold.schema import DEDUPE_ORDER, LISTING_KEY, RAW_QUOTE_COLUMNS


def conflicting_quote_keys(raw: DataFrame) -> DataFrame:
    """Listing keys whose rows carry two or more different variants.

    A variant is a row's (name, type, color, unit, maximum, minimum,
    average).  Grouping compares null with null and NaN with NaN as equal.
    """
    labelled = raw.where(F.col("name_original").isNotNull()).repartition(*LISTING_KEY)
    variants = labelled.groupBy(*LISTING_KEY, *DEDUPE_ORDER).agg(
        F.count(F.lit(1)).alias("__pf_n")
    )
    return (
        variants.groupBy(*LISTING_KEY)
        .agg(F.sum("__pf_n").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
        .where(F.col("n_variants") >= 2)
    )


def repeated_deliveries(raw: DataFrame) -> DataFrame:
    """Groups of identical raw rows (all eleven columns) with more than one copy."""
    return (
        raw.repartition(*LISTING_KEY, "received_at")
        .groupBy(*RAW_QUOTE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def price_range_violations(master: DataFrame) -> DataFrame:
    """Master rows with a missing, NaN or inconsistent price, with one flag per rule."""
    mx, mn, av = F.col("maximum"), F.col("minimum"), F.col("average")

    def number(c):
        return c.isNotNull() & ~F.isnan(c)

    flags = master.select(
        *LISTING_KEY,
        (mx.isNull() | mn.isNull() | av.isNull()).alias("missing_price"),
        F.coalesce(F.isnan(mx) | F.isnan(mn) | F.isnan(av), F.lit(False)).alias("nan_price"),
        (number(mn) & number(mx) & (mn > mx)).alias("min_above_max"),
        (number(av) & number(mn) & number(mx) & ((av < mn) | (av > mx))).alias("average_outside"),
    )
    return flags.where(
        F.col("missing_price") | F.col("nan_price") | F.col("min_above_max") | F.col("average_outside")
    )


def multi_unit_labels(master: DataFrame) -> DataFrame:
    """Labels quoted in two or more distinct units, with the sorted unit list."""
    pairs = (
        master.select("name_original", "unit")
        .where(F.col("name_original").isNotNull() & F.col("unit").isNotNull())
        .distinct()
    )
    return (
        pairs.groupBy("name_original")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_units"),
            F.array_sort(F.collect_list("unit")).alias("units"),
        )
        .where(F.col("n_units") >= 2)
    )


def name_key(c) -> F.Column:
    """Lower case with spaces and tabs removed at both ends."""
    return F.regexp_replace(F.lower(c), r"^[ \t]+|[ \t]+$", "")


def name_case_variants(master: DataFrame) -> DataFrame:
    """Normalized names shared by two or more stored names, with their row count."""
    per_name = (
        master.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("__pf_n"))
    )
    return (
        per_name.groupBy(name_key(F.col("name")).alias("name_key"))
        .agg(
            F.array_sort(F.collect_list("name")).alias("variants"),
            F.sum("__pf_n").alias("n_rows"),
        )
        .where(F.size("variants") >= 2)
    )


def late_quote_report(raw: DataFrame, days: int = 7) -> DataFrame:
    """Per name (null is a group), rows, rows later than ``days`` and the largest delay."""
    delayed = raw.where(F.col("date").isNotNull()).select(
        "name", delay_days("date", "received_at").alias("__pf_delay")
    )
    return delayed.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("__pf_delay") > days, True)).alias("n_late"),
        F.max("__pf_delay").alias("max_delay_days"),
    )


# Equivalent SQL (DuckDB dialect, over a ``price_quotes`` view).

LATE_QUOTE_REPORT_SQL = """
SELECT name, count(*) AS n_rows, count(*) FILTER (WHERE delay > 7) AS n_late,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (
  SELECT name, floor((epoch_us(received_at) - epoch_us(CAST(date AS TIMESTAMP)))
                     / 86400000000.0) AS delay
  FROM price_quotes WHERE date IS NOT NULL)
GROUP BY name
"""

REPEATED_DELIVERIES_SQL = """
SELECT name_original, name, type, color, location, date, unit, maximum, minimum, average,
       received_at, count(*) AS copies
FROM price_quotes
GROUP BY name_original, name, type, color, location, date, unit, maximum, minimum, average,
         received_at
HAVING count(*) > 1
"""

CONFLICTING_QUOTE_KEYS_SQL = """
SELECT name_original, date, location, sum(n) AS n_rows, count(*) AS n_variants
FROM (
  SELECT name_original, date, location, name, type, color, unit, maximum, minimum, average,
         count(*) AS n
  FROM price_quotes WHERE name_original IS NOT NULL
  GROUP BY ALL)
GROUP BY name_original, date, location
HAVING count(*) >= 2
"""

PRICE_RANGE_VIOLATIONS_SQL = with_master("""
SELECT * FROM (
  SELECT name_original, date, location,
    maximum IS NULL OR minimum IS NULL OR average IS NULL AS missing_price,
    coalesce(isnan(maximum) OR isnan(minimum) OR isnan(average), false) AS nan_price,
    coalesce(NOT isnan(minimum) AND NOT isnan(maximum) AND minimum > maximum, false)
      AS min_above_max,
    coalesce(NOT isnan(average) AND NOT isnan(minimum) AND NOT isnan(maximum)
             AND (average < minimum OR average > maximum), false) AS average_outside
  FROM master)
WHERE missing_price OR nan_price OR min_above_max OR average_outside
""")

MULTI_UNIT_LABELS_SQL = with_master("""
SELECT name_original, CAST(count(*) AS INTEGER) AS n_units, list_sort(list(unit)) AS units
FROM (SELECT DISTINCT name_original, unit FROM master
      WHERE name_original IS NOT NULL AND unit IS NOT NULL)
GROUP BY name_original
HAVING count(*) >= 2
""")

NAME_CASE_VARIANTS_SQL = with_master("""
SELECT regexp_replace(lower(name), '^[ \\t]+|[ \\t]+$', '', 'g') AS name_key,
       list_sort(list(name)) AS variants, sum(n) AS n_rows
FROM (SELECT name, count(*) AS n FROM master WHERE name IS NOT NULL GROUP BY name)
GROUP BY 1
HAVING count(*) >= 2
""")
