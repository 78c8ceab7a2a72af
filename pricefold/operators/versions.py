"""History of restated quotes: every version of a listing's quote with its time on record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefold.operators.cleaning import SORT_FRIENDLY_KEY, dedupe_order, drop_null_keys
from pricefold.schema import DEDUPE_ORDER, QUOTE_COLUMNS, RAW_QUOTE_COLUMNS


def quote_versions(raw: DataFrame) -> DataFrame:
    """One row per version of each labelled quote: ten quote columns, ``version, valid_from, valid_to``.

    The first row received for a listing key starts version 1, and each later row
    that says something else than the one before starts the next.  A version is
    valid from its arrival until the next one's; the last has no end.  Of rows that
    arrive together the master's order picks one, so neither the order nor the
    repetition of rows matters.

    All rows of a key are dealt to one task, which sorts them once for both steps.
    """
    content = F.struct(*DEDUPE_ORDER)
    together = Window.partitionBy(*SORT_FRIENDLY_KEY, "received_at").orderBy(*dedupe_order())
    in_time = Window.partitionBy(*SORT_FRIENDLY_KEY).orderBy("received_at")
    received = (
        drop_null_keys(raw.select(*RAW_QUOTE_COLUMNS))
        .repartition(*SORT_FRIENDLY_KEY)
        .withColumn("__pf_rn", F.row_number().over(together))
        .where("__pf_rn = 1")
    )
    changed = received.withColumn("__pf_before", F.lag(content).over(in_time)).where(
        F.col("__pf_before").isNull() | ~content.eqNullSafe(F.col("__pf_before"))
    )
    return changed.select(
        *QUOTE_COLUMNS,
        F.row_number().over(in_time).alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_time).alias("valid_to"),
    )


def on_record(versions: DataFrame, instant) -> DataFrame:
    """The quotes as they were on record at one instant, in the ten quote columns."""
    at = F.lit(instant)
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(valid).select(*QUOTE_COLUMNS)


# Equivalent SQL (DuckDB dialect, over a ``price_quotes`` view).

QUOTE_VERSIONS_SQL = """
WITH received AS (
  SELECT * EXCLUDE rn, {'a': name, 'b': type, 'c': color, 'd': unit, 'e': maximum, 'f': minimum, 'g': average} AS content
  FROM (SELECT *, row_number() OVER (
          PARTITION BY name_original, date, location, received_at
          ORDER BY name ASC NULLS LAST, type ASC NULLS LAST, color ASC NULLS LAST,
                   unit ASC NULLS LAST, maximum ASC NULLS LAST, minimum ASC NULLS LAST,
                   average ASC NULLS LAST) AS rn
        FROM price_quotes WHERE name_original IS NOT NULL)
  WHERE rn = 1),
changed AS (
  SELECT * FROM (
    SELECT *, lag(content) OVER (PARTITION BY name_original, date, location ORDER BY received_at) AS before
    FROM received)
  WHERE before IS NULL OR before IS DISTINCT FROM content)
SELECT name_original, name, type, color, location, date, unit, maximum, minimum, average,
       CAST(row_number() OVER w AS INTEGER) AS version,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY name_original, date, location ORDER BY received_at)
"""
