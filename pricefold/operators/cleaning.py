"""Cleaning: drop unlabelled quotes and keep one deterministic quote per listing.

The master table is the heart of every report.  One row per listing key
``(name_original, date, location)`` survives; among a key's rows the first by
``name, type, color, unit, maximum, minimum, average`` (ascending, nulls last,
NaN above every number, strings by code point) is kept.  Because the kept
row depends only on this order, the result never depends on arrival order,
file layout or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefold.schema import DEDUPE_ORDER, QUOTE_COLUMNS

# The listing key in the order the dedupe window sorts by (same columns).
SORT_FRIENDLY_KEY = ["date", "name_original", "location"]


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Keep exactly the rows that carry a listing label; nothing else is filtered."""
    return df.filter(F.col("name_original").isNotNull())


def dedupe_order() -> list:
    """Sort expressions of the keep-first rule (nulls last; Spark sorts NaN above numbers)."""
    return [F.col(c).asc_nulls_last() for c in DEDUPE_ORDER]


def first_rows(df: DataFrame, key: list[str], spread_by: list[str] | None = None) -> DataFrame:
    """The first row of each key under the keep-first rule, with all columns of ``df``.

    Rows are dealt to tasks by ``spread_by`` (part of the key, or all of it) before
    they are sorted.  Left to itself, Spark sorts them before the shuffle too, and
    holds a whole split of the input for that, which unpacks to gigabytes.  Null key
    parts compare equal, as window partitioning groups nulls.
    """
    rn = "__pf_rn"
    w = Window.partitionBy(*key).orderBy(*dedupe_order())
    dealt = df.repartition(*(spread_by or key))
    return dealt.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def dedupe_quotes(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per listing key, the first under the keep-first rule; ten quote columns.

    The key columns are given to the window date first: the window sorts by
    them in that order, and a date prefix separates rows far better than a
    label prefix (one label can hold a tenth of all quotes).
    """
    return first_rows(df, key or SORT_FRIENDLY_KEY).select(*QUOTE_COLUMNS)


def master_table(raw: DataFrame) -> DataFrame:
    """The cleaned master table: labelled quotes, deduplicated, ten columns in order.

    The label filter runs first so unlabelled rows never reach the shuffle;
    as the label is part of the key this gives the same rows as filtering
    after the dedupe.
    """
    return dedupe_quotes(drop_null_keys(raw)).select(*QUOTE_COLUMNS)


def reduce_to_master(df: DataFrame) -> DataFrame:
    """Apply the master rule to any set of quote rows (raw, a batch, or a union).

    The rule is a minimum per key, so it is associative: reducing a union of
    already reduced sets equals reducing all their rows at once.  Incremental
    and streaming maintenance rely on this.
    """
    return master_table(df.select(*QUOTE_COLUMNS))


# Equivalent SQL (DuckDB dialect, over a ``price_quotes`` view) stating the same
# results independently of this module's Spark plans; tests compare the two.

DEDUPE_QUOTES_SQL = """
SELECT name_original, name, type, color, location, date, unit, maximum, minimum, average
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY name_original, date, location
    ORDER BY name ASC NULLS LAST, type ASC NULLS LAST, color ASC NULLS LAST,
             unit ASC NULLS LAST, maximum ASC NULLS LAST, minimum ASC NULLS LAST,
             average ASC NULLS LAST) AS rn
  FROM price_quotes
) ranked
WHERE rn = 1
"""

MASTER_SQL = f"""
SELECT * FROM ({DEDUPE_QUOTES_SQL}) deduped WHERE name_original IS NOT NULL
"""

DROP_NULL_KEYS_SQL = """
SELECT * FROM price_quotes WHERE name_original IS NOT NULL
"""


def with_master(body: str) -> str:
    """Prefix equivalent SQL with the ``master`` common table expression."""
    return f"WITH master AS ({MASTER_SQL})\n{body}"
