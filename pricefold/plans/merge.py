"""Keyed merges into a stored master table laid out by quote month.

The stored master is partitioned by ``quote_month`` (``yyyymm`` of ``date``;
null dates form their own partition).  A merge touches only the months present
in the incoming batch: those partitions are read, combined with the batch, and
written beside the old ones, which count until the new ones are complete.  So
the cost follows the batch, not the whole table, and a merge that is stopped
at any point loses nothing.  Most quotes arrive the day after their date, so a
batch mostly rewrites the current month.

Two merge rules exist:

* ``replace``: a key present in the batch takes the batch's row;
* ``keep_first``: the master rule over old and new rows together, which is
  order independent and therefore safe for streams and replays.

Both are idempotent: applying the same batch again changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefold.operators.cleaning import (
    SORT_FRIENDLY_KEY,
    drop_null_keys,
    first_rows,
    reduce_to_master,
    with_master,
)
from pricefold.schema import LISTING_KEY, QUOTE_COLUMNS, QUOTE_FIELDS
from pricefold.sources.files import cluster_by_partition, write_dataset
from pricefold.sources.snapshots import read_snapshot, write_snapshot

MONTH = "quote_month"
YEAR = "year"
# Rows of one month that a task sorts and writes together.
ROWS_PER_PIECE = 2_000_000
BY_YEAR_SCHEMA = T.StructType([*QUOTE_FIELDS, T.StructField(YEAR, T.IntegerType(), True)])
STORED_SCHEMA = T.StructType([*QUOTE_FIELDS, T.StructField(MONTH, T.IntegerType(), True)])


def quote_month(date_col: str = "date"):
    """``yyyymm`` of a date as an integer (null for null dates)."""
    return F.year(date_col) * 100 + F.month(date_col)


def with_month(df: DataFrame) -> DataFrame:
    return df.select(*QUOTE_COLUMNS).withColumn(MONTH, quote_month())


def stored_master(spark: SparkSession, location: str) -> DataFrame:
    """The stored master with its ``quote_month`` column; no rows when nothing is stored yet."""
    return read_snapshot(spark, location, STORED_SCHEMA, MONTH)


def read_master(spark: SparkSession, location: str) -> DataFrame:
    """The stored master's ten quote columns."""
    return stored_master(spark, location).select(*QUOTE_COLUMNS)


def write_master(df: DataFrame, location: str) -> None:
    """Replace the whole stored master (all month partitions)."""
    write_snapshot(cluster_by_partition(with_month(df), MONTH), location, MONTH)


def write_master_by_year(df: DataFrame, location: str) -> None:
    """Write master partitioned by calendar year of ``date`` (null dates on their own)."""
    by_year = df.select(*QUOTE_COLUMNS).withColumn(YEAR, F.year("date"))
    write_dataset(cluster_by_partition(by_year, YEAR), location, partition_by=[YEAR])


def rows_by_month(df: DataFrame) -> dict:
    """Labelled rows of each quote month (null for undated rows)."""
    # One value per calendar month in the batch: bounded by the calendar.
    months = drop_null_keys(df).select(quote_month().alias(MONTH))
    return {r[0]: r[1] for r in months.groupBy(MONTH).count().collect()}


def reduce_by_month(rows: DataFrame, most: int) -> DataFrame:
    """The master rule over quote rows, with ``quote_month`` and ready to be written by it.

    One shuffle serves both: tasks take whole months, or pieces of them where a month
    has many rows (``most`` at the largest).
    """
    piece = F.pmod(F.xxhash64(*LISTING_KEY), F.lit(-(-most // ROWS_PER_PIECE) or 1))
    labelled = drop_null_keys(with_month(rows)).withColumn("__pf_piece", piece)
    spread_by = [MONTH, "__pf_piece"]
    return first_rows(labelled, [*spread_by, *SORT_FRIENDLY_KEY], spread_by).drop("__pf_piece")


def _key_match(left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in LISTING_KEY])


def merge_into_master(spark: SparkSession, batch: DataFrame, location: str,
                      rule: str = "replace") -> list:
    """Merge quote rows into the stored master at ``location`` by listing key.

    ``batch`` is reduced by the master rule (labelled rows only, one
    row per key).  Only the month partitions the batch's rows fall in are
    rewritten; returns those months (``yyyymm``, null standing for undated
    rows).  The months come from a label-and-date scan of the batch: the
    key holds the date, so labelled rows give exactly the months of the
    reduced batch, and the batch's dedupe runs once, inside the write.
    """
    received = rows_by_month(batch)
    months = list(received)
    if not months:
        return []
    stored = stored_master(spark, location)
    existing = stored.where(partition_filter(MONTH, months)).select(*QUOTE_COLUMNS, MONTH)
    if rule == "replace":
        incoming = with_month(reduce_to_master(batch))
        keys = incoming.select(*LISTING_KEY)
        kept = existing.join(keys, _key_match(existing, keys), "left_anti")
        merged = cluster_by_partition(kept.unionByName(incoming), MONTH)
    elif rule == "keep_first":
        stored_rows = dict(existing.groupBy(MONTH).count().collect())
        most = max(n + stored_rows.get(month, 0) for month, n in received.items())
        merged = reduce_by_month(existing.select(*QUOTE_COLUMNS).unionByName(batch.select(*QUOTE_COLUMNS)), most)
    else:
        raise ValueError(f"unknown merge rule {rule!r}")
    write_snapshot(merged, location, MONTH, whole=False)
    return months


def partition_filter(column: str, values: list):
    """Predicate on a partition column selecting ``values`` (None selects null)."""
    cond = F.col(column).isin([v for v in values if v is not None])
    if None in values:
        cond = cond | F.col(column).isNull()
    return cond


# Equivalent SQL (DuckDB dialect, over a ``price_quotes`` view).

MASTER_BY_YEAR_COUNTS_SQL = with_master("""
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS n_rows FROM master GROUP BY 1
""")

# Master of rows received before 2025-07-01 UTC, merged with the master of the
# rows received since, the newer row replacing the older one per key.
MERGE_UPSERT_SQL = """
WITH ranked AS (
  SELECT *, received_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AS newer,
    row_number() OVER (
      PARTITION BY received_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00',
                   name_original, date, location
      ORDER BY name ASC NULLS LAST, type ASC NULLS LAST, color ASC NULLS LAST,
               unit ASC NULLS LAST, maximum ASC NULLS LAST, minimum ASC NULLS LAST,
               average ASC NULLS LAST) AS rn
  FROM price_quotes WHERE name_original IS NOT NULL),
old AS (SELECT * FROM ranked WHERE rn = 1 AND NOT newer),
new AS (SELECT * FROM ranked WHERE rn = 1 AND newer)
SELECT name_original, name, type, color, location, date, unit, maximum, minimum, average FROM new
UNION ALL
SELECT name_original, name, type, color, location, date, unit, maximum, minimum, average FROM old o
WHERE NOT EXISTS (
  SELECT 1 FROM new n
  WHERE n.name_original IS NOT DISTINCT FROM o.name_original
    AND n.date IS NOT DISTINCT FROM o.date AND n.location IS NOT DISTINCT FROM o.location)
"""
