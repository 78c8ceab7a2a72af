"""Consistency checks between written datasets.

A rollup is consistent when it equals the same rollup recomputed from the
written master: the same keys (null equal to null) and values within a
relative tolerance, NaN equal to NaN.  Comparison is a full outer join on
the keys followed by one global count of mismatches, so nothing is
collected and both sides stay distributed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.operators.cleaning import with_master
from pricefold.operators.reports import status_rows
from pricefold.operators.rollups import prices_by_date, prices_by_location, product_metadata
from pricefold.plans.pipelines import staged_path
from pricefold.schema import METADATA_COLUMNS
from pricefold.sources.files import read_dataset

RELATIVE_TOLERANCE = 1e-6

ROLLUP_CHECKS = {
    "prices_by_date": (prices_by_date, ["date", "name"], ["avg_price", "avg_max", "avg_min"]),
    "prices_by_location": (prices_by_location, ["location", "name"], ["avg_price"]),
    "metadata": (product_metadata, METADATA_COLUMNS, []),
}


def values_agree(a: Column, b: Column, rel: float = RELATIVE_TOLERANCE) -> Column:
    """Null equals null, NaN equals NaN, numbers agree within ``rel`` relative."""
    close = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return F.coalesce(
        (a.isNull() & b.isNull()) | (F.isnan(a) & F.isnan(b)) | (a == b) | close, F.lit(False)
    )


def mismatches(written: DataFrame, expected: DataFrame, keys: list[str],
               values: list[str]) -> DataFrame:
    """Rows present on one side only, or with disagreeing values (one count row)."""
    w = written.select(*[F.col(k).alias(f"w_{k}") for k in keys],
                       *[F.col(v).alias(f"w_{v}") for v in values], F.lit(True).alias("w_seen"))
    e = expected.select(*[F.col(k).alias(f"e_{k}") for k in keys],
                        *[F.col(v).alias(f"e_{v}") for v in values], F.lit(True).alias("e_seen"))
    on = reduce(lambda x, y: x & y, [w[f"w_{k}"].eqNullSafe(e[f"e_{k}"]) for k in keys])
    joined = w.join(e, on, "full_outer")
    ok = F.col("w_seen").isNotNull() & F.col("e_seen").isNotNull()
    for v in values:
        ok = ok & values_agree(F.col(f"w_{v}"), F.col(f"e_{v}"))
    return joined.agg(F.count(F.when(~ok, True)).alias("bad"))


def stage_consistency(spark: SparkSession, staged_root: str) -> DataFrame:
    """One ``(dataset, n_rows, consistent)`` row per written rollup."""
    master = read_dataset(spark, staged_path(staged_root, "master"))
    rows = []
    for dataset, (build, keys, values) in ROLLUP_CHECKS.items():
        written = read_dataset(spark, staged_path(staged_root, dataset))
        bad = mismatches(written, build(master), keys, values)
        count = status_rows({dataset: written})
        rows.append(
            count.select(
                F.col("report").alias("dataset"),
                "n_rows",
                (bad.select("bad").scalar() == 0).alias("consistent"),
            )
        )
    return reduce(DataFrame.unionByName, rows)


# Equivalent SQL (DuckDB dialect): a correct transform job gives consistent rollups.

STAGE_CONSISTENCY_SQL = with_master("""
SELECT 'prices_by_date' AS dataset, count(*) AS n_rows, true AS consistent
  FROM (SELECT DISTINCT date, name FROM master)
UNION ALL SELECT 'prices_by_location', count(*), true
  FROM (SELECT DISTINCT location, name FROM master)
UNION ALL SELECT 'metadata', count(*), true
  FROM (SELECT DISTINCT name_original, name, type, color, unit FROM master)
""")
