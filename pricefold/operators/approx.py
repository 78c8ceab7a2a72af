"""Approximate aggregates with bounded memory per group.

Quantiles use Spark's mergeable Greenwald-Khanna summary; place counts are
exact by default (cheap here) with a HyperLogLog++ sketch on request.  All
aggregate partially map-side, so a hot commodity never sends all its rows
to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.functions import nan_to_null
from pricefold.operators.cleaning import with_master


def approx_distinct_places(master: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct non-null places per non-null name (0 when none), as a double.

    By default the count is exact, in two aggregations: distinct
    ``(name, location)`` pairs, then pairs per name.  Both combine map-side,
    and the pairs number at most names times places, so this stays cheap
    and always within any error bound.  Given ``rsd``, a HyperLogLog++
    sketch per name is used instead (fixed memory per name, relative error
    about ``rsd``; small counts can collide, so it is meant for very high
    place counts).
    """
    named = master.where(F.col("name").isNotNull())
    if rsd is not None:
        return named.groupBy("name").agg(
            F.approx_count_distinct("location", rsd).cast("double").alias("places")
        )
    pairs = named.select("name", "location").distinct()
    return pairs.groupBy("name").agg(F.count("location").cast("double").alias("places"))


def approx_yearly_price_quantiles(watch_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of the average price per year and name.

    Rank error is at most ``n / accuracy`` per group; null and NaN prices are
    left out, and groups without any value are absent.
    """
    values = watch_rows.where(F.col("date").isNotNull()).select(
        F.year("date").alias("year"), "name", nan_to_null("average").alias("__pf_v")
    ).where(F.col("__pf_v").isNotNull())
    q = F.percentile_approx("__pf_v", [0.1, 0.5, 0.9], accuracy)
    return values.groupBy("year", "name").agg(q.alias("__pf_q")).select(
        "year",
        "name",
        F.col("__pf_q")[0].cast("double").alias("p10"),
        F.col("__pf_q")[1].cast("double").alias("p50"),
        F.col("__pf_q")[2].cast("double").alias("p90"),
    )


# Equivalent SQL (DuckDB dialect) of the default, exact place count.

DISTINCT_PLACES_SQL = with_master("""
SELECT name, CAST(count(DISTINCT location) AS DOUBLE) AS places
FROM master WHERE name IS NOT NULL GROUP BY name
""")
