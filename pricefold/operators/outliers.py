"""Quotes far from the usual price of their listing, and exact medians of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefold.operators.cleaning import with_master
from pricefold.operators.series import is_price

# Steps by which a doubling of the price is divided when values are first counted.
STEPS_PER_DOUBLING = 256


def exact_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``group, median, n`` of a column of 32-bit floats above zero, exact for groups of any size.

    Values are counted, and the counts added up in steps of about a quarter of a
    percent, to find the steps that hold the middle of a group; only the values there
    are put in order.  There are at most about 71,000 steps, and about 48,000 floats in
    one, so no task has to hold a large group.
    """
    step = F.floor(F.log2(value) * STEPS_PER_DOUBLING)
    counts = rows.groupBy(group, F.col(value).alias("value")).agg(F.count("*").alias("n"), F.first(step).alias("step"))
    in_group = Window.partitionBy(group)
    steps = counts.groupBy(group, "step").agg(F.sum("n").alias("n")).select(
        group, "step", "n",
        (F.sum("n").over(in_group.orderBy("step")) - F.col("n")).alias("before"),
        F.sum("n").over(in_group).alias("total"),
    )
    # Places of the two middle values, the same one for an odd number.
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = steps.where((F.col("before") < high) & (F.col("before") + F.col("n") >= low)).drop("n")
    reached = F.col("before") + F.sum("n").over(Window.partitionBy(group, "step").orderBy("value"))
    values = counts.join(middle, [group, "step"]).withColumn("reached", reached)
    lower = F.min(F.when(F.col("reached") >= low, F.col("value").cast("double")))
    upper = F.min(F.when(F.col("reached") >= high, F.col("value").cast("double")))
    return values.groupBy(group).agg(((lower + upper) / 2).alias("median"), F.max("total").alias("n"))


def price_outliers(master: DataFrame, factor: float = 1.5) -> DataFrame:
    """Quotes dearer than ``factor`` times the median of their peers, or cheaper by as much.

    Peers are quotes of the same label in the same unit and calendar month, the quote
    itself included.  ``name_original, date, location, average, median, n_peers``.
    """
    # A struct compares null units as equal.
    peers = F.struct("name_original", "unit", F.trunc("date", "month").alias("month"))
    quoted = master.where(F.col("date").isNotNull() & is_price("average")).withColumn("peers", peers)
    average, median = F.col("average").cast("double"), F.col("median")
    far = (average > factor * median) | (average * factor < median)
    return quoted.join(exact_medians(quoted, "peers", "average"), "peers").where(far).select(
        "name_original", "date", "location", "average", "median", F.col("n").alias("n_peers")
    )


# Equivalent SQL (DuckDB dialect, over a ``price_quotes`` view).

PRICE_OUTLIERS_SQL = with_master("""
, peers AS (
  SELECT name_original, date, location, average,
         median(CAST(average AS DOUBLE)) OVER w AS median, count(*) OVER w AS n_peers
  FROM master WHERE date IS NOT NULL AND average > 0 AND isfinite(average)
  WINDOW w AS (PARTITION BY name_original, unit, date_trunc('month', date)))
SELECT * FROM peers
WHERE CAST(average AS DOUBLE) > 1.5 * median OR CAST(average AS DOUBLE) * 1.5 < median
""")
