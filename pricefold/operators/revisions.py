"""Differences between two states of the quotes: in their rows and in the dashboard's figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.operators.dashboard import dashboard_tables, monthly_sums
from pricefold.schema import DEDUPE_ORDER, LISTING_KEY, PRICE_COLUMNS
from pricefold.session import materialize


def reconcile(archives: DataFrame, quotes: DataFrame) -> DataFrame:
    """Listing keys that two master tables do not hold alike (``key, status, differing``).

    ``status`` is ``archives_only``, ``quotes_only`` or ``different``; ``differing``
    then names the columns that differ.  Nulls equal nulls and NaN equals NaN.  Both
    tables have one row per key, so one grouping sets them side by side.
    """
    content = F.struct(*DEDUPE_ORDER)
    sides = {"archives": archives, "quotes": quotes}
    tagged = [
        rows.select(*LISTING_KEY, *[F.when(F.lit(name == side), content).alias(name) for name in sides])
        for side, rows in sides.items()
    ]
    pairs = tagged[0].union(tagged[1]).groupBy(*LISTING_KEY).agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in sides]
    )
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"archives.{c}").eqNullSafe(F.col(f"quotes.{c}")), F.lit(c)) for c in DEDUPE_ORDER])
    )
    status = (
        F.when(F.col("quotes").isNull(), "archives_only")
        .when(F.col("archives").isNull(), "quotes_only")
        .when(F.size(differing) > 0, "different")
    )
    return pairs.select(*LISTING_KEY, status.alias("status"), F.when(status == "different", differing).alias("differing")).where(
        F.col("status").isNotNull()
    )


def dashboard_figures(sums: DataFrame, keywords: DataFrame) -> DataFrame:
    """Each value of the trend, volatility and seasonality reports as a row.

    ``report, name, year, month_num, figure, value``, from ``monthly_sums``.
    """
    tables = dashboard_tables(sums, keywords)
    none = F.lit(None).cast("int")
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("figure"), F.col(c).alias("value")) for c in PRICE_COLUMNS]))
    trends = tables["yearly_trends"].select(
        F.lit("yearly_trends").alias("report"), "name", "year", none.alias("month_num"), each.alias("one")
    )
    spreads = tables["price_volatility"].select(F.lit("price_volatility"), "name", none, none, F.lit("spread"), "spread")
    season = tables["monthly_seasonality"].select(
        F.lit("monthly_seasonality"), "name", "year", "month_num", F.lit("average"), "average"
    )
    return trends.select("report", "name", "year", "month_num", "one.*").union(spreads).union(season)


def report_revisions(old_master: DataFrame, new_master: DataFrame, keywords: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Dashboard figures that differ between two master tables.

    ``report, name, year, month_num, figure, old_value, new_value``; a value is null
    where that table gives none.  Each table is read once.
    """
    built = {
        "old_value": dashboard_figures(materialize(monthly_sums(old_master)), keywords),
        "new_value": dashboard_figures(materialize(monthly_sums(new_master)), keywords),
    }
    key = ["report", "name", "year", "month_num", "figure"]
    sides = [figures.select(*key, *[F.when(F.lit(side == own), F.col("value")).alias(side) for side in built]) for own, figures in built.items()]
    pairs = sides[0].union(sides[1]).groupBy(*key).agg(*[F.first(side, ignorenulls=True).alias(side) for side in built])
    old, new = F.col("old_value"), F.col("new_value")
    alike = old.eqNullSafe(new) | F.coalesce(F.abs(old - new) <= tolerance * F.greatest(F.abs(old), F.abs(new)), F.lit(False))
    return pairs.where(~alike)
