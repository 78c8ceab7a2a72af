"""Histories, suggestions, forecasts, repairs and comparisons against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from pricefold.operators import outliers, selection
from pricefold.plans import merge

NAN = float("nan")


def quote(label="Okra(Hill)", name="Okra", place="Hill", day=dt.date(2024, 1, 5), unit="Kg", prices=(3.0, 1.0, 2.0)):
    return (label, name, None, None, place, day, unit, *prices)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(a == b[:k] + b[k + 1 :] for k in range(len(b)))


def test_medians_are_exact(spark):
    draw = random.Random(2)
    values = {("a", None): [draw.uniform(1, 9) for _ in range(501)], ("b", 1): [draw.choice([2.5, 3.0, 1e30, 1e-30]) for _ in range(300)], ("c", 2): [7.0]}
    rows = spark.createDataFrame([(*key, v) for key, group in values.items() for v in group], "x string, y int, v float")
    found = {tuple(r.group): (r.median, r.n) for r in outliers.exact_medians(rows.withColumn("group", F.struct("x", "y")), "group", "v").collect()}
    singles = defaultdict(list)
    for row in rows.collect():
        singles[row.x, row.y].append(row.v)
    assert found == {key: (median(group), len(group)) for key, group in singles.items()}


EMPTY = ["partitioned_master_write", "master_merge_upsert", "streaming_master_upsert", "streaming_archive_master", "streaming_prices_by_date",
         "streaming_watchlist_trends", "quote_version_history", "budget_price_list", "price_outliers", "monthly_price_forecast", "search_suggestions",
         "archive_reconciliation", "price_range_violations", "malformed_line_report", "reporting_gaps", "price_co_movement", "jdbc_scan"]
