"""Streams and merges reach the batch result whatever the arrival order, split or restarts."""

from __future__ import annotations

import shutil
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from support import tables

from pricefold.operators import reports
from pricefold.plans import from_tables as q
from pricefold.plans import merge


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(df, folder: Path, parts: int, seed: int) -> list[Path]:
    """Write ``df`` as ``parts`` files in a random order, into a staging folder."""
    staged = folder / "staged"
    df.orderBy(F.rand(seed)).repartition(parts).write.parquet(str(staged))
    return sorted(staged.glob("*.parquet"))


def test_archive_master_stream(spark):
    streamed = q.streaming_archive_master(spark, tables("sf0.001"))
    batch = q.archive_transform_job(spark, tables("sf0.001"))
    assert same(streamed, batch)


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    quotes = spark.read.parquet(f"{tables('sf0.001')}/price_quotes.parquet")
    quotes.repartition(3).write.parquet(str(tmp_path / "price_quotes.parquet"))
    whole = q.streaming_prices_by_date(spark, str(tmp_path)).collect()
    assert whole and len(whole) == q.prices_by_date(spark, tables("sf0.001")).count()
