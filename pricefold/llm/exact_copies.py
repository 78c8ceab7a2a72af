"""Exact copies among documents, found through counting quotient filters.

Each task packs the fingerprints of its texts into filters, one for each range of
fingerprints.  The filters of a range are merged, which shows the fingerprints that
occur more than once.  Only texts with such a fingerprint are then grouped by all
their bytes, so that a chance agreement of fingerprints joins nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefold.llm.quotient_filter import merge, pack, unpack
from pricefold.llm.saved import saved

# Fingerprints that a range holds on average, and that a task packs at a time.
RANGE_PRINTS = 1_000_000
# White space but for single spaces, which stay as they are.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def even_spaces(text: Column) -> Column:
    """The text with one space for each run of ASCII white space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def repeated_prints(prints: DataFrame, n_rows: int) -> DataFrame:
    """Those 64-bit fingerprints (column ``print``) that occur in more than one row."""
    common = max(4, (n_rows // RANGE_PRINTS).bit_length())

    def packed(values: np.ndarray) -> pa.RecordBatch:
        distinct, counts = np.unique(values, return_counts=True)
        tops = (distinct >> np.uint64(64 - common)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, tops[1:] != tops[:-1]))
        ends = np.append(starts[1:], len(tops))
        filters = [pack(distinct[a:b], counts[a:b], common) for a, b in zip(starts, ends)]
        return pa.RecordBatch.from_arrays([pa.array(tops[starts]), pa.array(filters, pa.binary())], ["range", "filter"])

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
                size += batch.num_rows
            if size >= RANGE_PRINTS:
                yield packed(np.concatenate(held))
                held, size = [], 0
        if held:
            yield packed(np.concatenate(held))

    def repeated(filters: pa.Table) -> pa.Table:
        top = filters.column("range")[0].as_py()
        opened = [unpack(f.as_py(), top, common) for f in filters.column("filter")]
        prints, counts = merge(opened)
        return pa.table({"print": prints[counts > 1].view(np.int64)})

    filters = prints.select("print").mapInArrow(fill, "range bigint, filter binary")
    return filters.groupBy("range").applyInArrow(repeated, "print bigint")


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are the same but for the kind and amount of white
    space between words; a null text counts as empty.  Of equal texts the one with
    the smallest id stays; ids that are null come last.  Rows that repeat the id
    that stays count in ``group_size`` and are kept as well, being one document.
    """
    # Digests stand for texts that the grouping below has compared by their bytes.
    whole = docs.select(F.col(doc_id).alias("id"), even_spaces(F.col(text)).alias("whole"))
    digests = saved(whole.select("id", F.xxhash64("whole").alias("print"), F.sha2("whole", 256).alias("digest")), "digests")
    repeated = saved(repeated_prints(digests, digests.count()), "repeated")

    suspects = whole.withColumn("print", F.xxhash64("whole")).join(repeated, "print", "left_semi")
    # Equal texts of a task are combined before the shuffle, however many they are.
    groups = suspects.groupBy("whole").agg(F.min("id").alias("keep_id"), F.count("*").alias("n"))
    groups = groups.select(F.sha2("whole", 256).alias("digest"), "keep_id", "n")
    found = digests.join(groups, "digest", "left")
    keep_id = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(doc_id),
        keep_id.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
