"""Deal documents into shards of nearly equal size, copies of a text together.

Texts are ordered by a hash, and all texts of one hash prefix form an atomic
group.  The shards are runs of neighbouring groups; the smallest capacity at
which a greedy pass over the group sizes needs no more than the given number of
shards is found by binary search, and the runs are cut there.  A group above the
capacity is a shard of its own, so that one large group leaves the others even.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash prefixes, and so the most group sizes that reach the driver.
GROUPS = 65_536
# Parts of a shard that are numbered on their own.
PARTS = 1_024


def greedy_cuts(sizes: list[int], capacity: int) -> list[int]:
    """Places before which a new shard starts if only a single group may exceed the capacity."""
    cuts, filled = [], 0
    for place, size in enumerate(sizes):
        if filled and filled + size > capacity:
            cuts.append(place)
            filled = 0
        filled += size
    return cuts


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Cuts of the ordered sizes into runs whose largest sum is as small as can be.

    So is the largest sum of several groups.  Cuts that are left then halve the
    largest runs, so that no shard stays empty while another has several groups.
    """
    low, high = 1, max(1, sum(sizes))
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    cuts = greedy_cuts(sizes, low)
    while len(cuts) < shards - 1:
        bounds = [0, *cuts, len(sizes)]
        size, start, end = max((sum(sizes[a:b]) if b - a > 1 else 0, a, b) for a, b in zip(bounds, bounds[1:]))
        if not size:
            break
        cuts = sorted([*cuts, *(start + cut for cut in minimax_cuts(sizes[start:end], 2))])
    return cuts


def shard(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.
    Rows of equal texts share a shard, whatever their number.  ``slot`` numbers
    the rows of a shard from 0 without gaps.  With fewer groups than shards, the
    last shards stay empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("id"),
        (F.octet_length(whole) + F.lit(1)).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(whole), F.lit(GROUPS)).cast("int").alias("group"),
    ).checkpoint()
    sums = rows.groupBy("group").agg(F.sum("size").alias("size")).orderBy("group").collect()
    cuts = [sums[k]["group"] for k in minimax_cuts([row["size"] for row in sums], shards)]

    own = F.lit(0)
    for cut in cuts:
        own = own + (F.col("group") >= cut).cast("int")
    part = F.pmod(F.xxhash64("id", "text_crc32"), F.lit(PARTS)).cast("int")
    placed = rows.select("id", "size", "text_crc32", own.alias("shard"), part.alias("part"))
    counted = {(r["shard"], r["part"]): r["count"] for r in placed.groupBy("shard", "part").count().collect()}
    firsts = [
        (number, part, first)
        for number in range(shards)
        for part, first in enumerate(accumulate((counted.get((number, k), 0) for k in range(PARTS - 1)), initial=0))
    ]
    offsets = docs.sparkSession.createDataFrame(firsts, "shard int, part int, first bigint")
    order = Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size")
    numbered = placed.withColumn("number", F.row_number().over(order) - 1).join(F.broadcast(offsets), ["shard", "part"])
    return numbered.select(
        F.col("id").alias(doc_id), "size", "text_crc32", "shard", (F.col("first") + F.col("number")).alias("slot")
    )
