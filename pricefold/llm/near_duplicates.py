"""Near-duplicate documents by MinHash, with every link confirmed on whole texts.

Documents with equal shingle sets are one class from the start, so large groups
of copies cost one row.  Classes that agree in a band of universal hash minima
share a bucket.  A bucket is never expanded into all its pairs: each pass
compares its members with one leader, links are joined into connected
components, and only buckets that still hold several components are looked at
again.  Members of those are compared by how they differ from the leader: texts
that are too far from it can only be linked with texts that share enough of their
differences, so no link is lost and no bucket needs all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pricefold.llm.components import connected_components, save_links
from pricefold.llm.shingles import WordHashes, shingles, universal_hashes

# Two sets of similarity 0.8 share no band with a probability of 3 in a million.
BANDS, ROWS = 24, 4
# Signatures further below the threshold than five standard deviations rule a pair out.
MARGIN = 0.2
# Leaders per bucket in each pass.
PASSES = (1, 2)
# About so many texts are compared with one copy of their leader's text.
FOLLOWERS = 256
# So many of the most frequent edits of a group are put last in the order of its edits.
USUAL_EDITS = 256
EDITS = pa.struct([("leader_size", pa.int64()), ("size", pa.int64()), ("edits", pa.list_(pa.int64()))])


def shingle_set(words: WordHashes, text: bytes | None, width: int) -> np.ndarray:
    """Distinct shingles; a text of fewer words counts as one shingle as a whole."""
    hashes = words.of((text or b"").lower())
    return np.unique(shingles(hashes, min(width, len(hashes)) or 1))


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One hash for each band of a row of minima."""
    bands = minima.astype(np.uint64).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in bands.T:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def signer(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text: size and key of its shingle set, a key for each band of its minima, and the last byte of each minimum.

    One byte tells two minima apart but for one case in 256, so signatures compared
    by them never look less alike than they are.
    """
    factors, offsets = universal_hashes(BANDS * ROWS)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            sizes, keys, bands, signatures = [], [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                found = shingle_set(words, text, width)
                sizes.append(len(found))
                if not len(found):
                    keys.append(None)
                    bands.append(None)
                    signatures.append(None)
                    continue
                keys.append(int(np.bitwise_xor.reduce(found * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(1)))
                short = (found >> np.uint64(32)).astype(np.uint32)
                least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
                for start in range(0, len(short), 2048):
                    hashed = factors * short[start : start + 2048] + offsets
                    np.minimum(least, hashed.min(axis=1), out=least)
                bands.append(band_keys(least))
                signatures.append(least.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(signatures, pa.binary()),
                ],
                ["id", "n_shingles", "set_key", "bands", "signature"],
            )

    return sign


def linker(width: int, percent: int) -> Callable[[pa.Array, pa.Array, pa.Array, pa.Array], pa.Array]:
    """Compare pairs of texts: first their signatures, then their whole shingle sets."""
    enough = (percent / 100 - MARGIN) * BANDS * ROWS

    def linked(left: pa.Array, right: pa.Array, signature: pa.Array, other: pa.Array) -> pa.Array:
        words, result = WordHashes(), []
        one, two = (
            np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for x in (signature, other)
        )
        near = (one == two).sum(axis=1) >= enough
        texts = zip(near, left.cast(pa.binary()), right.cast(pa.binary()))
        for close, a, b in texts:
            if not close:
                result.append(False)
                continue
            a, b = shingle_set(words, a.as_py(), width), shingle_set(words, b.as_py(), width)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            result.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pa.array(result, pa.bool_())

    return linked


def edits_of(width: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """The shingles that only one of two texts has, the leader's or the member's, in a fixed order."""

    def edits(leaders: pa.Array, members: pa.Array) -> pa.Array:
        words, rows = WordHashes(), []
        for leader, member in zip(leaders.cast(pa.binary()), members.cast(pa.binary())):
            a, b = shingle_set(words, leader.as_py(), width), shingle_set(words, member.as_py(), width)
            changed = np.setxor1d(a, b, assume_unique=True)
            rows.append({"leader_size": len(a), "size": len(b), "edits": changed.view(np.int64)})
        return pa.array(rows, EDITS)

    return edits


def shared_buckets(classes: DataFrame) -> DataFrame:
    """``bucket, id, crowd``: members of buckets that hold two classes or more.

    ``crowd`` counts a member's neighbours over all its buckets: the text that a
    group of edited copies came from has the most.
    """
    placed = classes.select("id", F.explode("bands").alias("bucket"))
    filled = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = save_links(placed.join(filled, "bucket"))
    crowds = members.groupBy("id").agg(F.sum("n").alias("crowd"))
    return save_links(members.select("bucket", "id").join(crowds, "id"))


def led(placed: DataFrame, leaders: int, least_members: int) -> DataFrame:
    """``id, component, leader``: members of buckets that hold several components, with each leader.

    The first leader is the most crowded member of the bucket, more are drawn by a hash.
    """
    orders = [F.struct("crowd", "id"), *[F.xxhash64("id", F.lit(k)) for k in range(1, leaders)]]
    chosen = (
        placed.groupBy("bucket")
        .agg(
            F.array_distinct(F.array(*[F.max_by(F.struct("id", "component", "crowd"), order) for order in orders])).alias("chosen"),
            F.min("component").alias("least"),
            F.max("component").alias("most"),
            F.count("*").alias("n"),
        )
        .where("least <> most")
        .where(F.col("n") >= least_members)
    )
    return placed.join(chosen.select("bucket", F.explode("chosen").alias("leader")), "bucket").drop("bucket", "crowd")


def pairs_of(first: str, second: str) -> list[Column]:
    return [F.least(first, second).alias("a"), F.greatest(first, second).alias("b")]


def led_by_heads(placed: DataFrame) -> DataFrame:
    """``a, b, crowd, component, head_component``: as ``led``, with the most crowded text of the leader's component as ``a``.

    So the buckets of a large group share one leader.
    """
    heads = placed.groupBy(F.col("component").alias("head_component")).agg(
        F.max_by("id", F.struct("crowd", "id")).alias("a"), F.max("crowd").alias("crowd")
    )
    followers = led(placed, 1, 3).select(F.col("id").alias("b"), "component", F.col("leader.component").alias("head_component"))
    return followers.distinct().join(heads, "head_component").where("a <> b")


def with_texts(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """``pairs`` of a leader ``a`` and a text ``b`` with both texts.

    ``crowd`` tells how many texts follow the leader, at most; the text of a
    leader of many is copied, so that they are dealt to many tasks.
    """
    copies = F.floor(F.col("crowd") / (BANDS * FOLLOWERS)) + 1
    pairs = pairs.withColumn("copy", F.pmod(F.xxhash64("b"), copies)).drop("crowd")
    leaders = pairs.select("a", "copy").distinct().join(left, "a")
    return pairs.join(leaders, ["a", "copy"]).join(right, "b").drop("copy")


def rarest_first(edited: DataFrame) -> DataFrame:
    """``edited`` with the edits that many texts of the group share last, the most frequent one at the end."""
    counts = edited.select("a", F.explode("edits").alias("edit")).groupBy("a", "edit").agg(F.count("*").alias("n"))
    places = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("n"), "edit"))
    usual = counts.where("n > 1").withColumn("place", places).where(F.col("place") <= USUAL_EDITS)
    usual = usual.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("n", "edit"))).getField("edit").alias("usual"))
    known = F.coalesce("usual", F.array().cast("array<bigint>"))
    ordered = F.concat(F.array_except("edits", known), F.array_intersect(known, "edits"))
    return edited.join(usual, "a", "left").withColumn("edits", ordered).drop("usual")


def links_by_edits(edited: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links between different components, by what texts differ in from a leader L of both.

    Texts x and y have |L| - missing(x) - missing(y) + shared shingles in common,
    where ``missing`` counts what a text lacks of L and ``shared`` the edits that
    both have.  So a link needs a number of shared edits that follows from the
    sizes.  It is positive if x or y is far from L, that is, not linked with it;
    texts near L are linked through L.  With ``shared`` at least s, the first
    shared edit stands before the last s - 1 edits of both texts, so only the edits
    before those are looked up: the rare ones, as the frequent ones stand last.
    """
    whole = 100 + percent
    n_edits = F.size("edits")
    texts = edited.withColumn("missing", (F.col("leader_size") - F.col("size") + n_edits) / 2)
    texts = texts.withColumn("missing", F.col("missing").cast("bigint"))
    # Shared edits that a link needs, times ``whole``: ``excess`` of one text plus ``weight`` of the other.
    weight = percent * (n_edits - F.col("missing")) + 100 * F.col("missing")
    texts = texts.withColumn("weight", weight).withColumn("excess", weight - (100 - percent) * F.col("leader_size"))
    texts = texts.withColumn("far", F.col("excess") > 0)
    near_leader = texts.where("NOT far AND component <> head_component").select("a", "b")
    group = F.when(F.col("far"), F.col("component")).otherwise(F.col("head_component"))
    texts = rarest_first(texts.withColumn("component", group).drop("head_component", "size", "leader_size", "missing"))
    texts = texts.checkpoint()

    # Any text shares more than its weight with a far one, and a far one at least a hundredth of its excess.
    by_excess, by_weight = F.ceil(F.col("excess") / 100), F.floor(F.col("weight") / whole) + 1
    least = F.when(F.col("far"), F.greatest(by_excess, by_weight)).otherwise(by_weight)

    def listed(rows: DataFrame, least: Column, names: list[str]) -> DataFrame:
        first = F.slice("edits", 1, F.greatest(n_edits - least + 1, F.lit(0)).cast("int"))
        rows = rows.select("a", "b", "component", "excess", "weight", n_edits.alias("n"), F.posexplode(first))
        return rows.toDF("a", *names, "edit")

    fields = ["id", "component", "excess", "weight", "n", "place"]
    others = [f"other_{name}" for name in fields]
    needed = F.col("excess") + F.col("other_weight")
    left = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
    far = listed(texts.where("far"), by_excess, fields)
    pairs = (
        far.join(listed(texts, least, others), ["a", "edit"])
        .where((F.col("component") != F.col("other_component")) & (whole * left >= needed))
        .select("a", "id", "other_id", needed.alias("needed"))
        .distinct()
    )
    sets = texts.select("a", F.col("b").alias("id"), "edits")
    other_sets = texts.select("a", F.col("b").alias("other_id"), F.col("edits").alias("other_edits"))
    linked = whole * F.size(F.array_intersect("edits", "other_edits")) >= F.col("needed")
    found = pairs.join(sets, ["a", "id"]).join(other_sets, ["a", "other_id"]).where(linked)
    return found.select(*pairs_of("id", "other_id")).union(near_leader).distinct()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents are linked if the sets of their distinct ``width``-word
    shingles (words between white space, A-Z in lower case) have at least
    ``percent`` percent of their union in common.  A text of fewer words is one
    shingle; a null or blank text has none and is linked with nothing.  The
    component is named by its least id, and that document is the one kept.  Rows
    without an id are kept and have no component.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    schema = "id bigint, n_shingles bigint, set_key bigint, bands array<bigint>, signature binary"
    signed = texts.mapInArrow(signer(width), schema).checkpoint()
    filled = signed.where("id IS NOT NULL AND set_key IS NOT NULL")
    copies = filled.groupBy("set_key", "n_shingles").agg(F.min("id").alias("first"))
    firsts = filled.join(copies, ["set_key", "n_shingles"]).where("id = first")
    members = shared_buckets(firsts.select("id", "bands"))
    suspects = members.select("id").distinct().join(firsts.select("id", "signature"), "id")
    texts = texts.join(suspects, "id").checkpoint()
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("left"), "signature")
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("right"), F.col("signature").alias("other"))
    linked = F.arrow_udf(linker(width, percent), "boolean").asNondeterministic()

    spark = docs.sparkSession
    links = spark.createDataFrame([], "a bigint, b bigint")
    labels = spark.createDataFrame([], "id bigint, component bigint")

    def judged(pairs: DataFrame) -> DataFrame:
        pairs = with_texts(pairs, left, right)
        return pairs.select("a", "b", linked("left", "right", "signature", "other").alias("linked")).where("linked").drop("linked")

    def add(found: DataFrame) -> None:
        nonlocal links, labels
        found = save_links(found)
        if not found.isEmpty():
            links = links.union(found)
            labels = save_links(connected_components(links)).select(F.col("node").alias("id"), "component")

    def placed() -> DataFrame:
        return members.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))

    for leaders in PASSES:
        # The first pass settles buckets of two.
        followers = led(placed(), leaders, 2 if leaders == 1 else 3)
        followers = followers.where("component <> leader.component")
        add(judged(followers.select(F.col("leader.id").alias("a"), F.col("id").alias("b"), "leader.crowd").distinct()))
    edits = F.arrow_udf(edits_of(width), from_arrow_type(EDITS)).asNondeterministic()
    compared = with_texts(led_by_heads(placed()), left.drop("signature"), right.drop("other"))
    edited = compared.select("a", "b", "component", "head_component", edits("left", "right").alias("edits"))
    edited = edited.select("a", "b", "component", "head_component", "edits.*")
    add(links_by_edits(edited.checkpoint(), percent))

    known = copies.join(labels.withColumnRenamed("id", "first"), "first", "left")
    known = known.select("set_key", "n_shingles", F.coalesce("component", "first").alias("component"))
    named = signed.drop("bands", "signature").join(known, ["set_key", "n_shingles"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return named.select(
        F.col("id").alias(doc_id),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
