"""Collocations: frequent phrases whose parts seldom stand apart, for each language.

The corpus is mined in shards that fit a worker.  A phrase that reaches the wanted
number of uses overall must, in some shard, reach that number times the shard's part
of the corpus, so a shard lists what reaches its own lowered support.  In a corpus of
many shards that is every phrase.  So words and pairs are listed first, by hashes, and
longer phrases only where all their pairs are frequent overall.  A last pass counts
exactly, by their words, the phrases whose hashes are frequent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefold.llm.context_counts import pack, unpack
from pricefold.llm.saved import saved
from pricefold.llm.shingles import mixed

SHARD_BYTES = 16 * 1024 * 1024
LONGEST = 5
# Lengths of the phrases that are listed in one pass; each pass builds on those before.
PASSES = ((1, 2), (3, 4, 5))
# Bits of a phrase's hash that are added up by.
KEY_BITS = 40
# Marks of the phrases to count: a table of this size reaches every worker, however
# many phrases there are.  Phrases that share a mark are counted in vain, not wrongly.
MARKS = 1 << 27
# Characters between which phrases lie: . , ; : ! ? and line breaks.
BREAKS = b".,;:!?\n\v\f\r"
ONE_BREAK = bytes.maketrans(BREAKS, b"." * len(BREAKS))

Runs = tuple[int, np.ndarray, np.ndarray]
Wanted = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


class Shard:
    """The words of some texts as numbers from 1 on, in text order, with 0 for each break."""

    def __init__(self, texts: Iterable[bytes]):
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        numbers[b"."]
        codes = []
        for text in texts:
            words = text.lower().translate(ONE_BREAK).replace(b".", b" . ").split()
            words.append(b".")
            codes.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        self.codes = np.concatenate(codes)
        self.words = list(numbers)
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))

    def runs(self, wanted: Wanted, longest: int = LONGEST) -> Iterator[Runs]:
        """Length, first places and counts of the distinct runs of up to ``longest`` words that are wanted.

        Only runs both of whose shorter parts are wanted are looked at.
        """
        places = np.flatnonzero(self.codes)
        known = np.full(len(self.codes) + 1, -1, np.int32)
        for length in range(1, longest + 1):
            last = self.codes[places + (length - 1)].astype(np.int64)
            numbers, distinct = pd.factorize(last if length == 1 else known[places] * np.int64(len(self.words)) + last)
            counts = np.bincount(numbers, minlength=len(distinct))
            first = np.empty(len(distinct), np.int64)
            first[numbers[::-1]] = places[::-1]
            keep = wanted(length, first, counts)
            yield length, first[keep], counts[keep]
            kept = keep[numbers]
            places = places[kept]
            known[:] = -1
            known[places] = numbers[kept]
            places = places[known[places + 1] >= 0]
            if not len(places):
                return

    def run_hashes(self, length: int, places: np.ndarray) -> np.ndarray:
        total = self.hashes[self.codes[places]]
        for k in range(1, length):
            total = total * np.uint64(0x9E3779B97F4A7C15) + self.hashes[self.codes[places + k]]
        return mixed(total)

    def phrases(self, length: int, places: np.ndarray) -> list[bytes]:
        columns = [map(self.words.__getitem__, self.codes[places + k].tolist()) for k in range(length)]
        return list(map(b" ".join, zip(*columns)))


def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int, int, Shard]]:
    """Language, its bytes in the corpus, the shard's bytes and the shard, for each part of a task."""
    held: defaultdict[str, list[bytes]] = defaultdict(list)
    totals: dict[str, int] = {}
    size = 0

    def mined() -> Iterator[tuple[str, int, int, Shard]]:
        for lang in list(held):
            texts = held.pop(lang)
            yield lang, totals[lang], sum(map(len, texts)), Shard(texts)

    for batch in batches:
        columns = [batch.column(name) for name in ("lang", "total", "text")]
        for lang, total, text in zip(columns[0].to_pylist(), columns[1].to_pylist(), columns[2].cast(pa.binary())):
            held[lang].append(text.as_py())
            totals[lang] = total
            size += len(held[lang][-1])
            if size >= SHARD_BYTES:
                yield from mined()
                size = 0
    yield from mined()


def packed(lang: str, shard: Shard, runs: Iterable[Runs], marker: int, parts: int) -> pa.RecordBatch:
    """The runs of a shard with their uses, dealt into parts of all phrases and pressed together.

    The first part also has an empty phrase, which holds ``marker``.
    """
    phrases, uses, part = [b""], [np.array([marker])], [np.zeros(1, np.int64)]
    for length, places, counts in runs:
        phrases += shard.phrases(length, places)
        uses.append(counts)
        part.append((shard.run_hashes(length, places) % np.uint64(parts)).astype(np.int64))
    table = pa.table({"phrase": pa.array(phrases, pa.binary()), "uses": np.concatenate(uses), "part": np.concatenate(part)})
    table = table.sort_by([("part", "ascending"), ("phrase", "ascending")])
    part = table.column("part").to_numpy()
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])).tolist()
    phrases, uses = table.column("phrase").to_pylist(), table.column("uses").to_numpy()
    press = zstandard.ZstdCompressor(3).compress
    slices = [slice(start, end) for start, end in zip(starts, [*starts[1:], len(part)])]
    columns = {
        "lang": pa.array([lang] * len(slices), pa.string()),
        "part": pa.array(part[starts]),
        "phrases": pa.array([press(b"\n".join(phrases[s])) for s in slices], pa.binary()),
        "uses": pa.array([press(uses[s].tobytes()) for s in slices], pa.binary()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


PACKED = "lang string, part bigint, phrases binary, uses binary"


def add_up(rows: pa.Table, min_uses: int) -> pa.Table:
    """The phrases of one part that have ``min_uses`` uses, and the empty one."""
    opened = zstandard.ZstdDecompressor().decompress
    table = pa.table(
        {
            "phrase": pa.chunked_array([pa.array(opened(p.as_py()).split(b"\n"), pa.binary()) for p in rows.column("phrases")]),
            "uses": np.concatenate([np.frombuffer(opened(u.as_py()), np.int64) for u in rows.column("uses")]),
        }
    )
    sums = table.group_by("phrase").aggregate([("uses", "sum")])
    sums = sums.filter(pc.or_(pc.equal(sums.column("phrase"), b""), pc.greater_equal(sums.column("uses_sum"), min_uses)))
    lang = pa.repeat(rows.column("lang")[0], len(sums))
    return pa.table({"lang": lang, "phrase": sums.column("phrase").cast(pa.string()), "uses": sums.column("uses_sum")})


LISTED = "lang string, part bigint, keys binary, uses binary, unlisted bigint"


def listed(lang: str, shard: Shard, runs: Iterable[Runs], unlisted: int, parts: int) -> pa.RecordBatch:
    """The hashes of a shard's runs with their uses, one row for each part of all hashes."""
    found = [(shard.run_hashes(length, places) >> np.uint64(64 - KEY_BITS), counts) for length, places, counts in runs]
    keys = np.concatenate([np.zeros(0, np.uint64), *[k for k, _ in found]]).astype(np.int64)
    uses = np.concatenate([np.zeros(0, np.int64), *[n for _, n in found]]).astype(np.uint32)
    order = np.argsort(keys)
    keys, uses = keys[order], uses[order]
    bounds = np.searchsorted(keys, [-(-(part << KEY_BITS) // parts) for part in range(parts + 1)])
    slices = [slice(start, end) for start, end in zip(bounds[:-1], bounds[1:])]
    columns = {
        "lang": pa.array([lang] * parts, pa.string()),
        "part": pa.array(np.arange(parts)),
        "keys": pa.array([pack(np.diff(keys[s], prepend=0)) for s in slices], pa.binary()),
        "uses": pa.array([pack(uses[s]) for s in slices], pa.binary()),
        "unlisted": pa.array([unlisted] * parts, pa.int64()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def frequent_marks(rows: pa.Table, min_uses: int) -> pa.Table:
    """The marks of one part's hashes that may have ``min_uses`` uses.

    A shard has at most ``unlisted`` uses of a phrase that it doesn't list.
    """
    keys = [np.cumsum(unpack(k.as_py(), np.int64)) for k in rows.column("keys")]
    uses = np.concatenate([unpack(u.as_py(), np.uint32) for u in rows.column("uses")]).astype(np.int64)
    unlisted = rows.column("unlisted").to_numpy()
    most = uses - np.repeat(unlisted, [len(k) for k in keys])
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    sums = np.add.reduceat(most[order], starts) if len(starts) else most
    return pa.table({"mark": np.unique(keys[starts][sums + unlisted.sum() >= min_uses] & (MARKS - 1))})


def marks_of(found: DataFrame) -> np.ndarray:
    """A bit for each ``mark``, in 64-bit numbers."""
    bits = found.select(
        F.expr("mark div 64").alias("place"), F.expr("shiftleft(1L, cast(mark % 64 AS int))").alias("bit")
    )
    table = bits.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, np.uint64)
    marks[table.column("place").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return marks


def marked(shard: Shard, marks: np.ndarray, length: int, places: np.ndarray) -> np.ndarray:
    """Which runs have their mark set."""
    mark = shard.run_hashes(length, places) >> np.uint64(64 - KEY_BITS) & np.uint64(MARKS - 1)
    return (marks[mark >> np.uint64(6)] >> (mark & np.uint64(63)) & np.uint64(1)).astype(bool)


def list_runs(
    batches: Iterable[pa.RecordBatch], lengths: tuple[int, ...], marks: np.ndarray, min_uses: int, parts: int
) -> Iterator[pa.RecordBatch]:
    """The runs of some lengths that reach a shard's support, where the shorter runs in them have their marks."""
    for lang, total, size, shard in shards(batches):
        support = max(1, -(-min_uses * size // max(total, 1)))

        def wanted(length: int, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
            often = counts >= support
            return often & marked(shard, marks, length, places) if length < lengths[0] else often

        runs = (run for run in shard.runs(wanted, lengths[-1]) if run[0] in lengths)
        yield listed(lang, shard, runs, support - 1, parts)


def candidates(texts: DataFrame, min_uses: int, parts: int) -> np.ndarray:
    """Marks of every phrase that may have ``min_uses`` uses in its language, and of few that have not."""
    marks = np.zeros(MARKS // 64, np.uint64)
    for lengths in PASSES:
        before = texts.sparkSession.sparkContext.broadcast(marks)

        def mine(batches: Iterable[pa.RecordBatch], lengths=lengths, before=before) -> Iterable[pa.RecordBatch]:
            return list_runs(batches, lengths, before.value, min_uses, parts)

        found = texts.mapInArrow(mine, LISTED).groupBy("lang", "part")
        marks = marks | marks_of(found.applyInArrow(lambda rows: frequent_marks(rows, min_uses), "mark bigint"))
    return marks


def phrase_counts(docs: DataFrame, lang: str, text: str, min_uses: int) -> DataFrame:
    """``lang, phrase, uses`` of every run of up to five words with ``min_uses`` uses.

    The row of the empty phrase holds the number of all words of the language.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    totals = saved(texts.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("total")), "languages")
    texts = texts.join(totals, "lang")
    context = docs.sparkSession.sparkContext
    parts = max(context.defaultParallelism, (totals.agg(F.sum("total")).first()[0] or 0) // SHARD_BYTES)
    marks = context.broadcast(candidates(texts, min_uses, parts))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for lang, _, _, shard in shards(batches):
            runs = shard.runs(lambda length, places, counts: marked(shard, marks.value, length, places))
            yield packed(lang, shard, runs, np.count_nonzero(shard.codes), parts)

    pieces = texts.mapInArrow(count, PACKED).groupBy("lang", "part")
    return pieces.applyInArrow(lambda rows: add_up(rows, min_uses), "lang string, phrase string, uses bigint")


def joined(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def association(a: Column, n: Column, left: Column, right: Column) -> Column:
    """floor(1000 * a * n / (left * right)), with exact products of up to 38 digits."""
    a, n, left, right = (c.cast("decimal(17,0)") for c in (a, n, left, right))
    product = (a * n).cast("decimal(34,0)") * F.lit(1000).cast("decimal(4,0)")
    return F.call_function("div", product, left * right)


def collocations(docs: DataFrame, min_uses: int = 100, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A collocation is a phrase of two to five words that is used ``a >= min_uses``
    times.  Cut in two, its parts are used ``l`` and ``r`` times, and among the ``n``
    words of the language the phrase is ``a * n / (l * r)`` times as frequent as if the
    parts met by chance; the score is a thousand times that at the weakest cut.  A
    phrase that is only ever used inside a longer one is left out.

    Null texts are empty, documents without a language count as ``und``, and repeated
    rows count each time.  Ties go to the more frequent phrase, then by code points.
    """
    counts = saved(phrase_counts(docs, lang, text, min_uses), "phrase-counts")
    phrases = counts.where("phrase <> ''")
    totals = counts.where("phrase = ''").select("lang", F.col("uses").alias("n"))
    words = phrases.withColumn("words", F.split("phrase", " ", -1)).withColumn("size", F.size("words"))

    longer = words.where("size > 2").select(
        "lang",
        "uses",
        F.explode(F.array(joined(F.col("words"), 1, F.col("size") - 1), joined(F.col("words"), 2, F.col("size") - 1))).alias("phrase"),
    )
    free = words.where("size > 1").join(longer, ["lang", "phrase", "uses"], "left_anti")

    cuts = free.select("lang", "phrase", F.col("uses").alias("a"), "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        joined(F.col("words"), F.lit(1), F.col("k")).alias("left"),
        joined(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("right"),
    )
    for side, uses in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("uses").alias(uses)), ["lang", side])
    cuts = cuts.join(totals, "lang").withColumn("score", association(F.col("a"), F.col("n"), F.col("l"), F.col("r")))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("cut"))
    best_first = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", *[f"cut.{c}" for c in ("a", "l", "r", "n", "score")])
