"""A table of a corpus's distinct words, and joining what it holds back to the texts.

Joining every word of every text to such a table would shuffle many times the
text.  Instead documents are dealt into blocks of bounded size; a block asks the
table once for each of its distinct words and gets the answers by the word's
rank among them, so only distinct words travel.

    placed = place(docs, "doc_id", "text")                  id, block, packed text
    asked  = packs_asked(placed, split, packs)              pack, block, words
    ...    one answer per distinct word                     pack, block, answers
    fold_packs(placed, answers, split, packs, fold, schema) a row for each document

The words of a block travel in compressed packs, not in one row each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 32 * 1024 * 1024

Split = Callable[[bytes], list[bytes]]


def count_blocks(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> int:
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(docs.sparkSession.sparkContext.defaultParallelism, -(-total // block_bytes))


def place(docs: DataFrame, doc_id: str, text: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``id, block, packed``: the compressed text and its block, drawn by a hash of the row."""
    chosen = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    blocks = count_blocks(chosen, "text", block_bytes)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(3).compress
        for batch in batches:
            ids = batch.column("id")
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            block = [xxhash.xxh32_intdigest(t, (k or 0) & 0x7FFFFFFF) % blocks for k, t in zip(ids.to_pylist(), texts)]
            packed = pa.array(map(squeeze, texts), pa.binary())
            yield pa.RecordBatch.from_arrays([ids, pa.array(block, pa.int32()), packed], ["id", "block", "packed"])

    return chosen.mapInArrow(pack, "id bigint, block int, packed binary")


class Block:
    """The words of a block's texts, as places in the sorted list of its distinct words."""

    def __init__(self, packed: pa.ChunkedArray, split: Split):
        first_seen: defaultdict[bytes, int] = defaultdict()
        first_seen.default_factory = first_seen.__len__
        unpack = zstandard.ZstdDecompressor().decompress
        codes = []
        for text in packed:
            words = split(unpack(text.as_py()))
            codes.append(np.fromiter(map(first_seen.__getitem__, words), np.int32, len(words)))
        self.words = sorted(first_seen)
        rank = np.empty(len(self.words), np.int32)
        rank[[first_seen[word] for word in self.words]] = np.arange(len(self.words), dtype=np.int32)
        self.counts = np.array([len(c) for c in codes])
        self.codes = rank[np.concatenate(codes)] if codes else rank


def pack_values(values: list[bytes]) -> bytes:
    """The values in one compressed piece: their number, their lengths, then their bytes."""
    lengths = np.fromiter(map(len, values), np.uint32, len(values))
    return zstandard.compress(np.uint32(len(values)).tobytes() + lengths.tobytes() + b"".join(values), 3)


def unpack_values(packed: bytes) -> list[bytes]:
    data = zstandard.decompress(packed)
    start = 4 + 4 * int(np.frombuffer(data, np.uint32, 1)[0])
    ends = (start + np.cumsum(np.frombuffer(data[4:start], np.uint32), dtype=np.int64)).tolist()
    return [data[a:b] for a, b in zip([start, *ends], ends)]


def dealt(words: list[bytes], packs: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts words of one pack together, and the pack of each word in that order."""
    pack = np.fromiter((xxhash.xxh32_intdigest(word) % packs for word in words), np.int32, len(words))
    order = np.argsort(pack, kind="stable")
    return order, pack[order]


def packs_asked(placed: DataFrame, split: Split, packs: int) -> DataFrame:
    """``pack, block, words``: the distinct words of each block, dealt into packs by a hash of the word.

    A word is in the same pack for every block, so whoever reads a pack's rows one
    after another meets each word of the corpus in one place.
    """

    def ask(rows: pa.Table) -> pa.Table:
        words = Block(rows.column("packed"), split).words
        order, pack = dealt(words, packs)
        found, starts = np.unique(pack, return_index=True)
        parts = np.split(order, starts[1:])
        packed = [pack_values([words[k] for k in part.tolist()]) for part in parts] if len(found) else []
        block = pa.repeat(rows.column("block")[0], len(found))
        return pa.table({"pack": pa.array(found, pa.int32()), "block": block, "words": pa.array(packed, pa.binary())})

    return placed.groupBy("block").applyInArrow(ask, "pack int, block int, words binary")


def fold_packs(
    placed: DataFrame,
    answers: DataFrame,
    split: Split,
    packs: int,
    fold: Callable[[pa.Table, Block, pa.Array], pa.Table],
    schema: str,
) -> DataFrame:
    """``fold(rows, block, answers)`` for each block, with the answers (binary) in the order of its words.

    ``answers`` has ``pack, block`` and one packed list of answers for each list of words.
    """

    def join(rows: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(rows.column("packed"), split)
        order, _ = dealt(block.words, packs)
        answered = [value for packed in found.sort_by("pack").column("answers") for value in unpack_values(packed.as_py())]
        place_of = np.empty(len(order), np.int64)
        place_of[order] = np.arange(len(order))
        return fold(rows, block, pa.array(answered, pa.binary()).take(pa.array(place_of)))

    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(join, schema)
