"""Counts of hashed contexts over a whole corpus, in a table that grows with it.

A block of the corpus asks once for each of its distinct keys (64-bit hashes) and
says how often it uses it.  Keys are dealt into buckets by their value; a bucket
adds up the uses of all blocks and answers each block in the order of its keys.
Keys and counts travel as packed arrays, so that billions of them are few rows.

    asked   = ask(keys, uses, block, buckets)   in each block: bucket, block, keys, uses
    answers = add_up(asked, summary)            block, bucket, counts
    counts  = counts_of(answers) [:, place]     in the block: a row for each column of the summary
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

ASKED = "bucket int, block int, keys binary, uses binary"
ANSWERS = "block int, bucket int, counts binary"


def pack(values: np.ndarray) -> bytes:
    """Compressed numbers, all first bytes before all second ones."""
    planes = values.reshape(-1, 1).view(np.uint8).T
    return zstandard.ZstdCompressor(1).compress(planes.tobytes())


def unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, and the place of each key among them."""
    return np.unique(keys, return_inverse=True)


def distinct_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``distinct``, for hashes: their first bits tell about where each stands, so only values are sorted."""
    own = np.sort(keys)
    own = own[np.flatnonzero(np.diff(own, prepend=~own[:1]))]
    bits = max(len(own).bit_length(), 1)
    shift = np.uint64(64 - bits)
    filled = np.bincount((own >> shift).view(np.int64), minlength=1 << bits)
    place = (np.cumsum(filled) - filled).astype(np.int32)[(keys >> shift).view(np.int64)]
    late = np.flatnonzero(own[place] != keys)
    while len(late):
        place[late] += 1
        late = late[own[place[late]] != keys[late]]
    return own, place


def ask(keys: np.ndarray, uses: np.ndarray, block: int, buckets: int) -> pa.Table:
    """Rows that ask for a block's keys; keys that differ in the last byte only share a bucket."""
    own, place = distinct(keys)
    return dealt(own, np.bincount(place, uses, len(own)), block, buckets)


def dealt(own: np.ndarray, uses: np.ndarray, block: int, buckets: int) -> pa.Table:
    """As ``ask``, for sorted distinct keys."""
    sums = uses.astype(np.float32)
    step = (1 << 64) // buckets >> 8 << 8
    cuts = np.searchsorted(own, np.arange(1, buckets, dtype=np.uint64) * np.uint64(step)) if buckets > 1 else []
    bounds = [0, *cuts, len(own)]
    filled = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
    return pa.table(
        {
            "bucket": pa.array([k for k, _ in filled], pa.int32()),
            "block": pa.array([block] * len(filled), pa.int32()),
            "keys": pa.array([pack(np.diff(own[part], prepend=np.uint64(0))) for _, part in filled], pa.binary()),
            "uses": pa.array([pack(sums[part]) for _, part in filled], pa.binary()),
        }
    )


def add_up(asked: DataFrame, summary: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``summary(keys, uses)`` of each bucket's sorted distinct keys, with a column for each key, dealt back to the blocks."""

    def answer(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in rows.column("keys")]
        uses = np.concatenate([unpack(u.as_py(), np.float32) for u in rows.column("uses")])
        own, place = distinct(np.concatenate(keys))
        found = summary(own, np.bincount(place, uses, len(own))).astype(np.float32)
        parts = np.split(place, np.cumsum([len(k) for k in keys])[:-1])
        counts = pa.array([pack(found[:, part].ravel()) for part in parts], pa.binary())
        return pa.table({"block": rows.column("block"), "bucket": rows.column("bucket"), "counts": counts})

    return asked.groupBy("bucket").applyInArrow(answer, ANSWERS)


def counts_of(answers: Iterable[bytes], columns: int) -> np.ndarray:
    """The counts of a block's sorted distinct keys, from its answers in the order of their buckets."""
    return np.concatenate([unpack(a, np.float32).reshape(columns, -1) for a in answers], axis=1)
