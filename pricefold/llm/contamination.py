"""Find short benchmark items inside long documents.

Items are split into size classes.  For each class a document is cut into
overlapping windows about as long as the class's items, so that a passage
always lies whole in a window of its own size and MinHash can see it however
long the document is.  A window that shares a minimum with an item makes the
pair a candidate; it counts if the document has enough of the item's five-word
shingles.  Items of up to four shingles, which minima could miss, are looked up by
the shingles themselves.  Documents are never shuffled: the items go to them in blocks of
bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefold.llm.shingles import WordHashes, letters_and_digits, shingles, universal_hashes

SHINGLE = 5
HASHES = 48
SMALLEST_CLASS = 8
# Items of so many shingles at most are looked up by each of them.
SHORT = 4
ITEMS_PER_BLOCK = 20_000
# Width of the quick test for minima that some item has.
FILTER_BITS = 16
FOUND = "array<struct<item_id:bigint,n_shingles:bigint,n_found:bigint>>"


class ItemIndex:
    """MinHash index of one block of items, by size class."""

    def __init__(self, items: Iterable[tuple[int, str | None]]):
        self.words = WordHashes(letters_and_digits)
        self.factors, self.offsets = universal_hashes(HASHES)
        self.sets: list[tuple[int, np.ndarray]] = []
        self.minima: dict[int, dict[tuple[int, int], list[int]]] = defaultdict(lambda: defaultdict(list))
        self.short: dict[int, list[int]] = defaultdict(list)
        for item_id, text in items:
            found = np.unique(shingles(self.words.of((text or "").encode()), SHINGLE))
            if 0 < len(found) <= SHORT:
                for value in found.tolist():
                    self.short[value].append(len(self.sets))
                self.sets.append((item_id, found))
            elif len(found):
                size = max(SMALLEST_CLASS, 1 << (len(found) - 1).bit_length())
                for k, least in enumerate(self.hashed(found).min(axis=1).tolist()):
                    self.minima[size][k, least].append(len(self.sets))
                self.sets.append((item_id, found))
        self.minima = {size: dict(table) for size, table in sorted(self.minima.items())}
        self.short = dict(self.short)
        self.short_values = np.array(sorted(self.short), np.uint64)
        self.filters = {}
        for size, table in self.minima.items():
            seen = np.zeros((HASHES, 1 << FILTER_BITS), bool)
            for k, least in table:
                seen[k, least >> (32 - FILTER_BITS)] = True
            self.filters[size] = seen

    def hashed(self, values: np.ndarray) -> np.ndarray:
        return self.factors * (values >> np.uint64(32)).astype(np.uint32) + self.offsets

    def candidates(self, found: np.ndarray) -> set[int]:
        """Items that share a minimum with a window of their own size class, and short ones that share a shingle."""
        result: set[int] = set()
        if self.short:
            for value in np.intersect1d(found, self.short_values).tolist():
                result.update(self.short[value])
        if not len(found) or not self.minima:
            return result
        size = SMALLEST_CLASS
        # Least hashes of blocks of `size` shingles; two neighbours make a window.
        least = np.concatenate(
            [
                np.minimum.reduceat(self.hashed(part), np.arange(0, len(part), size), axis=1)
                for part in np.split(found, range(4096, len(found), 4096))
            ],
            axis=1,
        )
        rows = np.arange(HASHES)[:, None]
        while True:
            if size in self.minima:
                windows = np.minimum(least[:, :-1], least[:, 1:]) if least.shape[1] > 1 else least
                hits = self.filters[size][rows, windows >> np.uint32(32 - FILTER_BITS)]
                if hits.any():
                    table = self.minima[size]
                    for k, at in zip(*np.nonzero(hits)):
                        result.update(table.get((int(k), int(windows[k, at])), ()))
            if size >= max(self.minima):
                return result
            size *= 2
            if least.shape[1] % 2:
                least = np.concatenate([least, least[:, -1:]], axis=1)
            least = np.minimum(least[:, ::2], least[:, 1::2])

    def found_in(self, text: bytes | None, containment: float) -> list[dict]:
        """Items of which the text holds at least the given part of the shingles."""
        found = shingles(self.words.of(text or b""), SHINGLE)
        result = []
        for k in sorted(self.candidates(found)):
            item_id, own = self.sets[k]
            shared = int(np.isin(own, found).sum())
            if shared >= containment * len(own):
                result.append({"item_id": item_id, "n_shingles": len(own), "n_found": shared})
        return result


def item_blocks(items: DataFrame, item_id: str, text: str, per_block: int) -> Iterable[list]:
    """The items in blocks of about ``per_block`` rows, one block in memory at a time."""
    chosen = items.select(F.col(item_id).cast("long").alias("id"), F.col(text).alias("text"))
    blocks = -(-chosen.count() // per_block)
    for k in range(blocks):
        part = F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k
        yield [(row["id"], row["text"]) for row in chosen.where(part).collect()]


def searcher(index: Broadcast, containment: float) -> Callable[[pa.Array], pa.Array]:
    fields = [(name, pa.int64()) for name in ("item_id", "n_shingles", "n_found")]

    def search(texts: pa.Array) -> pa.Array:
        rows = [index.value.found_in(text, containment) for text in texts.cast(pa.binary()).to_pylist()]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return search


def items_in(
    column: Column, items: DataFrame, item_id: str = "item_id", text: str = "text",
    containment: float = 0.8, per_block: int = ITEMS_PER_BLOCK,
) -> Column:
    """Array of the items found in a text column, with their number of shingles and those found.

    Words are compared in lower case without punctuation.  Items of fewer than
    five words are too short to tell a passage by and are never reported; items
    with equal texts are each reported; a null or empty text holds none.
    """
    found = [F.array().cast(FOUND)]
    context = items.sparkSession.sparkContext
    for block in item_blocks(items, item_id, text, per_block):
        search = searcher(context.broadcast(ItemIndex(block)), containment)
        found.append(F.arrow_udf(search, FOUND).asNondeterministic()(column))
    return F.concat(*found)
