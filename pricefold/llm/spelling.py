"""Spelling variants: words one edit apart, found in a trie of letter counts.

A word is described by how often it has each group of letters.  The words are
arranged in a trie by these counts, one group a level.  An edit adds a letter, takes
one away, or does both, so a search may go to counts that are one too high at one
level and one too low at another.  The words it arrives at are then compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefold.llm.saved import saved

SHORTEST = 7
# One edit in a word leaves as many letters at its start, or at its end, as they were.
INTACT = (SHORTEST - 1) // 2
# Levels of the trie: common letters apart, then all others together.
LETTERS = "etaoinshrdl"
LEVELS = len(LETTERS) + 1
# Words of a subtree that one task holds, at most unless they agree in all counts.
SUBTREE_WORDS = 250_000
# Pairs of a word and a node that are followed at a time.
AT_ONCE = 1 << 18
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
LONG_WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % SHORTEST)


def without_letter(word: bytes, number: int) -> bytes:
    letters = word.decode()
    place = number % len(letters)
    return (letters[:place] + letters[place + 1 :]).encode()


def misspelt_words(docs: DataFrame, doc_id: str, text: str, every: int) -> DataFrame:
    """``word, uses`` of the long words, with one letter taken out of one in ``every`` of them."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        uses: Counter[bytes] = Counter()
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                start = crc32(f"{'' if name is None else name}:".encode())
                for word, times in Counter(LONG_WORD.findall((text.as_py() or b"").lower())).items():
                    number = crc32(word, start)
                    uses[word if number % every else without_letter(word, number)] += times
                if len(uses) >= COUNTED_WORDS:
                    yield rows(uses)
                    uses.clear()
        yield rows(uses)

    def rows(uses: Counter[bytes]) -> pa.RecordBatch:
        words = pa.array(uses.keys(), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(uses.values(), pa.int64())], ["word", "uses"])

    counted = docs.select(F.col(doc_id), F.col(text)).mapInArrow(count, "word string, uses bigint")
    return counted.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.sum("uses").alias("uses"))


def first_counts(word: Column, depth: int) -> Column:
    """How often the word has each of the first letters of the trie."""
    return F.array(*[F.length(word) - F.length(F.translate(word, letter, "")) for letter in LETTERS[:depth]])


def moves(depth: int) -> Column:
    """All changes of ``depth`` counts with at most one surplus and one deficit."""
    steps = np.eye(depth, dtype=int)
    changes = {tuple(a - b) for a in [*steps, steps[0] * 0] for b in [*steps, steps[0] * 0]}
    return F.array(*[F.array(*[F.lit(int(x)) for x in change]) for change in sorted(changes)])


class Trie:
    """Words by their letter counts; nodes of a level are numbered in the order of the words."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        new = np.logical_or.accumulate(counts[1:] != counts[:-1], axis=1)
        new = np.vstack([np.ones((1, LEVELS), bool), new])
        # Places of the first word below each node, the root first, then the end.
        self.starts = [np.array([0, len(counts)])]
        self.starts += [np.append(np.flatnonzero(new[:, level]), len(counts)) for level in range(LEVELS)]
        self.counts = [counts[self.starts[level + 1][:-1], level] for level in range(LEVELS)]
        self.children = [np.searchsorted(self.starts[k + 1], self.starts[k]) for k in range(LEVELS)]

    def search(self, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Depth first: rows of ``wanted`` counts with the leaves that are one edit away or none.

        ``spent`` tells what of its budget a search has used: 1 the surplus, 2 the deficit.
        """
        everyone = np.arange(len(wanted))
        waiting = [(0, part, part * 0, part * 0) for part in pieces(everyone)]
        while waiting:
            level, rows, nodes, spent = waiting.pop()
            if level == LEVELS:
                yield rows, nodes
                continue
            source, nodes = expanded(self.children[level][nodes], self.children[level][nodes + 1])
            rows, spent = rows[source], spent[source]
            more = self.counts[level][nodes] - wanted[rows, level]
            price = np.where(more > 0, 1, 0) + np.where(more < 0, 2, 0)
            go = (np.abs(more) <= 1) & (spent & price == 0)
            rows, nodes, spent = rows[go], nodes[go], (spent | price)[go]
            waiting += [(level + 1, rows[p], nodes[p], spent[p]) for p in pieces(np.arange(len(rows)))]


def pieces(places: np.ndarray, size: int = AT_ONCE) -> list[np.ndarray]:
    return [places[k : k + size] for k in range(0, len(places), size)]


def expanded(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of each range from start to end, with the range that each comes from."""
    sizes = ends - starts
    source = np.repeat(np.arange(len(sizes)), sizes)
    return source, np.arange(len(source)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Words:
    """Letters of many words in one array."""

    def __init__(self, words: pa.ChunkedArray):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)
        group = np.full(256, LEVELS - 1)
        group[list(LETTERS.encode())] = range(len(LETTERS))
        owner = np.repeat(np.arange(len(self.lengths)), self.lengths)
        cells = np.bincount(owner * LEVELS + group[self.letters], minlength=len(self.lengths) * LEVELS)
        self.counts = cells.reshape(-1, LEVELS)
        self.head = self.code(self.firsts)
        self.tail = self.code(self.firsts + self.lengths - INTACT)

    def code(self, places: np.ndarray) -> np.ndarray:
        """The letters from each place on that an edit elsewhere leaves intact, as a number."""
        return sum(self.letters[places + k].astype(np.int64) << 8 * k for k in range(INTACT))

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each two words differ by one letter inserted, deleted or replaced."""
        a, b = np.where(self.lengths[a] <= self.lengths[b], a, b), np.where(self.lengths[a] <= self.lengths[b], b, a)
        near = np.zeros(len(a), bool)
        for length in np.unique(self.lengths[a]):
            for part in pieces(np.flatnonzero(self.lengths[a] == length), max(1, (1 << 22) // int(length))):
                more = self.lengths[b[part]] - length
                places = np.arange(length)
                short = self.letters[self.firsts[a[part], None] + places]
                from_start = short == self.letters[self.firsts[b[part], None] + places]
                from_end = short == self.letters[(self.firsts[b[part]] + more)[:, None] + places]
                same = np.logical_and.accumulate(from_start, axis=1).sum(axis=1)
                same += np.logical_and.accumulate(from_end[:, ::-1], axis=1).sum(axis=1)
                near[part] = np.where(more == 1, same >= length, same == length - 1)
        return near


def near_words(rows: pa.Table) -> pa.Table:
    """For each word of a subtree or beside it, the number of near words in it and the most used one."""
    home = np.flatnonzero(rows.column("home").to_numpy())
    found = [np.zeros((2, 0), np.int64)]
    if len(home):
        words = Words(rows.column("word"))
        trie = Trie(words.counts[home])
        home = home[trie.order]
        leaf = np.repeat(np.arange(len(trie.starts[-1]) - 1), np.diff(trie.starts[-1]))
        sides = []
        for code in (words.head, words.tail):
            key = leaf << 8 * INTACT | code[home]
            order = np.argsort(key, kind="stable")
            sides.append((code, key[order], home[order]))
        for asking, leaves in trie.search(words.counts):
            for code, keys, members in sides:
                key = leaves << 8 * INTACT | code[asking]
                source, place = expanded(np.searchsorted(keys, key), np.searchsorted(keys, key, "right"))
                a, b = asking[source], members[place]
                if code is words.tail:
                    fresh = words.head[a] != words.head[b]
                    a, b = a[fresh], b[fresh]
                near = words.one_edit(a, b)
                found.append(np.stack([a[near], b[near]]))
    a, b = np.concatenate(found, axis=1)
    uses = rows.column("uses").to_numpy()
    by_name = np.empty(len(uses), np.int64)
    by_name[pc.sort_indices(rows.column("word")).to_numpy()] = np.arange(len(uses))
    order = np.lexsort((by_name[b], -uses[b], a))
    a, b = a[order], b[order]
    firsts = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else a
    word = rows.column("word").combine_chunks()
    return pa.table(
        {
            "word": word.take(pa.array(a[firsts])),
            "n_near": np.diff(np.append(firsts, len(a))),
            "form": word.take(pa.array(b[firsts])),
            "form_n": uses[b[firsts]],
        }
    )


def subtree_depth(words: DataFrame) -> int:
    """The fewest levels that split the trie into subtrees of bounded size."""
    for depth in range(2, len(LETTERS)):
        largest = words.groupBy(first_counts(F.col("word"), depth)).count().agg(F.max("count")).first()[0] or 0
        if largest <= SUBTREE_WORDS:
            return depth
    return len(LETTERS)


def roots_of(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word on the way from each word over its form, that one's form and so on.

    A form is used several times as often as its word, so ways end soon; each step
    doubles the length followed.
    """
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = saved(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", every: int = 31, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of seven letters or more used twice or more.

    Words are runs of letters with A-Z in lower case; ``n`` counts their uses.  In one
    of ``every`` pairs of document and word, drawn by a checksum, a letter is left out,
    which gives the corpus known misspellings.  ``n_near`` words differ from the word by
    one letter inserted, deleted or replaced.  The most used of them (ties: the first
    in code-point order) is the word's ``form`` if it is used ``ratio`` times as often;
    ``root`` is where going from form to form ends, the word itself if it has none.

    Null texts have no words, and a null id counts as an empty one.  Repeated rows
    count each time.
    """
    words = saved(misspelt_words(docs, doc_id, text, every).where("uses > 1"), "words")
    depth = subtree_depth(words)
    prefix = first_counts(F.col("word"), depth)
    reached = F.explode(F.transform(moves(depth), lambda move: F.zip_with("prefix", move, lambda a, b: a + b)))
    asked = words.select("word", "uses", prefix.alias("prefix")).select("word", "uses", "prefix", reached.alias("subtree"))
    asked = asked.where(F.forall("subtree", lambda count: count >= 0))
    asked = asked.select("word", "uses", "subtree", (F.col("subtree") == F.col("prefix")).alias("home"))
    found = asked.groupBy("subtree").applyInArrow(near_words, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = saved(found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best), "near-words")

    known = words.join(near, "word", "left")
    form_n = -F.col("best.less")
    is_form = form_n >= ratio * F.col("uses")
    forms = near.join(words, "word").where(is_form).select("word", F.col("best.form").alias("form"))
    roots = roots_of(saved(forms, "forms"))
    return known.join(roots, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.form")).alias("form"),
        F.coalesce("root", "word").alias("root"),
        F.col("uses").alias("n"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, form_n).alias("form_n"),
    )
