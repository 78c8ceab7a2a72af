"""A language model that mixes what followed several contexts, within a word and across words.

A text is read as words with the white space before them; the empty word ends it.
How a word is spelt is predicted bit by bit from the bytes before it at several
ranges, each word closed by a zero byte: a logistic mixer, whose weights depend on
the place in the byte and in the word, joins the predictions, and a last table
corrects the mixed chance by what happened when it was given before.  The chance of
a word in a text mixes its spelling with how often it followed the previous word
and the previous two; the more often these occurred, the more they count.

All counts are kept by a hash of their context, in tables that grow with the corpus
(see ``context_counts``), as do the hashes of runs of words.  Distinct words are dealt
into parts by how they begin, so that a beginning that many words share is predicted
once for all of them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.llm.boosting import logistic
from pricefold.llm.context_counts import ASKED, add_up, ask, counts_of, dealt, distinct, distinct_hashes, pack, unpack
from pricefold.llm.saved import saved, shuffles_dropped
from pricefold.llm.shingles import mixed
from pricefold.llm.word_table import count_blocks, pack_values, place, unpack_values

# Where a long text can be cut: before the white space that starts a word.
BREAK = re.compile(rb"(?<=[^\x20\x09-\x0D])[\x20\x09-\x0D]")
SPACE = bytes([32, *range(9, 14)])
IS_SPACE = np.isin(np.arange(256), list(SPACE))
# Contexts within a word: its length so far, the last one, two and three bytes, all of it so far.
CONTEXTS = 5
GATES = 64
PRIOR = 0.4
# Steps of the table that corrects mixed chances, over log-odds from -12 to 12.
STEPS = 33
# Letters whose bits are mixed at once.
CHUNK_LETTERS = 5_000
# Bytes of text that are cut into words at once.
PIECE_BYTES = 100_000
# Words of texts that are scored at once.
CHUNK_WORDS = 30_000
TEXT_BLOCK_BYTES = 8 * 1024 * 1024
# Text whose distinct words make a part.
PART_BYTES = 8 * 1024 * 1024
RUNS_PER_BUCKET = 500_000
# What a shorter context counts for beside the previous word and the previous two, in occurrences.
PULLS = list(product((1.0, 8.0, 64.0), repeat=2))
# Bits that the hash of a run has beyond those that number all runs: one run in 16 million shares its hash.
SPARE_BITS = 24
START = np.uint64(0x9E3779B97F4A7C15)
END = np.uint64(0xC2B2AE3D27D4EB4F)
# Spelling, uses in training texts of the token and of the word: what a text learns of each of its words.
ABOUT_WORD = 3
ANSWER = "block int, bucket int, ranks binary, counts binary"
# A part has one row, of block -1, with its words and their counts, and one for each block with the block's ranks of words.
WORDS = "part int, block int, words binary, numbers binary, n bigint, v bigint"


def spelt_hashes(data: np.ndarray, place_in_word: np.ndarray) -> np.ndarray:
    """A number for each byte and its place; a word's hash is the sum of its own."""
    return mixed(data + place_in_word.astype(np.uint64) * np.uint64(256) + np.uint64(1))


def pieces(texts: Iterable[bytes]) -> Iterable[list[tuple[int, bytes]]]:
    """The texts by number, in lists of bounded size; long ones are cut between words."""
    piece, size = [], 0
    for k, text in enumerate(texts):
        start = 0
        while start < len(text):
            cut = BREAK.search(text, start + PIECE_BYTES)
            stop = cut.start() if cut else len(text)
            piece.append((k, text[start:stop]))
            size += stop - start
            start = stop
            if size >= PIECE_BYTES:
                yield piece
                piece, size = [], 0
    if piece:
        yield piece


class Texts:
    """The hashes of the words of some texts, in order.

    A word has the white space before it; each text ends with the empty word.
    """

    def __init__(self, packed: pa.ChunkedArray):
        unzip = zstandard.ZstdDecompressor().decompress
        counts = np.zeros(len(packed), np.int64)
        self.data, hashes, starts, done = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        for piece in pieces(unzip(text.as_py()) for text in packed):
            joined = b"".join(part for _, part in piece)
            data = np.frombuffer(joined, np.uint8)
            ends = np.cumsum([len(part) for _, part in piece])
            space = IS_SPACE[data]
            begins = np.concatenate([[True], space[1:] & ~space[:-1]])
            begins[ends[:-1]] = True
            first = np.flatnonzero(begins)
            place_in_word = np.arange(len(data)) - np.repeat(first, np.diff(first, append=len(data)))
            hashes.append(np.add.reduceat(spelt_hashes(data, place_in_word), first))
            starts.append(first + done)
            np.add.at(counts, [k for k, _ in piece], np.diff(np.searchsorted(first, ends), prepend=0))
            self.data.append(joined)
            done += len(data)
        self.starts = np.append(np.concatenate(starts), done)
        self.sequence = np.insert(np.concatenate(hashes), np.cumsum(counts), END)
        self.counts = counts + 1


class RankedTexts(Texts):
    """Some texts whose words are also places in the sorted hashes of the distinct ones."""

    def __init__(self, packed: pa.ChunkedArray):
        super().__init__(packed)
        self.hashes, self.codes = distinct_hashes(self.sequence)

    def words(self) -> list[bytes]:
        """The distinct words in the order of their hashes."""
        data, ends = b"".join(self.data), np.cumsum(self.counts) - 1
        is_end = np.zeros(len(self.codes), bool)
        is_end[ends] = True
        at = np.full(len(self.hashes), -1)
        at[self.codes[~is_end]] = np.arange(len(self.codes) - len(ends))
        return [data[self.starts[k] : self.starts[k + 1]] if k >= 0 else b"" for k in at.tolist()]


@dataclass
class Letters:
    """The distinct beginnings of some words: the last byte of each, and a key of it with each of its contexts.

    ``path`` has the beginning that ends at each byte of the words, ``word`` the word of that byte.
    """

    data: np.ndarray
    near: np.ndarray
    keys: np.ndarray
    path: np.ndarray
    word: np.ndarray


def letters_of(words: list[bytes]) -> Letters:
    lengths = np.array([len(w) + 1 for w in words])
    data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8).astype(np.uint64)
    word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    first = np.cumsum(lengths) - lengths
    place_in_word = np.arange(len(data)) - first[word]
    # The whole word so far: a sum in which each byte counts by its place.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spelt_hashes(data, place_in_word), dtype=np.uint64)])
    salts = np.arange(CONTEXTS, dtype=np.uint64)[:, None] * START
    whole = mixed(sums[:-1] - sums[first][word] + salts[-1]) & ~np.uint64(255) | data
    whole, path = distinct(whole)
    # All bytes with the same beginning have the same contexts, so any of them will do.
    at = np.empty(len(whole), np.int64)
    at[path] = np.arange(len(path))
    place_in_word = place_in_word[at]

    def back(distance: int) -> np.ndarray:
        return np.where(place_in_word >= distance, data[at - distance] + np.uint64(1), np.uint64(0))

    near = np.minimum(place_in_word, 7).astype(np.uint64)
    one = back(1)
    two = one * np.uint64(257) + back(2)
    three = two * np.uint64(257) + back(3)
    shorter = mixed(np.stack([near, one, two, three]) + salts[:-1])
    keys = np.concatenate([shorter & ~np.uint64(255) | data[at], whole[None]])
    return Letters(data[at].astype(np.uint8), near.astype(np.int32), keys, path, word)


def paths(keys: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """Uses of each byte after its context, then of the bytes that part from it at its last bit, up to its first."""
    rows, below = [uses], uses
    for bit in range(1, 9):
        branch = keys >> np.uint64(bit)
        starts = np.flatnonzero(np.concatenate([[True], branch[1:] != branch[:-1]]))
        total = np.repeat(np.add.reduceat(uses, starts), np.diff(starts, append=len(keys)))
        rows.append(total - below)
        below = total
    return np.stack(rows)


@dataclass
class Bits:
    """The bits of some bytes, eight for each: what was sent, and the log-odds of a 1 in each context."""

    sent: np.ndarray
    odds: np.ndarray
    gates: np.ndarray


def bits_of(letters: Letters, part: np.ndarray | slice, counts: np.ndarray, own: int = 0) -> Bits:
    """Bits of a part of the letters; ``own`` uses of each byte are left out of its counts."""
    same = np.maximum(np.cumsum(counts[:-1], axis=0)[::-1] - np.float32(own), 0)
    odds = np.log((same + np.float32(PRIOR)) / (counts[:0:-1] + np.float32(PRIOR)))
    sent = np.unpackbits(letters.data[part]).astype(bool)
    odds = odds.transpose(1, 2, 0).reshape(CONTEXTS, -1)
    gates = letters.near[part][:, None] * 8 + np.arange(8, dtype=np.int32)
    return Bits(sent, np.where(sent, odds, -odds), gates.ravel())


@dataclass
class Mixer:
    """Weights of the contexts for each gate, and the corrections of mixed chances."""

    weights: np.ndarray
    corrections: np.ndarray

    def mix(self, odds: np.ndarray, gates: np.ndarray) -> np.ndarray:
        return np.einsum("kn,nk->n", odds, self.weights[gates])

    def chances(self, odds: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Chance of a 1: the mean of the mixed and the corrected one."""
        plain = self.mix(odds, gates)
        corrected = self.corrections[gates, steps_of(plain)]
        return np.clip((logistic(plain) + corrected) / 2, 1e-6, 1 - 1e-6)


def steps_of(odds: np.ndarray) -> np.ndarray:
    return np.rint((np.clip(odds, -12, 12) + 12) * (STEPS - 1) / 24).astype(np.int32)


def token_of(word: bytes) -> bytes:
    return word.lstrip(SPACE).lower()


def parts_of(words: list[bytes], parts: int) -> np.ndarray:
    """The part of each word, by the first bytes of its token; the more parts, the more bytes."""
    width = 3 + len(str(parts))
    return np.fromiter((zlib.crc32(token_of(word)[:width]) % parts for word in words), np.int32, len(words))


def ask_words(texts: RankedTexts, learnt_from: np.ndarray, block: int, parts: int) -> pa.Table:
    """The distinct words of a block by part: ``part, block, words, numbers`` with their uses and ranks."""
    uses = np.bincount(texts.codes, np.repeat(learnt_from, texts.counts), len(texts.hashes)).astype(np.int64)
    words = texts.words()
    part = parts_of(words, parts)
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    places = np.split(order, starts[1:]) if len(order) else []
    return pa.table(
        {
            "part": pa.array(found, pa.int32()),
            "block": pa.array([block] * len(found), pa.int32()),
            "words": pa.array([pack_values([words[k] for k in at.tolist()]) for at in places], pa.binary()),
            "numbers": pa.array([pack(np.concatenate([uses[at], at])) for at in places], pa.binary()),
        }
    )


def gather_words(rows: pa.Table) -> pa.Table:
    """The distinct words of a part with their uses and those of their tokens, and where each block has them."""
    known: dict[bytes, int] = {}
    result, uses = [], np.zeros(0, np.int64)
    for block, packed, numbers in zip(*(rows.column(name).to_pylist() for name in ("block", "words", "numbers"))):
        codes = np.array([known.setdefault(word, len(known)) for word in unpack_values(packed)])
        own, ranks = unpack(numbers, np.int64).reshape(2, -1)
        uses = np.concatenate([uses, np.zeros(len(known) - len(uses), np.int64)])
        uses[codes] += own
        result.append((block, pack(ranks), pack(codes), 0, 0))
    tokens: dict[bytes, int] = {}
    token = np.array([tokens.setdefault(token_of(word), len(tokens)) for word in known])
    counts = np.bincount(token, uses, len(tokens)).astype(np.int64)
    # White space at the end of a text and the end itself are no tokens here: they are marked by a count of -1.
    if b"" in tokens:
        counts[tokens[b""]] = -1
    numbers = pack(np.concatenate([uses, counts[token]]))
    result.append((-1, pack_values(list(known)), numbers, int(counts[counts > 0].sum()), int((counts > 0).sum())))
    columns = [pa.array(values) for values in zip(*result)]
    part = pa.array([rows.column("part")[0].as_py()] * len(result), pa.int32())
    return pa.table([part, columns[0].cast(pa.int32()), *columns[1:]], ["part", "block", "words", "numbers", "n", "v"])


def words_of(rows: pa.Table) -> tuple[list[bytes], np.ndarray]:
    """The words of a part, their uses and those of their tokens."""
    at = rows.column("block").to_pylist().index(-1)
    return unpack_values(rows.column("words")[at].as_py()), unpack(rows.column("numbers")[at].as_py(), np.int64).reshape(2, -1)


def ask_letters(parts: int):
    def asked(rows: pa.Table) -> pa.Table:
        words, (uses, _) = words_of(rows)
        letters = letters_of(words)
        return ask(letters.keys.ravel(), np.tile(uses_of(letters, uses), CONTEXTS), rows.column("part")[0].as_py(), parts)

    return asked


def uses_of(letters: Letters, uses: np.ndarray) -> np.ndarray:
    """How often each beginning was used, by the uses of the words that have it."""
    return np.bincount(letters.path, uses[letters.word], len(letters.data))


def answered(letters: Letters, found: pa.Table, order: np.ndarray, own: int = 0):
    """The bits of the letters in the given order, in chunks of bounded size, each with its part of the order."""
    counts = counts_of(found.sort_by("bucket").column("counts").to_pylist(), 9)
    at = distinct(letters.keys.ravel())[1].reshape(CONTEXTS, -1)
    for start in range(0, len(order), CHUNK_LETTERS):
        part = order[start : start + CHUNK_LETTERS]
        yield part, bits_of(letters, part, counts[:, at[:, part]], own)


def learn_mixing(rows: pa.Table, found: pa.Table) -> pa.Table:
    """Run the mixer over the beginnings of words, correcting its weights after each chunk.

    A word is left out of the counts it is predicted from, so that contexts seen
    only once are not trusted more than new texts will bear out.
    """
    weights = np.full((GATES, CONTEXTS), 0.3)
    squares = np.full((GATES, CONTEXTS), 1e-6)
    seen = np.zeros((2, GATES * STEPS))
    words, (uses, _) = words_of(rows)
    letters = letters_of(words)
    uses = uses_of(letters, uses)
    order = np.random.default_rng(0).permutation(np.flatnonzero(uses))
    for part, bits in answered(letters, found, order, own=1):
        amount = np.repeat(uses[part], 8)
        plain = Mixer(weights, seen).mix(bits.odds, bits.gates)
        error = (bits.sent - logistic(plain)) * amount
        sums = np.bincount(bits.gates, amount, GATES) + 1
        for k in range(CONTEXTS):
            slope = np.bincount(bits.gates, error * bits.odds[k], GATES) / sums
            squares[:, k] += slope**2
            weights[:, k] += 0.05 * slope / np.sqrt(squares[:, k])
        place_of = bits.gates * STEPS + steps_of(plain)
        seen[0] += np.bincount(place_of, amount, GATES * STEPS)
        seen[1] += np.bincount(place_of, amount * bits.sent, GATES * STEPS)
    values = np.concatenate([(weights * seen[0].sum()).ravel(), seen.ravel()])
    return pa.table({"place": pa.array(np.arange(len(values), dtype=np.int32)), "value": values})


def train(words: DataFrame, found: DataFrame) -> Mixer:
    """The mixer learnt from the words of all parts and the counts found for each part."""
    learnt = words.groupBy("part").cogroup(found.groupBy("block")).applyInArrow(learn_mixing, "place int, value double")
    values = np.zeros(GATES * (CONTEXTS + 2 * STEPS))
    for row in learnt.groupBy("place").agg(F.sum("value").alias("value")).collect():
        values[row["place"]] = row["value"]
    weights, seen = np.split(values, [GATES * CONTEXTS])
    given, sent = seen.reshape(2, GATES, STEPS)
    # A step that was rarely given keeps close to its own chance.
    own = logistic(np.linspace(-12, 12, STEPS))
    weights = weights.reshape(GATES, CONTEXTS) / max(given.sum(), 1)
    return Mixer(np.round(weights, 9), np.round((sent + 20 * own) / (given + 20), 9))


@dataclass
class Runs:
    """Keys of the runs of two and three words in some texts, each text after a start.

    ``second`` has the places of words that end a run of two, ``third`` of three, each start counted as a place.
    """

    keys: np.ndarray
    row: np.ndarray
    second: np.ndarray
    third: np.ndarray

    def rows_of_keys(self) -> np.ndarray:
        return np.concatenate([self.row[self.second], self.row[self.third]])


def run_bits(n_runs: int) -> np.uint64:
    """A mask of the first bits of hashes, enough to tell so many runs apart."""
    kept = min(n_runs.bit_length() + SPARE_BITS, 63)
    return np.uint64((1 << 64) - (1 << (64 - kept)))


def runs_of(texts: Texts, bits: np.uint64) -> Runs:
    """The runs of the texts, by the bits of their hashes that the mask ``bits`` keeps; the last one is always free."""
    one = np.insert(texts.sequence, np.cumsum(texts.counts) - texts.counts, START)
    row = np.repeat(np.arange(len(texts.counts)), texts.counts + 1)
    two = mixed(mixed(one[:-1]) + one[1:])
    three = mixed(mixed(two[:-1]) + one[2:])
    second = np.flatnonzero(row[1:] == row[:-1]) + 1
    third = np.flatnonzero(row[2:] == row[:-2]) + 2
    return Runs(np.concatenate([two[second - 1], three[third - 2]]) & bits, row, second, third)


def ask_runs(runs: Runs, learnt_from: np.ndarray, block: int, buckets: int) -> pa.Table:
    """Ask for the runs of a block's texts, with their uses in the texts that are learnt from."""
    keys = np.sort(runs.keys | learnt_from[runs.rows_of_keys()].astype(np.uint64))
    own = keys & ~np.uint64(1)
    starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
    return dealt(own[starts], np.add.reduceat(keys & np.uint64(1), starts), block, buckets)


def run_scores(runs: Runs, one: np.ndarray, counts: np.ndarray, spelt: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log10 probability of each text for each of ``PULLS``.

    ``one`` has the uses of each word and start, ``counts`` those of the runs, ``spelt``
    the log10 probability of each word's spelling; ``own`` is 1 for texts that are left
    out of the counts they are predicted from.
    """
    one = np.maximum(one - own[runs.row], 0)
    two, three = np.split(np.maximum(counts - own[runs.rows_of_keys()], 0), [len(runs.second)])
    pairs = np.zeros(len(runs.row))
    pairs[runs.second] = two
    # The first word of a text ends no run of three; with zeros for it, its chance stays that of its run of two.
    ends_three = np.zeros(len(runs.row), bool)
    ends_three[runs.third] = True
    later = ends_three[runs.second]
    threes, pairs_before = np.zeros((2, len(runs.second)))
    threes[later], pairs_before[later] = three, pairs[runs.third - 1]
    before, row = one[runs.second - 1], runs.row[runs.second]
    # Chances too small for a float occur in words that never followed their context; there they only scale the result.
    rest = np.where(two == 0, np.minimum(spelt + 290, 0), 0)
    spelling = 10 ** np.maximum(spelt, -290)
    result = np.zeros((len(PULLS), len(own)))
    for start in range(0, len(row), CHUNK_WORDS):
        part = slice(start, start + CHUNK_WORDS)
        for k, (near, far) in enumerate(PULLS):
            chances = (two[part] + near * spelling[part]) / (before[part] + near)
            chances = (threes[part] + far * chances) / (pairs_before[part] + far)
            result[k] += np.bincount(row[part], np.log10(chances) + rest[part], len(own))
    return result.T


def is_training(doc_id: int | None) -> bool:
    """Whether the model learns from a document; one in five is held out by a checksum of its id."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 != 1


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a word-count baseline and by the mixed contexts.

    Columns: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Tokens of the baseline are words with A-Z in lower case and one end
    for each text; ``n_known`` of them occur in training texts.  Both scores are
    log10 probabilities of the whole text; ``score`` leaves a training text's own
    runs of words out of the counts, so that it isn't likely for having been learnt.
    A null text counts as empty; rows without an id are held out.
    """
    context = docs.sparkSession.sparkContext
    placed = place(docs, doc_id, text, TEXT_BLOCK_BYTES)

    def learnt_from(rows: pa.Table) -> np.ndarray:
        return np.array([is_training(k) for k in rows.column("id").to_pylist()], bool)

    parts = count_blocks(docs, text, PART_BYTES)

    def ask_for_words(rows: pa.Table) -> pa.Table:
        return ask_words(RankedTexts(rows.column("packed")), learnt_from(rows), rows.column("block")[0].as_py(), parts)

    asked = placed.groupBy("block").applyInArrow(ask_for_words, "part int, block int, words binary, numbers binary")
    words = saved(asked.groupBy("part").applyInArrow(gather_words, WORDS), "words")
    in_training = F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) != 1
    texts = docs.where(in_training).count()
    totals = words.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "v")]).first()
    n, v = totals["n"] + texts, totals["v"] + (texts > 0)
    spelling = words.where("block = -1")
    found = saved(add_up(spelling.groupBy("part").applyInArrow(ask_letters(parts), ASKED), paths), "letters")
    with shuffles_dropped(docs.sparkSession):
        mixer = train(spelling, found)

    def answer(rows: pa.Table, found: pa.Table) -> pa.Table:
        """What the part knows of its words, in one row for each block that asked."""
        words, numbers = words_of(rows)
        letters = letters_of(words)
        scores = np.zeros(len(letters.data))
        for part, bits in answered(letters, found, np.arange(len(scores))):
            ones = mixer.chances(bits.odds, bits.gates)
            scores[part] = np.log10(np.where(bits.sent, ones, 1 - ones)).reshape(-1, 8).sum(axis=1)
        about = np.stack([np.bincount(letters.word, scores[letters.path], len(words)), numbers[1], numbers[0]])
        asking = rows.filter(pc.not_equal(rows.column("block"), -1))
        return pa.table(
            {
                "block": asking.column("block"),
                "bucket": pa.array([-1] * len(asking), pa.int32()),
                "ranks": asking.column("words"),
                "counts": pa.array(
                    [pack(about[:, unpack(codes.as_py(), np.int64)].ravel()) for codes in asking.column("numbers")], pa.binary()
                ),
            }
        )

    buckets = max(context.defaultParallelism, -(-n // RUNS_PER_BUCKET))
    bits = run_bits(2 * n)

    def ask_for_runs(rows: pa.Table) -> pa.Table:
        runs = runs_of(Texts(rows.column("packed")), bits)
        return ask_runs(runs, learnt_from(rows), rows.column("block")[0].as_py(), buckets)

    followed = saved(add_up(placed.groupBy("block").applyInArrow(ask_for_runs, ASKED), lambda keys, uses: uses[None]), "runs")

    answers = (
        words.groupBy("part")
        .cogroup(found.groupBy("block"))
        .applyInArrow(answer, ANSWER)
        .union(followed.select("block", "bucket", F.lit(None).cast("binary").alias("ranks"), "counts"))
    )

    def level(counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (n + 0.5 * (v + 1)))

    def fold(rows: pa.Table, found: pa.Table) -> pa.Table:
        block = RankedTexts(rows.column("packed"))
        about = np.zeros((ABOUT_WORD, len(block.hashes)))
        answered = found.sort_by("bucket").select(["bucket", "ranks", "counts"]).to_pylist()
        for one in answered:
            if one["bucket"] < 0:
                about[:, unpack(one["ranks"], np.int64)] = unpack(one["counts"], float).reshape(ABOUT_WORD, -1)
        spelt, counts, uses = about[:, block.codes]
        row = np.repeat(np.arange(len(rows)), block.counts)
        is_token = counts >= 0

        def add(amounts: np.ndarray) -> np.ndarray:
            return np.bincount(row, amounts, len(rows))

        own = learnt_from(rows)
        runs = runs_of(block, bits)
        followers = counts_of([one["counts"] for one in answered if one["bucket"] >= 0], 1)[0][distinct_hashes(runs.keys)[1]]
        uses = np.insert(uses, np.cumsum(block.counts) - block.counts, texts)
        return pa.table(
            {
                "id": rows.column("id"),
                "held_out": ~own,
                "n_tokens": add(is_token).astype(np.int64) + 1,
                "n_known": add(counts > 0).astype(np.int64) + int(texts > 0),
                "train_tokens": np.full(len(rows), n, np.int64),
                "base_score": add(np.where(is_token, level(np.maximum(counts, 0)), 0)) + level(np.array(texts)),
                "scores": list(run_scores(runs, uses, followers, spelt, own.astype(np.float32))),
            }
        )

    schema = (
        "id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, scores array<double>"
    )
    scored = saved(placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(fold, schema), "scored")
    # Texts that were learnt from are scored without their own runs, and so show which pulls suit new texts.
    totals_of = [F.coalesce(F.sum(F.col("scores")[k]), F.lit(0.0)) for k in range(len(PULLS))]
    sums = scored.where("not held_out").agg(*totals_of).first()
    best = max(range(len(PULLS)), key=lambda k: sums[k])
    return scored.select(
        F.col("id").alias(doc_id), "held_out", "n_tokens", "n_known", "train_tokens", "base_score",
        F.col("scores")[best].alias("score"),
    )
