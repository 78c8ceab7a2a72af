"""Byte-level BPE over a corpus: encode by a table of distinct words, decode by a table of pieces."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pricefold.llm.word_table import (
    Block,
    count_blocks,
    fold_packs,
    pack_values,
    packs_asked,
    place,
    unpack_values,
)

# White space as the tokenizer's split pattern has it.  A token never goes on from
# other characters into white space, so texts can be cut before each run of it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
ASCII_WORD = re.compile(rb"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")
# White space beyond ASCII, in UTF-8; few texts have any.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80")


def split_before_space(text: bytes) -> list[bytes]:
    """Words with the white space before them; encoded apart, they give the text's tokens."""
    if WIDE_SPACE.search(text):
        return [word.encode() for word in WORD.findall(text.decode())]
    return ASCII_WORD.findall(text)


def piece_bytes(tokenizer: dict) -> list[bytes]:
    """The bytes of each token id.

    A vocabulary of this kind writes printable Latin-1 bytes as themselves and the
    others, in order, as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}
    entries = tokenizer["model"]["vocab"] | {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    pieces = [b""] * (max(entries.values()) + 1)
    for piece, number in entries.items():
        pieces[number] = bytes(byte_of[c] for c in piece)
    return pieces


# Texts that are in memory together.
BLOCK_BYTES = 16 * 1024 * 1024
# The same where the ids and decoded texts of a block are held too, to be returned.
RESULT_BLOCK_BYTES = 4 * 1024 * 1024
# Words whose ids are in memory together.
WORDS_AT_ONCE = 250_000
# Encoded words that a task remembers at most.
REMEMBERED_WORDS = 500_000
# Tasks that encode words, at most; beyond that, packs share a task.
ENCODING_TASKS = 20_000


def sliced(values: pa.Array, ends: np.ndarray) -> list[memoryview]:
    """The joined bytes of the values up to each end, from the one before."""
    if not len(values):
        return [memoryview(b"")] * len(ends)
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = memoryview(values.buffers()[2]) if values.buffers()[2] else memoryview(b"")
    places = offsets[np.concatenate([[0], ends])]
    return [data[a:b] for a, b in zip(places[:-1], places[1:])]


def encoded_packs(asked: DataFrame, tokenizer: str, packs: int) -> DataFrame:
    """``pack, block, answers``: the ids of all asked words; each distinct word is encoded once.

    The rows of a pack are read one after another, so no task holds them together.
    """
    shared = asked.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Tokenizer.from_str(shared.value)
        encoder.no_truncation()
        encoder.no_padding()
        known: dict[bytes, bytes] = {}
        current = None
        for batch in batches:
            for pack, block, packed in zip(*batch.to_pydict().values()):
                if pack != current or len(known) > REMEMBERED_WORDS:
                    known, current = {}, pack
                words = unpack_values(packed)
                new = [word for word in words if word not in known]
                found = encoder.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
                known.update((word, np.array(one.ids, np.int32).tobytes()) for word, one in zip(new, found))
                answers = pack_values([known[word] for word in words])
                yield pa.RecordBatch.from_pydict(
                    {"pack": pa.array([pack], pa.int32()), "block": pa.array([block], pa.int32()), "answers": [answers]}
                )

    together = asked.repartition(min(packs, ENCODING_TASKS), "pack").sortWithinPartitions("pack")
    return together.mapInArrow(encode, "pack int, block int, answers binary")


def encode_and_decode(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids, decoded``: the token ids of every text and the text made of them again.

    ``ids`` are those the tokenizers library gives for the whole text without
    added special tokens; special strings in a text become their tokens.  A null
    text counts as empty and has no ids.  Repeated rows are each returned.
    """
    return tokenized(docs, tokenizer_file, doc_id, text, digests=False)


def token_digests(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: the same as digests, to compare corpora by."""
    return tokenized(docs, tokenizer_file, doc_id, text, digests=True)


def tokenized(docs: DataFrame, tokenizer_file: str, doc_id: str, text: str, digests: bool) -> DataFrame:
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    pieces = docs.sparkSession.sparkContext.broadcast(piece_bytes(json.loads(content)))
    block_bytes = BLOCK_BYTES if digests else RESULT_BLOCK_BYTES
    placed = place(docs, doc_id, text, block_bytes)
    packs = count_blocks(docs, text, block_bytes)
    answers = encoded_packs(packs_asked(placed, split_before_space, packs), content, packs)

    numbers = pa.array([b"%d," % k for k in range(len(pieces.value))], pa.large_binary()) if digests else None

    def join(found: pa.Array, codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[memoryview]]:
        """Ids of some texts in a row, where each text ends, and the bytes each decodes to."""
        joined = found.take(pa.array(codes))
        ids = np.frombuffer(b"".join(sliced(joined, np.array([len(joined)]))), np.int32)
        lengths = np.diff(np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1]) // 4
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)]
        return ids, ends, sliced(pa.array(pieces.value, pa.large_binary()).take(pa.array(ids)), ends)

    def fold(rows: pa.Table, block: Block, found: pa.Array) -> pa.Table:
        found = found.cast(pa.large_binary())
        ends = np.cumsum(block.counts)
        sizes, listed, decoded = [], [], []
        # A part of the block at a time, to hold its ids in memory but once.
        cuts = np.searchsorted(ends, range(WORDS_AT_ONCE, int(ends[-1]), WORDS_AT_ONCE)).tolist()
        cuts = sorted({0, *cuts, len(ends)})
        for first, last in zip(cuts[:-1], cuts[1:]):
            codes = block.codes[ends[first] - block.counts[first] : ends[last - 1]]
            ids, stops, texts = join(found, codes, block.counts[first:last])
            sizes.append(np.diff(stops, prepend=0))
            if digests:
                listed += [hashlib.sha256(t[:-1]).hexdigest() for t in sliced(numbers.take(pa.array(ids)), stops)]
                decoded += [hashlib.sha256(t).hexdigest() for t in texts]
            else:
                listed += np.split(ids, stops[:-1])
                decoded += [bytes(t).decode("utf-8", "replace") for t in texts]
        ids = pa.array(listed, pa.string() if digests else pa.list_(pa.int32()))
        columns = {"id": rows.column("id"), "n": np.concatenate(sizes), "ids": ids, "decoded": pa.array(decoded, pa.string())}
        return pa.table(columns if digests else {k: v for k, v in columns.items() if k != "n"})

    schema = "id bigint, n bigint, ids string, decoded string" if digests else "id bigint, ids array<int>, decoded string"
    result = fold_packs(placed, answers, split_before_space, packs, fold, schema)
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] if digests else ["doc_id", "ids", "decoded"]
    return result.toDF(doc_id, *names[1:])
