"""Exact token counts of whole texts, however long.

Texts of ordinary length are counted by their words, each distinct word encoded
once per task.  Huge texts are encoded in overlapping chunks with offsets.  Two
chunks are spliced where both start a token right after white space: this kind
of tokenizer drops white space and never joins across it, so from there on the
tokens do not depend on what stands before.  If an overlap has no such place, it
is widened until it has one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricefold.llm.bpe import SPACE

CHUNK, OVERLAP = 32_768, 256
REMEMBERED_WORDS = 1_000_000


def starts_of(encoder: Tokenizer, text: str, start: int, end: int) -> np.ndarray:
    """Where the tokens of text[start:end] start, counted from the start of the text."""
    offsets = encoder.encode(text[start:end], add_special_tokens=False).offsets
    return np.array([a for a, _ in offsets], np.int64) + start


def count_huge(encoder: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Token count of a text by overlapping chunks, at most a few of them in memory."""
    space = re.compile(f"[{SPACE}]")
    total, begin, end = 0, 0, min(chunk, len(text))
    starts = starts_of(encoder, text, begin, end)
    while end < len(text):
        width = overlap
        while True:
            again = max(begin, end - width)
            following = min(end + chunk, len(text))
            ahead = starts_of(encoder, text, again, following)
            common = np.intersect1d(starts, ahead)
            stable = [p for p in common.tolist() if p > again and space.match(text, p - 1)]
            if stable:
                splice = stable[len(stable) // 2]
                total += int((starts < splice).sum())
                starts = ahead[ahead >= splice]
                begin, end = splice, following
                break
            if again == begin:
                # One unbroken run since the last splice: go on with it as a longer chunk.
                starts, end = ahead, following
                break
            width *= 2
    return total + len(starts)


def counter(tokenizer: Broadcast, chunk: int) -> Callable[[pa.Array], pa.Array]:
    state: list = []

    def count(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if not state:
            encoder = Tokenizer.from_str(tokenizer.value)
            encoder.no_truncation()
            encoder.no_padding()
            state.extend([encoder, {}, re.compile(f"[^{SPACE}]+")])
        encoder, known, word = state
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        result = []
        for text in texts.to_pylist():
            if text is None or len(text) > chunk:
                result.append(count_huge(encoder, text, chunk) if text else 0)
                continue
            words = word.findall(text)
            new = [w for w in set(words) if w not in known]
            found = encoder.encode_batch_fast(new, add_special_tokens=False)
            known.update(zip(new, map(len, found)))
            result.append(sum(map(known.__getitem__, words)))
        return pa.array(result, pa.int64())

    return count


def count_tokens(text: Column, tokenizer_file: str, chunk: int = CHUNK) -> Column:
    """Number of tokens of a text column; a null or empty text has none.

    The file is a word-end BPE vocabulary of the tokenizers library.  No tokens
    are added; special strings inside a text count as one token each.
    """
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = SparkContext.getOrCreate().broadcast(content)
    return F.arrow_udf(counter(shared, chunk), "bigint").asNondeterministic()(text)
