"""Line-first text cleaning with built-in Spark functions only.

Every line is judged by itself: navigation bars, symbol noise, shouting, long
runs without any punctuation and licence or cookie notices fail.  Failed lines
are removed, and a document that loses too much of its text goes as a whole.
Nothing is shuffled; a document is judged where it is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
SEPARATORS = "[|»›•·]"
SENTENCE_MARKS = "[.,;:!?…。、，！？।؟]"
# Notices that sites repeat under their texts, in lower case.
NOTICES = (
    "all rights reserved|licensed under|under the (mit|apache|bsd|gnu)|terms of (use|service)"
    "|privacy policy|accept (all )?cookies|uses cookies"
)
WINDOW = 8


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def count_of(text: Column, pattern: str) -> Column:
    """How often ``pattern`` matches in the text."""
    return F.regexp_count(text, F.lit(pattern))


def repeated_words(words: Column) -> Column:
    """Words inside runs of eight words that the text has twice or more, first run included."""

    def covered(starts: Column) -> Column:
        step = F.aggregate(
            starts,
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total")),
            lambda acc, at: F.struct(
                at.alias("last"), (acc["total"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("total")
            ),
        )
        return step["total"]

    def repeated_starts(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda run, k: (F.get(ordered, k - 1)["hash"] == run["hash"])
            | (F.get(ordered, k + 1)["hash"] == run["hash"]),
        )
        return F.array_sort(F.transform(twice, lambda run: run["at"]))

    def count(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(
            bind(ordered, lambda o: covered(repeated_starts(o)))
        )

    def doubled(hashes: Column, width: int) -> Column:
        return bind(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + width))))

    # The hash of a run is made of those of its halves: one, two, four, then eight words.
    runs = F.transform(words, lambda word: F.xxhash64(word))
    for width in (1, 2, 4):
        runs = doubled(runs, width)
    return F.when(F.size(words) < WINDOW, 0).otherwise(
        bind(F.slice(runs, F.lit(1), F.size(words) - (WINDOW - 1)), count)
    )


def line_passes(line: Column) -> Column:
    """Whether a line reads like running text; a line without words passes."""

    def rules(n: Column) -> Column:
        navigation = (n >= 4) & (count_of(line, SEPARATORS) * 5 > n)
        noise = count_of(line, SYMBOLS) * 8 > F.length(line)
        shouting = (n >= 4) & (count_of(line, "!") * 2 > n)
        unpunctuated = (n >= 20) & ~line.rlike(SENTENCE_MARKS)
        notice = (n <= 30) & F.lower(line).rlike(NOTICES)
        # One look for any of the marks spares most lines the three counts.
        marked = line.rlike("[!#*$%&<>|»›•·]") & (navigation | noise | shouting)
        return ~(marked | unpunctuated | notice)

    return bind(F.size(F.split(line, " ")), rules)


def judge_lines(docs: DataFrame, text: str = "text", into: str = "quality", max_lost: float = 0.5) -> DataFrame:
    """Add a struct column ``into`` with each document's measures, cleaned text and verdict.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one), ``n_repeat_words``, ``clean_text`` (the lines that
    pass), ``base_failed`` (under 20 words, or over 30 % of them in repeated
    runs) and ``kept``: not failed, and no more than ``max_lost`` of the
    characters removed.  A null text counts as empty and is not kept.  A column
    of the name ``into`` is replaced; all others and all rows stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(whole, "\n")
    filled = F.filter(lines, lambda line: line.rlike(WORD))
    measured = docs.withColumn(
        into,
        bind(
            F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.regexp_replace(whole, WHITE_SPACE, "")).cast("long").alias("word_chars"),
                count_of(whole, SYMBOLS).cast("long").alias("n_symbols"),
                bind(filled, lambda f: F.size(f) - F.size(F.array_distinct(f))).cast("long").alias("n_dup_lines"),
                repeated_words(words).cast("long").alias("n_repeat_words"),
                F.array_join(F.filter(lines, line_passes), "\n").alias("clean_text"),
                F.length(whole).alias("n_chars"),
            ),
        ),
    )

    def verdict(q: Column) -> Column:
        failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
        enough = F.length(q["clean_text"]) >= (1 - max_lost) * q["n_chars"]
        fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text"]
        return F.struct(
            *[q[f].alias(f) for f in fields], failed.alias("base_failed"), (~failed & enough).alias("kept")
        )

    return measured.withColumn(into, bind(F.col(into), verdict))
