"""Exact copies, collocations and spelling variants against plain Python, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pricefold.llm import context_counts, exact_copies, phrases, quotient_filter, spelling

draw = random.Random(5)
SYLLABLES = "ta ren lo mi shen ar du éto kal iss por ve".split()
# Invented words and texts.
WORDS = ["".join(draw.choices(SYLLABLES, k=draw.choice([1, 1, 2, 3, 4]))) for _ in range(60)]
ROWS = [
    (k, " ".join(draw.choices(WORDS, range(60, 0, -1), k=draw.randint(0, 60))).replace("ta ", "ta, "), draw.choice(["en", "fr", None]))
    for k in range(300)
]
ROWS += [(300 + k, draw.choice([" ", "\n", "\t\r\n", "  "]).join("One text with many copies".split()), "en") for k in range(40)]
ROWS += [(7, None, None), (None, "", "en"), (None, "alone", "fr"), (400, "x" * 50_000 + "A.B;\x0bc", "und"), (5, ROWS[5][1], "en"), (5, ROWS[5][1], "en")]
ROWS += [(500, "wörterbücher \xa0 × ÷÷÷÷÷÷÷ abcdefg abcdefg abcdefh a\x85b", "de"), (501, "ABCDEFG Abcdefgh", "de")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*row, "clash", 1) for row in ROWS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, word string, print int").repartition(5).cache()


def test_filters_merge_without_loss():
    values = np.array(draw.choices([*range(40), *(draw.getrandbits(60) for _ in range(3000))], k=9000), np.uint64)
    for top, common in ((0, 0), (0, 4), (5, 4)):
        prints = values | np.uint64(top << (64 - common) if common else 0)
        opened = [
            quotient_filter.unpack(quotient_filter.pack(*np.unique(part, return_counts=True), common), top, common)
            for part in (prints[:1], prints[1:700], prints[700:])
        ]
        merged = quotient_filter.merge(opened)
        for got, expected in zip(merged, np.unique(prints, return_counts=True)):
            assert np.array_equal(got, expected)


def test_exact_copies_match_plain_python(docs):
    groups = defaultdict(list)
    for doc_id, text, _ in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update((i, keep, len(ids), i == keep, digest) for i in ids)
    assert Counter(map(tuple, exact_copies.exact_copies(docs).collect())) == expected


def test_texts_with_one_fingerprint_stay_apart(docs, monkeypatch):
    """With every fingerprint reported as repeated, only the comparison of texts is left to join them."""
    usual = {tuple(row) for row in exact_copies.exact_copies(docs).collect()}
    monkeypatch.setattr(exact_copies, "repeated_prints", lambda prints, n: prints.select("print").distinct())
    assert {tuple(row) for row in exact_copies.exact_copies(docs).collect()} == usual


def expected_collocations(rows, min_uses, top):
    uses, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                uses[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    for lang, counts in uses.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_uses}
        inside = {q[i:j] for q in frequent for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and counts[q[i:j]] <= counts[q]}
        ranked = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * counts[p] * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -counts[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n[lang], -score


@pytest.mark.parametrize("shard_bytes", [3000, 1 << 20])
@pytest.mark.parametrize("min_uses, top", [(2, 2000), (12, 25)])
def test_collocations_match_plain_python(docs, monkeypatch, shard_bytes, min_uses, top):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    found = phrases.collocations(docs, min_uses, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected_collocations(ROWS, min_uses, top))


def test_long_phrases_are_listed_only_where_their_pairs_are_frequent():
    # A shard that is a small part of its corpus, where any phrase may be frequent.
    text = " ".join(draw.choices(WORDS, k=5000))
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "total": [10**9], "text": [text]})

    def sizes(lengths, marks):
        rows = pa.Table.from_batches(phrases.list_runs([batch], lengths, marks, 100, 3))
        return sum(len(context_counts.unpack(k.as_py(), np.int64)) for k in rows.column("keys"))

    words = text.split()
    runs = {n: {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} for n in range(1, 6)}
    none = np.zeros(phrases.MARKS // 64, np.uint64)
    assert sizes((1, 2), none) == len(runs[1]) + len(runs[2])
    assert sizes((3, 4, 5), none) == 0
    assert sizes((3, 4, 5), ~none) == sum(len(runs[n]) for n in (3, 4, 5))


def test_scores_are_exact_beyond_64_bits(spark):
    numbers = [tuple(draw.randint(10**11, 10**16) for _ in range(4)) for _ in range(200)]
    numbers = [(min(a, left, right), n, left, right) for a, n, left, right in numbers]
    rows = spark.createDataFrame(numbers, "a bigint, n bigint, l bigint, r bigint")
    got = rows.select("*", phrases.association(rows.a, rows.n, rows.l, rows.r)).collect()
    assert all(score == 1000 * a * n // (left * right) for a, n, left, right, score in got)


def expected_variants(rows, ratio=10):
    uses = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            number = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if number % 31 == 0:
                run = run[: number % len(run)] + run[number % len(run) + 1 :]
            uses[run] += 1
    words = {w: n for w, n in uses.items() if len(w) >= 7 and n > 1}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(a) + 1 == len(b) and any(a == b[:k] + b[k + 1 :] for k in range(len(b)))

    around = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, words[w], len(around[w]), words.get(form[w])


def edits(word, count):
    for _ in range(count):
        k = draw.randrange(len(word))
        yield draw.choice([word[:k] + word[k + 1 :], word[:k] + draw.choice("etqzé") + word[k + draw.choice([0, 1]) :]])


def test_spelling_variants_match_plain_python(spark, docs, monkeypatch):
    base = ["retention", "retnetion", "aaaaaaaa", "élévations", "x" * 3000]
    words = [*base, *(e for word in base for e in edits(word, 12))]
    words += [e for word in words[:20] for e in edits(word, 2) if len(word) < 100]
    rows = [(k, " ".join([word] * draw.choice([1, 2, 3, 25, 300])), None) for k, word in enumerate(words)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    table = docs.select("doc_id", "text", "lang").union(made)
    expected = sorted(expected_variants([*ROWS, *rows]), key=repr)
    assert sum(form is not None for _, form, *_ in expected) > 10
    assert sorted(map(tuple, spelling.spelling_variants(table).collect()), key=repr) == expected
    # The same with few words to a subtree and short steps.
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", 20)
    monkeypatch.setattr(spelling, "AT_ONCE", 50)
    assert sorted(map(tuple, spelling.spelling_variants(table).collect()), key=repr) == expected


def test_forms_are_followed_to_the_last(spark):
    forms = spark.createDataFrame([(chr(97 + k), chr(98 + k)) for k in range(9)], "word string, form string")
    assert {tuple(row) for row in spelling.roots_of(forms).collect()} == {(chr(97 + k), "j") for k in range(9)}


def test_no_rows_give_no_rows(docs):
    nothing = docs.where("doc_id < 0")
    for found in (exact_copies.exact_copies(nothing), phrases.collocations(nothing), spelling.spelling_variants(nothing)):
        assert found.collect() == []
