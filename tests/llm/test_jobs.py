"""The ready-made corpus jobs and the preparation pipeline over a small folder of tables."""

from __future__ import annotations

import hashlib
import os
import random
import re

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricefold.llm import jobs, personal_data

draw = random.Random(8)


def prose(sentences: int) -> str:
    """Invented sentences."""
    words = [["".join(draw.choices("aeinorst", k=draw.randint(2, 8))) for _ in range(draw.randint(7, 14))] for _ in range(sentences)]
    return "\n".join(" ".join(line).capitalize() + "." for line in words)


CLEAN = {k: prose(12) for k in range(10)}
ITEM = " ".join(prose(3).split())
MAIL = "someone@example.org"
# Made-up documents: a near-copy, a benchmark item in running text, an address, junk and odd rows.
TEXTS = CLEAN | {
    20: CLEAN[0] + " Indeed.",
    21: f"{prose(5)}\n{ITEM}\n{prose(5)}",
    22: f"{prose(6)}\nPlease write to {MAIL} before the end of the month.\n{prose(6)}",
    23: "home | news | login\n" * 9,
    24: None,
    25: "",
    26: "call +1 (555) 010-9999, pay with 4539 1488 0343 6467, see 10.2.3.4 and 1.2.3.999 é\U0001F600 a@b.co",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    place = tmp_path_factory.mktemp("corpus")
    rows = [(k, text, None if k == 3 else "en", "made up", len(text or "")) for k, text in TEXTS.items()]
    rows.append(rows[1])
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.repartition(3).write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{place}/benchmark.parquet")
    return str(place)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_strict_spans_match_their_patterns(spark, folder):
    found = {r.doc_id: r for r in jobs.private_spans(spark, folder).collect()}
    text, last = TEXTS[26], found[26]
    values = [("email", "a@b.co"), ("ip", "10.2.3.4"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-9999")]
    spans = [f"{kind}:{text.index(value)}:{text.index(value) + len(value)}" for kind, value in values]
    assert (last.n_email, last.n_ip, last.n_card, last.n_phone) == (1, 1, 1, 1)
    assert last.base_sha256 == sha(",".join(spans)) and set(spans) <= set(last.spans.split(","))
    assert found[24].base_sha256 == found[25].base_sha256 == sha("") and found[24].n_email == 0


def test_tokens_match_the_library(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in jobs.bpe_round_trip(spark, folder).collect():
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert row.decoded_sha256 == sha(tokenizer.decode(ids, skip_special_tokens=False))
    counter = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in jobs.token_counts_of(spark, folder).collect():
        text = TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(counter.encode(text, add_special_tokens=False).ids))
        assert row.over_limit == (row.n_tokens > 2048)


def test_symbols_and_copies_are_counted(spark, folder):
    for row in jobs.text_quality(spark, folder).collect():
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", TEXTS[row.doc_id] or ""))
    copies = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in jobs.text_copies(spark, folder).collect()}
    assert copies[24] == (24, 2, True) and copies[25] == (24, 2, False) and copies[1] == (1, 2, True)


def test_pipeline_keeps_clean_documents_and_acts_on_the_others(spark, folder):
    docs = jobs.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).checkpoint()
        assert after.columns == docs.columns, name
        docs = after
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert CLEAN.keys() <= texts.keys() and all(texts[k] == CLEAN[k] for k in CLEAN)
    assert not {20, 21, 23} & texts.keys()
    assert 22 in texts and MAIL not in texts[22]
    tokens = {r.doc_id: r.decoded for r in corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()}
    assert tokens == texts


def test_private_data_is_redacted_by_one_python_worker_a_task(spark, folder, capsys):
    docs = jobs.table(spark, folder, "documents").select("doc_id", "text")
    clean = corpus_pipeline.redact_private(spark, docs, folder)
    clean.explain()
    assert len(re.findall(r"ArrowEvalPython \[", capsys.readouterr().out)) == 1
    marked = docs.withColumn("found", personal_data.find_private(F.col("text")))
    expected = marked.select("doc_id", personal_data.redacted(F.col("text"), F.col("found")))
    assert sorted(clean.collect(), key=str) == sorted(expected.collect(), key=str)
