"""Ready-made corpus jobs over a folder of tables; each is ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm import (
    bpe,
    contamination,
    context_mixing,
    exact_copies,
    grading,
    line_rules,
    near_duplicates,
    page_text,
    personal_data,
    phrases,
    shards,
    spelling,
    token_counts,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the line rules for every document."""
    judged = line_rules.judge_lines(table(spark, tables_dir, "documents"))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *[f"quality.{f}" for f in fields])


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the part of its shingles that is there."""
    found = contamination.items_in(F.col("text"), table(spark, tables_dir, "benchmark"))
    leaks = table(spark, tables_dir, "documents").select("doc_id", F.explode(found).alias("leak"))
    return leaks.select("doc_id", "leak.*", (F.col("leak.n_found") / F.col("leak.n_shingles")).alias("containment"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-copies among the documents, by two-word shingles."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), width=2)


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and secrets in every document: counts and a digest of the strict formats, all spans."""
    docs = table(spark, tables_dir, "documents").select("doc_id", personal_data.find_private(F.col("text")).alias("found"))
    strict = F.filter("found", lambda span: span["strict"])
    kinds = F.transform(strict, lambda span: span["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    ]
    digest = F.sha2(personal_data.span_list(strict), 256).alias("base_sha256")
    return docs.select("doc_id", *counts, digest, personal_data.span_list(F.col("found")).alias("spans"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return bpe.token_digests(table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def token_counts_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), tokenizer_path("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    dealt = shards.shard(table(spark, tables_dir, "documents"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 of low quality, 2 good; good ones are kept."""
    docs = table(spark, tables_dir, "documents")
    grade = F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality"))
    model = grading.train(docs, table(spark, tables_dir, "labels").select("doc_id", grade.alias("grade")), grades=3)
    graded = docs.select("doc_id", grading.tail_chances(F.col("text"), model, docs).alias("tails"))
    low, good = F.col("tails")[0], F.col("tails")[1]
    return graded.select(
        "doc_id", (low + good).alias("expected_grade"), low.alias("p_not_toxic"), good.alias("p_good"), (good >= 0.5).alias("kept")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", page_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model learnt from four fifths of them."""
    return context_mixing.score_texts(table(spark, tables_dir, "documents"))


def text_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies of others, and which of them stay."""
    return exact_copies.exact_copies(table(spark, tables_dir, "documents"))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2000 collocations of each language among the documents."""
    return phrases.collocations(table(spark, tables_dir, "documents"))


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of the documents."""
    return spelling.spelling_variants(table(spark, tables_dir, "documents"))
