"""Prepare raw documents for language-model training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps
with the columns of ``docs``; the last returns their tokens.  A runner writes each
result as Parquet and gives it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm import bpe, contamination, line_rules, near_duplicates, personal_data
from pricefold.llm.jobs import table, tokenizer_path


def spare_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until the documents have no such column."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with another text, and their length to match."""
    columns = {"text": text}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length(text).cast("long")
    return docs.withColumns(columns)


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that are no running text, and documents that consist of them."""
    quality = spare_name(docs, "quality")
    judged = line_rules.judge_lines(docs, into=quality).where(F.col(quality)["kept"])
    return with_text(judged, F.col(quality)["clean_text"]).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-copies."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = contamination.items_in(F.col("text"), table(spark, tables_dir, "benchmark"))
    leaks = spare_name(docs, "leaks")
    return docs.withColumn(leaks, F.size(found)).where(F.col(leaks) == 0).select(docs.columns)


def redact_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    text = spare_name(docs, "redacted")
    marked = docs.withColumn(text, personal_data.without_private(F.col("text")))
    return with_text(marked, F.col(text)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, and the text they decode to."""
    return bpe.encode_and_decode(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", clean_lines),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_private),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is saved in the checkpoint folder."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stage(spark, docs, tables_dir).checkpoint()
    return docs
