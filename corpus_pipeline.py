"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the full output of
the previous stage. All stages except the last preserve the input columns. Null text is treated as empty, empty input
produces empty output, and duplicate rows are processed identically until the deduplication stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size, struct, when

from hopgraph.llm.decontamination import drop_contaminated, find_contamination
from hopgraph.llm.documents import materialise_table
from hopgraph.llm.language import fit_language_identifier
from hopgraph.llm.pii import sanitise
from hopgraph.llm.queries import load_table, load_codec
from hopgraph.llm.simhash import drop_near_duplicates
from hopgraph.scratch import release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on labelled documents, then drop documents with no matching language or no letters."""
    identified = fit_language_identifier(docs).identify(_wrap_rows(docs))
    return identified.filter("NOT rejected").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with an item from the `benchmark` table."""
    return drop_contaminated(
        docs, find_contamination(docs, load_table(spark, sf_dir, "benchmark"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, and recompute `n_chars` where the text changes."""
    is_changed = size("spans") > 0
    updates = {"text": col("sanitised_text"), "n_chars": length("sanitised_text")}
    # Blank the text inside the row struct so that only one copy goes through the join.
    wrapped = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    row = col("row").withField("text", col("text"))
    for name in updates.keys() & set(docs.columns):
        row = row.withField(name, when(is_changed, updates[name]).otherwise(row[name]))
    return sanitise(wrapped).select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and a SHA-256 digest of the decoded text to each document."""
    tokenized = load_codec().encode_and_decode(docs)
    return tokenized.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("pii_sanitisation", mask_personal_data),
    ("bpe_codec", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table, materialising each stage's output as Parquet in the shared directory."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialise_table(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `text` and pack all columns into a `row` struct, so operator output cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))
