"""Corpus operators exposed as named queries. Each takes a Spark session and a directory of Parquet tables."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from hopgraph.llm.bpe import BytePairCodec
from hopgraph.llm.decontamination import find_contamination, flag_contamination
from hopgraph.llm.extraction import fit_block_labeller
from hopgraph.llm.language import fit_language_identifier
from hopgraph.llm.pii import ENTITY_KINDS, DISCLOSIVE_TERM_KIND, sanitise
from hopgraph.llm.quality_model import fit_quality_model
from hopgraph.llm.quality_rules import BASE_RULES, apply_quality_rules
from hopgraph.llm.resampling import fit_importance_weights
from hopgraph.llm.simhash import near_duplicate_groups
from hopgraph.llm.suffix_dedup import remove_repeated_bytes
from hopgraph.llm.unit_dedup import remove_repeated_units
from hopgraph.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_filter
from hopgraph.llm.whitening import fit_whitening

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the codec from `TOKENIZER_FILE` in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return BytePairCodec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = load_table(spark, data_dir, "pages")
    extracted = (
        fit_block_labeller(pages)
        .extract(pages)
        .withColumn("n_chars", length("text").cast("long"))
    )
    return extracted.select(
        "page_id", "url", "text", "n_chars", "n_blocks", "n_main_blocks"
    )


def pii_sanitisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans and counts of PII and disclosive terms in each document."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return sanitise(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name) for kind in ENTITY_KINDS),
        sha2(
            format_spans(
                F.filter("spans", lambda span: span.kind != DISCLOSIVE_TERM_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(DISCLOSIVE_TERM_KIND),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        load_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds is excluded from training and flagged as `held_out`."""
    docs = load_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions = fit_language_identifier(docs.filter("NOT held_out")).identify(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality. One of five folds is excluded from training and flagged as `held_out`."""
    docs = load_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    model = fit_quality_model(
        docs.filter("NOT held_out"), load_table(spark, data_dir, "labels")
    )
    return model.classify(docs, threshold=0.3).select(
        "doc_id", "held_out", "score", "predicted"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = apply_quality_rules(load_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id",
        *count_columns,
        base_failed,
        "kept",
        array_join("failed_rules", ",").alias("failed"),
    )


TEXT_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER own || ' ' || lead(word, 2) OVER own AS words
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE words IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and sentences seen earlier in the corpus, returning the remaining text and the removed spans.

    `spared_spans` lists the duplicate fragments inside otherwise new lines, which are retained.
    """
    spans_sql_template = "array_join(transform({0}, span -> concat(span.start, ':', span.end)), ',') AS {0}"
    return remove_repeated_units(load_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        spans_sql_template.format("removed_spans"),
        "kept_text AS text",
        spans_sql_template.format("spared_spans"),
    )


def bpe_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = load_codec().encode_and_decode(load_table(spark, data_dir, "documents"))
    digests = (
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return encoded.selectExpr("doc_id", "n_tokens", *digests)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs = load_table(spark, data_dir, "documents")
    flagged = flag_contamination(
        docs, find_contamination(docs, load_table(spark, data_dir, "benchmark"))
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "coverage",
        "reparameterised",
        "n_weak_items",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes of each document covered by 50-byte substrings of earlier documents, and hash the remainder."""
    return remove_repeated_bytes(
        load_table(spark, data_dir, "documents"), min_length=50
    ).selectExpr(
        "doc_id",
        "length(kept_bytes) + n_removed AS n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to models trained on the URLs that match a rule."""
    pages = load_table(spark, data_dir, "pages")
    results = fit_url_filter(pages, URL_RULES).judge(pages)
    return results.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_chance"
    )


URL_RULE_MATCHES_SQL = """
WITH rules(host, path) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
located AS (
    SELECT page_id, if(contains(url, '://'), substr(url, strpos(url, '://') + 3), '') AS rest,
           split_part(split_part(rest, '#', 1), '?', 1) AS place, split_part(place, '/', 1) AS authority
    FROM pages
), parts AS (
    SELECT page_id, translate(authority, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           substr(place, length(authority) + 1) AS path
    FROM located
)
SELECT page_id, parts.host, parts.path, arg_max(rules.host || rules.path, length(rules.host || rules.path)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
GROUP BY ALL
"""


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 16 whitened components of each finite embedding, after quantising it down to multiples of 1/64.

    Quantised values are offset by one million. `deviation` is the exact squared distance between n times a vector and
    the sum of the n distinct vectors, or null on 64-bit overflow. Vectors with an entry that overflows are dropped.
    """
    quantise_sql = "transform(embedding, c -> if(abs(double(c)) < 1e17, floor(64 * double(c)) + 1000000, NULL)) AS x"
    vectors = load_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantise_sql
    )
    whitening = fit_whitening(vectors, n_components=16, column="x")
    n = lit(whitening.centre.n).cast("long")
    # Split each sum into n * quotient + remainder, so intermediate values overflow 64 bits only if the result does.
    sum_parts = [
        divmod(int(total), whitening.centre.n) for total in whitening.centre.sums
    ]
    sums = lit([list(pair) for pair in sum_parts]).cast("array<array<long>>")
    diffs = zip_with(
        "x",
        sums,
        lambda x, pair: try_subtract(
            try_multiply(n, try_subtract(x, pair[0])), pair[1]
        ),
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    whitened = whitening.whiten(vectors, "x").select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(whitening.explained).cast("array<double>"), "pos").alias("explained"),
        lit(whitening.identity_error).alias("identity_error"),
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight with the benchmark as the target, and ranks for the sampled 5%."""
    docs = load_table(spark, data_dir, "documents")
    weights = fit_importance_weights(
        docs, load_table(spark, data_dir, "benchmark"), max_words=3, n_buckets=10_000
    )
    resampled = weights.resample(docs, Fraction(5, 100), min_words=20, seed=42)
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, where `of` is the number of folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
