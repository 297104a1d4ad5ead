"""Estimate from the corpus how much each term discloses about protected entities, using built-in Spark expressions.

    disclosure of the entity c by the term t = PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

where p(c) is the probability that a term occurs near c. Disclosure is 1 if t occurs only near c. "Near" is evaluated
independently in two scopes: within a few terms of c, and anywhere in a text containing c. See Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization", 2016.

A rare term trivially co-occurs only with the entities of its one text, so a term needs *witnesses*: several texts that
contain it near the entity and are not near-duplicates. At document scope, joining a text's entities to its terms would
be quadratic, so three lossless reductions run first. Terms whose upper bound on disclosure is too low are pruned.
Entities that occur in the same texts are grouped into one *circle*, and terms with the same counts in all of those
texts are grouped into one *profile*.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    log,
    lower,
    max_by,
    regexp_extract_all,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from hopgraph.llm.documents import materialise_table
from hopgraph.operators.skew import (
    fan_out_join,
    prepare_join_side,
    aggregate_for_skew_join,
)
from hopgraph.scratch import materialize_and_count, release

TERM_PATTERN = r"\p{L}[\p{L}\p{M}]*+"
# A term is generalised to its prefix class: all terms that share a prefix of this length.
PREFIX_LETTERS = 3
REDACTION_PLACEHOLDER = "[REMOVED]"
# A text is a witness if at least this fraction of its term trigrams are novel.
MIN_NOVELTY = 0.5
_PREFIX_CLASS_MARKER = "…"


def extract_terms(text: Column) -> Column:
    """Extract the terms of a text, in order."""
    return regexp_extract_all(text, lit(TERM_PATTERN), 0)


def find_disclosive_terms(
    texts: DataFrame,
    masked_text: Column,
    mentions: DataFrame,
    max_disclosure: float,
    min_texts: int,
) -> DataFrame:
    """Return `(term, replacement)` for lower-case terms above `max_disclosure` with at least `min_texts` witnesses.

    `texts` has columns `doc` and `text`, and `masked_text` is that text with entities masked. `mentions` has `doc`,
    `entity` and the `context` terms. Every occurrence counts towards the probabilities, even in non-witness texts.
    """
    occurrences = texts.select(explode(extract_terms(col("text"))).alias("term"))
    counts = occurrences.groupBy(lower("term").alias("term")).agg(count("*").alias("n"))
    totals = materialise_table(
        _explode_concepts(counts).groupBy("concept").agg(F.sum("n").alias("n_anywhere"))
    )
    n_all = (
        totals.filter(col("concept").endswith(_PREFIX_CLASS_MARKER))
        .agg(F.sum("n_anywhere"))
        .first()[0]
        or 0
    )
    filter_disclosive = partial(
        _filter_disclosive_pairs, n_all, max_disclosure, min_texts
    )

    entity_docs = _find_supported_entities(texts, masked_text, mentions, min_texts)
    unsafe = _find_unsafe_context_concepts(
        mentions, entity_docs, totals, filter_disclosive
    )
    unsafe = _add_unsafe_document_concepts(
        unsafe, texts, masked_text, entity_docs, totals, filter_disclosive
    )
    terms = unsafe.filter(~col("concept").endswith(_PREFIX_CLASS_MARKER)).toDF("term")
    terms = terms.join(unsafe, _generalise_term(col("term")) == col("concept"), "left")
    can_generalise = col("concept").isNull() & (length("term") > PREFIX_LETTERS)
    replacement = when(can_generalise, _generalise_term(col("term"))).otherwise(
        REDACTION_PLACEHOLDER
    )
    result = materialise_table(terms.select("term", replacement.alias("replacement")))
    release(totals, entity_docs, unsafe)
    return result


def _filter_disclosive_pairs(
    n_all: int, max_disclosure: float, min_texts: int, pairs: DataFrame
) -> DataFrame:
    """Return the `pairs` that exceed the disclosure threshold.

    The filter is monotonic: raising `n_together` or `n_witnesses`, or lowering `n_near`, never excludes a pair.
    """
    information = -log(least(try_divide("n_near", lit(n_all)), lit(1.0)))
    mutual_information = (
        log(least(col("n_together") / col("n_anywhere"), lit(1.0))) + information
    )
    return pairs.filter(
        (col("n_witnesses") >= min_texts)
        & (mutual_information > max_disclosure * information)
    )


def _generalise_term(term: Column) -> Column:
    return concat(left(term, lit(PREFIX_LETTERS)), lit(_PREFIX_CLASS_MARKER))


def _explode_concepts(df: DataFrame) -> DataFrame:
    """Explode each row into two, with `concept` set to its `term` and to the term's prefix class."""
    return df.withColumn(
        "concept", explode(array("term", _generalise_term(col("term"))))
    )


def _find_supported_entities(
    texts: DataFrame, masked_text: Column, mentions: DataFrame, min_texts: int
) -> DataFrame:
    """Materialise `(entity, circle, version, is_witness)` for each text of the entities with `min_texts` witnesses."""
    entity_docs = mentions.groupBy("entity", "doc.version").agg(
        F.min("doc.rank").alias("rank")
    )
    recurring = aggregate_for_skew_join(entity_docs, "entity", "count(*) AS n").filter(
        col("n") >= min_texts
    )
    recurring = materialise_table(entity_docs.join(recurring, "entity"))
    # Propagate anchors one hop through shared entities, so a copy with its anchor entity edited out still gets it.
    anchors = recurring.join(
        aggregate_for_skew_join(recurring, "version", "min(entity) AS anchor"),
        "version",
    )
    anchors = recurring.join(
        aggregate_for_skew_join(anchors, "entity", "min(anchor) AS anchor"), "entity"
    )
    doc_anchors, n_docs = materialize_and_count(
        anchors.groupBy("version", "rank").agg(F.min("anchor").alias("anchor"))
    )
    keys = prepare_join_side(
        doc_anchors.selectExpr("struct(rank, version) AS doc", "anchor"), n_docs
    )
    witnesses = materialise_table(
        _select_independent_texts(
            texts.join(keys, "doc").withColumn("text", masked_text)
        )
    )
    flagged = recurring.join(witnesses, "version", "left").fillna(False, ["is_witness"])
    agg_exprs = (
        "bit_xor(xxhash64(version)) AS circle",
        "count_if(is_witness) AS n_witnesses",
    )
    flagged = flagged.join(
        aggregate_for_skew_join(flagged, "entity", *agg_exprs).filter(
            col("n_witnesses") >= min_texts
        ),
        "entity",
    )
    result = materialise_table(
        flagged.select("entity", "circle", "version", "is_witness")
    )
    release(recurring, doc_anchors, keys, witnesses)
    return result


def _select_independent_texts(texts: DataFrame) -> DataFrame:
    """Return `(version, is_witness)` for the `texts` that are not near-duplicates.

    The blocking key is `anchor`, a recurring entity chosen by hash. Within a block, a trigram is novel only in the
    longest text that contains it. This keeps one text per near-duplicate cluster without pairwise comparisons.
    """
    terms = texts.select(
        "doc.version", "anchor", extract_terms(lower("text")).alias("terms")
    )
    trigram_hash = "xxhash64(anchor, get(terms, start), get(terms, start + 1), get(terms, start + 2))"
    trigrams = f"array_distinct(transform(sequence(0, greatest(size(terms) - 3, 0)), start -> {trigram_hash})) AS runs"
    precedence = "shiftleft(greatest(size(terms) - 2L, 1), 32) + shiftrightunsigned(version, 32) AS precedence"
    return (
        terms.selectExpr("version", precedence, trigrams)
        .selectExpr("version", "precedence", "explode_outer(runs) AS run")
        .groupBy("run")
        .agg(
            max_by("version", "precedence").alias("version"),
            expr("shiftright(max(precedence), 32) AS n_runs"),
        )
        .groupBy("version", "n_runs")
        .count()
        .filter(col("count") / col("n_runs") >= MIN_NOVELTY)
        .selectExpr("version", "true AS is_witness")
    )


def _find_unsafe_context_concepts(
    mentions: DataFrame,
    entity_docs: DataFrame,
    totals: DataFrame,
    filter_disclosive: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the concepts that exceed the disclosure threshold in the context windows of an entity's mentions."""
    contexts = mentions.select("entity", "doc.version", "context").join(
        entity_docs, ["entity", "version"]
    )
    sizes = aggregate_for_skew_join(contexts, "entity", "sum(size(context)) AS n_near")
    contexts = _explode_concepts(
        contexts.withColumn("term", explode("context")).withColumn(
            "term", lower("term")
        )
    )
    pairs = contexts.groupBy("entity", "concept").agg(
        count("*").alias("n_together"),
        expr("count(DISTINCT if(is_witness, version, NULL)) AS n_witnesses"),
    )
    return filter_disclosive(
        pairs.join(sizes, "entity").join(totals, "concept")
    ).select("concept")


def _add_unsafe_document_concepts(
    unsafe: DataFrame,
    texts: DataFrame,
    masked_text: Column,
    entity_docs: DataFrame,
    totals: DataFrame,
    filter_disclosive: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Materialise the distinct union of `unsafe` and the concepts that exceed the threshold at document scope."""
    members, n_members = materialize_and_count(
        entity_docs.select("circle", "version", "is_witness").distinct()
    )
    doc_versions = prepare_join_side(
        members.select("version", "is_witness").distinct(), n_members
    )
    # Terms inside an entity are masked with it and disclose nothing. They count towards the text's size as null terms.
    terms = zip_with(
        extract_terms(masked_text),
        extract_terms(col("text")),
        lambda visible_term, _: visible_term,
    )
    occurrences = texts.withColumn("version", col("doc.version")).join(
        doc_versions, "version"
    )
    occurrences = occurrences.select(
        "version", "is_witness", explode(terms).alias("term")
    )
    term_counts = materialise_table(
        occurrences.groupBy(
            "version", "is_witness", lower("term").alias("term")
        ).count()
    )
    sizes = members.join(
        aggregate_for_skew_join(term_counts, "version", "sum(count) AS size"), "version"
    )
    entity_groups = materialise_table(
        members.join(
            aggregate_for_skew_join(sizes, "circle", "sum(size) AS n_near"), "circle"
        ).drop("is_witness")
    )

    concept_counts = _explode_concepts(term_counts.filter("term IS NOT NULL")).groupBy(
        "version", "is_witness", "concept"
    )
    concept_counts = concept_counts.agg(F.sum("count").alias("n")).join(
        aggregate_for_skew_join(entity_groups, "version", "min(n_near) AS n_near"),
        "version",
    )
    # Upper bound: assume all occurrences of a concept fall in the smallest entity group (`circle`) that contains it.
    agg_exprs = (
        "sum(n) AS n_together",
        "count_if(is_witness) AS n_witnesses",
        "min(n_near) AS n_near",
    )
    bounds = aggregate_for_skew_join(
        concept_counts, "concept", *agg_exprs, "bit_xor(xxhash64(version, n)) AS spread"
    ).join(totals, "concept")
    profile = xxhash64("spread", "n_anywhere").alias("profile")
    candidates = materialise_table(
        filter_disclosive(bounds).select("concept", "n_anywhere", profile)
    )
    profiles = (
        _explode_concepts(term_counts)
        .join(candidates, "concept")
        .groupBy(*candidates.columns, "version", "is_witness")
    )
    profiles = materialise_table(
        profiles.agg(F.sum("count").alias("n")).drop("concept").distinct()
    )

    pairs = fan_out_join(entity_groups, profiles, "version").groupBy(
        "circle", "profile", "n_anywhere"
    )
    unsafe_profiles = (
        filter_disclosive(pairs.agg(*map(expr, agg_exprs))).select("profile").distinct()
    )
    result = materialise_table(
        unsafe.union(
            candidates.join(unsafe_profiles, "profile").select("concept")
        ).distinct()
    )
    release(members, doc_versions, term_counts, entity_groups, candidates, profiles)
    return result
