"""Information-theoretic PII sanitisation using only built-in Spark expressions.

Regexes detect the protected *entities*: e-mail and IP addresses, card and phone numbers, and any supplied names.
Masking them is not enough if a nearby term discloses them. Corpus statistics identify such terms; see `disclosure`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    forall,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hopgraph.llm.disclosure import TERM_PATTERN, find_disclosive_terms, extract_terms
from hopgraph.llm.documents import (
    join_on_doc_key,
    doc_key,
    materialise_table,
    clean_utf8,
)
from hopgraph.operators.skew import prepare_join_side
from hopgraph.scratch import materialize_and_count, release

DISCLOSIVE_TERM_KIND = "term"


@dataclass(frozen=True)
class EntityKind:
    """An entity type, detected as the leftmost non-overlapping matches of `pattern` that pass `is_valid`."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(_extract_digits(match)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(match)).between(14, 19) & (checksum % 10 == 0)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


# Lookbehinds and possessive quantifiers don't change the matches. They keep time linear and stack depth constant.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    EntityKind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    EntityKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    EntityKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)


def sanitise(
    docs: DataFrame,
    protected_names: Collection[str] = (),
    max_disclosure: float = 0.95,
    context_size: int = 10,
    min_texts: int = 2,
) -> DataFrame:
    """Redact PII, adding `sanitised_text` and the replaced `spans` as `(kind, start, end, replacement)`.

    Each entity is masked with its kind, such as [EMAIL]. Co-occurrence is counted both within `context_size` terms on
    either side of the entity and over the full text of every document containing it. A term is disclosive if either
    count gives a disclosure above `max_disclosure` for some entity, supported by at least `min_texts` texts that are
    not duplicates or near duplicates. It is then replaced throughout the corpus: by its prefix if the terms sharing
    that prefix are safe as a class, otherwise by [REMOVED]. There is no cap on text length or entities per text.

    Offsets are code points in the original text, with exclusive ends. Spans are sorted by start, then in `ENTITY_KINDS`
    order; spans of different kinds may overlap. Text without spans is unchanged, and null text becomes empty.
    """
    kinds = [
        *ENTITY_KINDS,
        *([_build_name_kind(protected_names)] if protected_names else []),
    ]
    texts = docs.select(doc_key().alias("doc"), clean_utf8().alias("text"))
    candidates = texts if protected_names else texts.filter(col("text").rlike("[0-9@]"))
    mentions = materialise_table(_find_mentions(candidates, kinds, context_size))
    stripped_text = reduce(
        lambda text, kind: regexp_replace(text, kind.pattern, " "), kinds, col("text")
    )
    term_spans = _find_term_spans(
        texts,
        find_disclosive_terms(
            texts, stripped_text, mentions, max_disclosure, min_texts
        ),
    )

    kind_names = lit([*(kind.name for kind in kinds), DISCLOSIVE_TERM_KIND])
    entity_spans = mentions.selectExpr(
        "doc", "kind", "start", "end", "concat('[', upper(kind), ']') AS replacement"
    )
    spans = entity_spans.unionByName(term_spans).withColumn(
        "precedence", array_position(kind_names, col("kind"))
    )
    preceding_rows = (
        Window.partitionBy("doc")
        .orderBy("start", "precedence")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "covered", coalesce(F.max("end").over(preceding_rows), lit(0))
    )
    spans = spans.filter(
        (col("kind") != DISCLOSIVE_TERM_KIND) | (col("end") > col("covered"))
    )
    sorted_spans = sort_array(
        collect_list(
            struct("start", "precedence", "end", "kind", "replacement", "covered")
        )
    )

    spans_or_empty = coalesce("spans", array())
    output_spans = transform(
        spans_or_empty,
        lambda span: struct(
            *(span[x].alias(x) for x in entity_spans.drop("doc").columns)
        ),
    )
    sanitised_text = when(col("spans").isNull(), clean_utf8()).otherwise(
        _replace_spans(clean_utf8(), col("spans"))
    )
    spans_by_doc = spans.groupBy("doc").agg(sorted_spans.alias("spans"))
    return (
        join_on_doc_key(docs, spans_by_doc)
        .withColumn("sanitised_text", sanitised_text)
        .withColumn("spans", output_spans)
    )


def _build_name_kind(names: Collection[str]) -> EntityKind:
    alternation = (
        "|".join(
            re.escape(name) for name in sorted(names, key=len, reverse=True) if name
        )
        or "(?!)"
    )
    return EntityKind("name", rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})")


def _extract_matches(texts: DataFrame, kinds: Sequence[EntityKind]) -> DataFrame:
    """Return `(doc, kind, place, match, before, after)` per match, with the text up to adjacent matches of its kind."""
    matches_by_kind = [
        struct(
            lit(kind.name).alias("kind"),
            regexp_extract_all("text", lit(kind.pattern), 0).alias("match"),
            split("text", kind.pattern).alias("gaps"),
        )
        for kind in kinds
    ]
    before, after = (F.slice("gaps", start, size("match")) for start in (1, 2))
    exploded = posexplode(
        arrays_zip("match", before.alias("before"), after.alias("after"))
    ).alias("place", "found")
    return (
        texts.select("doc", inline(array(*matches_by_kind)))
        .select("doc", "kind", exploded)
        .select("*", "found.*")
    )


def _locate_matches(matches: DataFrame, *columns: Column) -> DataFrame:
    """Return `(doc, kind, start, end)` and `columns` per match, deduplicating matches from duplicate document rows.

    Each input row holds the match's `size` and its `gap` from the previous match of the same kind.
    """
    matches = matches.select("doc", "kind", "place", "size", "gap", *columns).distinct()
    end = F.sum(col("gap") + col("size")).over(
        Window.partitionBy("doc", "kind").orderBy("place")
    )
    return matches.withColumns({"start": end - col("size"), "end": end}).drop(
        "place", "size", "gap"
    )


def _find_mentions(
    texts: DataFrame, kinds: Sequence[EntityKind], context_size: int
) -> DataFrame:
    """Return `(doc, kind, start, end, entity, context)` per valid match. `entity` is hashed to avoid storing raw PII."""
    is_valid = coalesce(
        *(when(col("kind") == kind.name, kind.is_valid(col("match"))) for kind in kinds)
    )
    is_number = col("kind").isin("card", "phone")
    entity_hash = xxhash64(
        "kind", when(is_number, _extract_digits(col("match"))).otherwise(lower("match"))
    )
    terms_by_side = reverse(extract_terms(col("before"))), extract_terms(col("after"))
    context = when(
        is_valid, concat(*(F.slice(terms, 1, context_size) for terms in terms_by_side))
    )
    matches = _extract_matches(texts, kinds).withColumns(
        {"size": F.length("match"), "gap": F.length("before")}
    )
    return _locate_matches(
        matches, entity_hash.alias("entity"), context.alias("context")
    ).filter("context IS NOT NULL")


def _find_term_spans(texts: DataFrame, disclosive_terms: DataFrame) -> DataFrame:
    """Return `(doc, kind, start, end, replacement)` spans. Offset rows are built only for the disclosive terms."""
    # Use the term's hash as the join key so that row size is bounded regardless of term length.
    disclosive_terms = prepare_join_side(
        disclosive_terms.selectExpr("xxhash64(term) AS code", "replacement"),
        disclosive_terms.count(),
    )
    doc_terms = texts.select(
        "doc", posexplode(extract_terms(col("text"))).alias("place", "term")
    )
    hits = doc_terms.withColumn("code", xxhash64(lower("term"))).join(
        disclosive_terms, "code"
    )
    sorted_hits = expr("sort_array(collect_set(struct(place, replacement))) AS hits")
    hits, n_docs = materialize_and_count(hits.groupBy("doc").agg(sorted_hits))
    matched_docs = texts.join(
        prepare_join_side(hits.select("doc"), n_docs), "doc", "semi"
    ).join(hits, "doc")
    tokenised = matched_docs.select(
        "doc",
        "hits",
        extract_terms(col("text")).alias("terms"),
        split("text", TERM_PATTERN).alias("gaps"),
    )
    positions_sql = "sequence(coalesce(get(hits, i - 1).place, -1) + 1, hit.place)"
    gap_sql = f"aggregate({positions_sql}, -length(terms[hit.place]), (n, at) -> n + length(gaps[at]) + length(terms[at]))"
    match_sql = f"struct(hit.place AS place, hit.replacement AS new, length(terms[hit.place]) AS size, {gap_sql} AS gap)"
    matches = tokenised.selectExpr(
        "doc", f"inline(transform(hits, (hit, i) -> {match_sql}))"
    )
    spans = materialise_table(
        _locate_matches(
            matches.withColumn("kind", lit(DISCLOSIVE_TERM_KIND)),
            col("new").alias("replacement"),
        )
    )
    release(hits)
    return spans


def _replace_spans(text: Column, spans: Column) -> Column:
    """Apply the span replacements. Uses a character array because indexing into a string is linear in the offset."""

    def apply_replacements(characters: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            length = greatest(end - start, lit(0))
            return array_join(
                F.slice(characters, (start + 1).cast("int"), length.cast("int")), ""
            )

        uncovered_spans = F.filter(spans, lambda span: span["end"] > span["covered"])
        segments = transform(
            uncovered_spans,
            lambda span: concat(
                substring(span["covered"], span["start"]), span.replacement
            ),
        )
        return concat(
            array_join(segments, ""),
            substring(array_max(spans["end"]), size(characters)),
        )

    return transform(array(split(text, "")), apply_replacements)[0]
