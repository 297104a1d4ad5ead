"""Detect benchmark contamination in a corpus, including items whose numbers, names or units have been changed.

Documents and items are split into `templates` windows and joined on the window hash. A match must then fill the item's
*slots* consistently: where the item repeats a number, unit or name, the document must repeat its substitute. Distinct
names or units must also remain distinct, whereas two substituted numbers may be equal by chance.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    least,
    lit,
    xxhash64,
)

from hopgraph.llm.documents import (
    join_on_doc_key,
    doc_key,
    materialise_table,
    temp_column_name,
    clean_utf8,
)
from hopgraph.llm.templates import (
    CASING_SCHEMA,
    NUMBER,
    STOP_WORD,
    UNIT,
    WINDOW_SCHEMA,
    WORD,
    BitFilter,
    TemplateTokenizer,
)
from hopgraph.operators.skew import fan_out_join
from hopgraph.scratch import release

_PAIR_COLUMNS = ["doc", "item", "item_id", "n_tokens"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tokens: int = 13,
    min_consistency: float = 0.9,
    tokenizer: TemplateTokenizer = TemplateTokenizer(),
) -> DataFrame:
    """Find the items of `benchmark(item_id, text)` that occur in `docs`.

    Returns `(doc, item_id, n_matched, coverage, reparameterised, is_conclusive)`, where `doc` is a `doc_key`.

    Matching windows at the same offset form an alignment. An alignment is valid if at least `min_consistency` of its
    slot repetitions are preserved, unless it changes at least as many names as it retains non-stop-word tokens, which
    indicates a superficial match. It is always valid if it has `2 * min_tokens` verbatim tokens. A document contains
    an item if valid alignments cover `min_tokens` of the item's tokens, or all of a shorter item. The match is
    `reparameterised` if its longest alignment contains a substitution.

    Every item with at least one token is searched for. A match with fewer than `tokenizer.min_anchors` unchanged
    tokens, such as the item "Yes", is reported as inconclusive. Items are deduplicated by text, keeping the smallest id.
    """
    items = benchmark.groupBy(clean_utf8().alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    items = materialise_table(items.withColumn("item", xxhash64("text")))
    texts = docs.select(doc_key().alias("doc"), clean_utf8().alias("text"))
    unusual_casings = _build_unusual_casing_filter(texts, items, tokenizer)
    build_item_windows = partial(tokenizer.item_windows, unusual_casings)
    item_windows = materialise_table(
        items.mapInArrow(
            build_item_windows, f"item_id long, item long, {WINDOW_SCHEMA}"
        )
    )
    window_sizes = [
        size
        for (size,) in item_windows.select(least("n_tokens", lit(tokenizer.window)))
        .distinct()
        .collect()
    ]
    build_doc_windows = partial(
        tokenizer.screened_windows,
        unusual_casings,
        window_sizes,
        BitFilter(item_windows),
    )
    doc_windows = texts.mapInArrow(
        build_doc_windows, f"doc struct<rank: long, version: long>, {WINDOW_SCHEMA}"
    )
    doc_windows = materialise_table(
        doc_windows.selectExpr(
            "doc", "hash", "start AS doc_start", "tokens.value AS filled"
        )
    )

    valid_alignments = _aggregate_alignments(
        fan_out_join(doc_windows, item_windows, "hash")
    ).filter(
        f"n_verbatim >= {2 * min_tokens}"
        f" OR n_held >= {min_consistency} * n_repeats AND (n_renamed = 0 OR n_renamed < n_telling)"
    )
    matches = materialise_table(
        valid_alignments.selectExpr(
            *_PAIR_COLUMNS, "n_kept", "size(places) AS n_places", "places"
        )
        .withColumn("place", explode("places"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.size(collect_set("place")).cast("long").alias("n_matched"),
            expr(
                "max_by(n_kept < n_places, struct(n_places, n_kept)) AS reparameterised"
            ),
            expr(f"any(n_kept >= {tokenizer.min_anchors}) AS is_conclusive"),
        )
        .filter(f"n_matched >= least({min_tokens}, n_tokens)")
        .withColumn("coverage", expr("n_matched / n_tokens"))
        .select(
            "doc",
            "item_id",
            "n_matched",
            "coverage",
            "reparameterised",
            "is_conclusive",
        )
    )
    release(items, item_windows, doc_windows)
    return matches


def flag_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Annotate `docs` with `find_contamination` results: `contaminated`, `n_items` and the highest-coverage item.

    These columns use conclusive matches only; `n_weak_items` counts the rest. A clean document has a null `item_id`,
    `coverage` 0 and `reparameterised` false. Ties are broken by smallest id. Empty texts are clean, as is every text
    when the benchmark is empty.
    """
    best_match = "min_by(struct(item_id, coverage, reparameterised), struct(-coverage, item_id)) FILTER (WHERE is_conclusive)"
    agg_exprs = (
        "count_if(is_conclusive) AS n_items",
        "count_if(NOT is_conclusive) AS n_weak_items",
        f"{best_match} AS best",
    )
    per_doc = matches.groupBy("doc").agg(*map(expr, agg_exprs))
    per_doc = per_doc.selectExpr(
        "doc", "n_items > 0 AS contaminated", "n_items", "best.*", "n_weak_items"
    )
    defaults = {
        "contaminated": False,
        "n_items": 0,
        "coverage": 0.0,
        "reparameterised": False,
        "n_weak_items": 0,
    }
    return join_on_doc_key(docs, per_doc).withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of `docs` that have no conclusive `find_contamination` match, unchanged."""
    join_key = temp_column_name()
    contaminated_keys = materialise_table(
        matches.filter("is_conclusive").select(col("doc").alias(join_key)).distinct()
    )
    return (
        docs.withColumn(join_key, doc_key())
        .join(contaminated_keys, join_key, "anti")
        .drop(join_key)
    )


def _build_unusual_casing_filter(
    texts: DataFrame, items: DataFrame, tokenizer: TemplateTokenizer
) -> BitFilter:
    """Build a filter holding the atypical casing of each item word, based on its usage across all items and texts.

    A word is treated as a name if it is capitalised after a lower-case word more often than it appears in lower case,
    or if it is capitalised at least once and never appears in lower case.
    """
    item_casings = items.select("text").mapInArrow(
        partial(tokenizer.casings, None), CASING_SCHEMA
    )
    count_casings = partial(
        tokenizer.casings, BitFilter(item_casings.selectExpr("word AS hash"))
    )
    corpus_casings = texts.select("text").mapInArrow(count_casings, CASING_SCHEMA)
    casings = item_casings.selectExpr("*", "true AS is_own").union(
        corpus_casings.selectExpr("*", "false")
    )
    is_name = "sum(n_standing_out) > sum(n_lower) OR sum(n_lower) = 0 AND sum(n_capitalised) > 0 AS is_name"
    words = (
        casings.groupBy("word")
        .agg(expr(is_name), expr("any(is_own) AS is_own"))
        .filter("is_own")
    )
    return BitFilter(words.selectExpr("word ^ if(is_name, 0, 1) AS hash"))


def _aggregate_alignments(window_matches: DataFrame) -> DataFrame:
    """Return one row per document, item and offset (`shift`), with matched item positions (`places`) and token counts.

    `n_repeats` counts slot repetitions on whichever side has more, and `n_held` counts those present on both sides.
    """
    tokens = (
        window_matches.selectExpr(
            *_PAIR_COLUMNS, "doc_start - start AS shift", "start", "tokens", "filled"
        )
        .withColumn("is_verbatim", expr("tokens.value = filled"))
        .selectExpr(
            *_PAIR_COLUMNS,
            "shift",
            "start",
            "is_verbatim",
            "posexplode(arrays_zip(tokens, filled)) AS (step, both)",
        )
        .selectExpr(
            *_PAIR_COLUMNS,
            "shift",
            "start + step AS place",
            "both.tokens.*",
            "both.filled",
            "is_verbatim",
        )
        .groupBy(*_PAIR_COLUMNS, "shift", "place", "kind", "value", "filled")
        .agg(expr("any(is_verbatim) AS is_verbatim"))
    )
    # For numbers, `use` also hashes the item's value, so the document may substitute one number for several.
    slot = f"struct(value, filled, if(kind = {NUMBER}, xxhash64(value, filled), filled) AS use)"
    is_renamed = f"value != filled AND kind NOT IN ({NUMBER}, {UNIT})"
    alignments = tokens.groupBy(*_PAIR_COLUMNS, "shift").agg(
        collect_list("place").alias("places"),
        expr(
            f"collect_list({slot}) FILTER (WHERE kind > {WORD} OR value != filled) AS slots"
        ),
        expr(f"size(collect_set(value) FILTER (WHERE {is_renamed})) AS n_renamed"),
        expr(f"count_if(value = filled AND kind != {STOP_WORD}) AS n_telling"),
        expr("count_if(value = filled) AS n_kept"),
        expr("count_if(is_verbatim) AS n_verbatim"),
    )
    return alignments.selectExpr(
        "*",
        "size(slots) - least(size(array_distinct(slots.value)), size(array_distinct(slots.use))) AS n_repeats",
        "size(slots) - size(array_distinct(transform(slots, slot -> xxhash64(slot)))) AS n_held",
    )
