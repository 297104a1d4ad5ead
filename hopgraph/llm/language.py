"""Language identification: pick the character model with the lowest cross-entropy, subject to a rejection threshold."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    expr,
    get,
    greatest,
    inline,
    lit,
    pmod,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from hopgraph.llm.batches import (
    to_binary_array,
    to_code_points,
    map_characters,
    lengths_to_offsets,
    hash_ranges,
    make_struct_array,
    slice_by_bytes,
    text_udf,
)
from hopgraph.llm.documents import materialise_table, temp_column_name, clean_utf8
from hopgraph.llm.kneser_ney import (
    ALPHABET_SIZE,
    CharacterModel,
    NgramScorer,
    estimate_models,
)
from hopgraph.scratch import release

UNDETERMINED = "und"
CALIBRATION_FOLDS = 8
# Scoring batch size: the bytes of text whose distinct n-grams are scored together, and the languages per pass.
SWEEP_BYTES = 8 << 20
LANGUAGES_PER_SWEEP = 8
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and the cross-entropy thresholds above which a text is rejected."""

    models: dict[str, CharacterModel]
    limits: dict[str, float]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, its `cross_entropy` in bits per character, a `score` from 0 to 1, and `rejected`.

        Uses the full text and no other column. `lang_pred` is the closest language even if the text is rejected, with
        ties broken alphabetically. `score` is its confidence, normalised over all languages plus an "unknown" class.
        Texts with no letters are labelled `und` with score 0 and rejected. If no languages were trained, every text is
        `und` and only those with no letters are rejected.
        """
        temp_col = temp_column_name()
        languages = list(self.models)
        has_letter = col(temp_col)["has_letter"]
        length = greatest(col(temp_col)["length"], lit(1))
        entropies = when(
            has_letter, transform(col(temp_col)["bits"], lambda bits: bits / length)
        )
        min_entropy = array_min(entropies)
        best_index = array_position(entropies, min_entropy).cast("int") - 1
        language = get(lit(languages).cast("array<string>"), best_index)
        threshold = get(
            lit([self.limits[lang] for lang in languages]).cast("array<double>"),
            best_index,
        )
        # Characters are strongly correlated, so scale the evidence by the square root of the length.
        odds = transform(
            array_append(entropies, threshold),
            lambda bits: F.pow(2.0, (min_entropy - bits) * sqrt(length)),
        )
        output_cols = {
            "lang_pred": coalesce(language, lit(UNDETERMINED)),
            "cross_entropy": min_entropy,
            "score": coalesce(
                1 / aggregate(odds, lit(0.0), lambda acc, x: acc + x), lit(0.0)
            ),
            "rejected": coalesce(min_entropy > threshold, ~has_letter),
        }
        return (
            docs.withColumn(temp_col, _language_scores(self.models))
            .withColumns(output_cols)
            .drop(temp_col)
        )


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    max_grams: int = 250_000,
) -> LanguageIdentifier:
    """Fit a language identifier on the full `text` of every row with a non-null `lang` and at least one letter.

    Each language's model includes every n-gram of length `order` and is stored as a scratch table in the shared
    directory. It is split into shards of about `max_grams` n-grams, which does not affect results; see `kneser_ney`.

    Thresholds are calibrated on a holdout of one eighth of the texts, using models trained without it. Each threshold
    rejects at most `false_rejection_rate` of its language's texts, and lies at least halfway from their median
    cross-entropy to that of the other languages' texts.
    """
    labelled_df = docs.select(
        col("lang").cast("string").alias("lang"), clean_utf8().alias("text")
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    labelled_df = labelled_df.withColumn(
        "held_back", pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    )
    counts_df = materialise_table(
        labelled_df.mapInArrow(
            partial(_count_ngrams, order),
            "lang string, held_back boolean, gram binary, n long",
        )
        .groupBy("lang", "gram")
        .agg(
            F.sum("n").alias("n"),
            expr("sum(if(held_back, 0, n)) AS n_before_calibration"),
        )
    )
    variants = counts_df.selectExpr(
        "lang",
        "gram",
        "stack(2, false, n, true, n_before_calibration) AS (is_trial, n)",
    )
    variants = estimate_models(
        variants.filter("n > 0").withColumn("model", struct("lang", "is_trial")),
        order,
        max_grams,
    )
    release(counts_df)
    models = {
        language: model
        for (language, is_trial), model in variants.items()
        if not is_trial
    }
    calibration_models = {
        language: model for (language, is_trial), model in variants.items() if is_trial
    }
    # Without calibration data, reject only texts that a model predicts worse than a uniform distribution does.
    thresholds = dict.fromkeys(models, float(np.log2(ALPHABET_SIZE)))
    if calibration_models:
        thresholds |= _calibrate_thresholds(
            labelled_df.filter("held_back"), calibration_models, false_rejection_rate
        )
    return LanguageIdentifier(models, thresholds)


def _language_scores(models: dict[str, CharacterModel]) -> Column:
    """Return a struct column with total `bits` per language, the scored `length` in characters, and `has_letter`."""
    order = max((len(model.discounts) for model in models.values()), default=1)
    score_batch = partial(_score_texts, NgramScorer(), list(models.values()), order)
    return text_udf(
        score_batch, "bits array<double>, length long, has_letter boolean", SWEEP_BYTES
    )(clean_utf8())


def _calibrate_thresholds(
    holdout_df: DataFrame,
    models: dict[str, CharacterModel],
    false_rejection_rate: float,
) -> dict[str, float]:
    # Round up to two decimals to keep cardinality low enough for exact percentiles at any scale.
    entropy_expr = "transform(found.bits, total -> ceil(100 * (total / greatest(found.length, 1))) / 100) AS bits"
    scored_df = holdout_df.withColumn("found", _language_scores(models)).selectExpr(
        "lang", entropy_expr
    )
    scored_df = scored_df.select(
        "lang", inline(arrays_zip(lit(list(models)).alias("model"), "bits"))
    )
    stats_df = scored_df.groupBy("model").agg(
        expr(
            f"percentile(if(lang = model, bits, NULL), array(0.5, {1 - false_rejection_rate})) AS own"
        ),
        expr("median(if(lang != model, bits, NULL))"),
    )
    return {
        language: max(
            upper_quantile,
            (median + (other_median or float(np.log2(models[language].n_characters))))
            / 2,
        )
        for language, (median, upper_quantile), other_median in stats_df.filter(
            "own IS NOT NULL"
        ).collect()
    }


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            ngrams, ngram_ids, offsets = _grams(batch["text"][chunk], order)
            languages = batch["lang"][chunk].dictionary_encode()
            group_ids = 2 * languages.indices.to_numpy() + batch["held_back"][
                chunk
            ].to_numpy(zero_copy_only=False)
            counts = pc.value_counts(
                np.repeat(group_ids.astype(np.int64) * len(ngrams), np.diff(offsets))
                + ngram_ids
            )
            group_ids, ngram_ids = np.divmod(
                counts.field("values").to_numpy(), max(len(ngrams), 1)
            )
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(group_ids // 2),
                    "held_back": group_ids % 2 == 1,
                    "gram": to_binary_array(
                        ngrams[ngram_ids].ravel(), order * np.arange(len(ngram_ids) + 1)
                    ),
                    "n": counts.field("counts"),
                }
            )


def _score_texts(
    scorer: NgramScorer, models: list[CharacterModel], order: int, texts: pa.Array
) -> pa.Array:
    chunks = slice_by_bytes(texts)
    chunk_ngrams, chunk_ngram_ids, chunk_offsets = zip(
        *(_grams(texts[chunk], order) for chunk in chunks)
    )
    stacked = np.vstack(chunk_ngrams)
    ngrams, global_ids = _deduplicate_ngrams(
        stacked.ravel(), order * np.arange(1, len(stacked) + 1), order
    )
    id_maps = np.split(
        global_ids,
        lengths_to_offsets([len(local_ngrams) for local_ngrams in chunk_ngrams])[1:-1],
    )
    totals = np.zeros((len(texts), len(models)))
    for start in range(0, len(models), LANGUAGES_PER_SWEEP):
        for lang_index, bits in enumerate(
            scorer.bits(models[start : start + LANGUAGES_PER_SWEEP], ngrams), start
        ):
            for chunk, id_map, ngram_ids, offsets in zip(
                chunks, id_maps, chunk_ngram_ids, chunk_offsets
            ):
                rows = np.flatnonzero(np.diff(offsets))
                totals[chunk.start + rows, lang_index] = np.add.reduceat(
                    bits.take(id_map).take(ngram_ids), offsets[rows]
                )
    return make_struct_array(
        bits=pa.ListArray.from_arrays(
            len(models) * np.arange(len(texts) + 1), totals.ravel()
        ),
        length=np.concatenate([np.diff(offsets) for offsets in chunk_offsets]),
        has_letter=pc.match_substring_regex(texts, r"\pL"),
    )


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the n-gram ending at each character, and per-text character offsets.

    Letters are lowercased, and each run of other characters is collapsed to a single space.
    """
    code_points, offsets = to_code_points(
        [f"{' ' * (order - 1)}{text} " for text in texts.to_pylist()]
    )
    symbols = map_characters(code_points, _normalise_character, np.uint32)
    is_letter = symbols != _SPACE
    is_predicted = is_letter | np.roll(is_letter, 1)
    keep_mask = is_predicted.copy()
    keep_mask[offsets[:-1, None] + np.arange(order - 1)] = True
    symbols = symbols[keep_mask]
    ends = np.flatnonzero(is_predicted[keep_mask]) + 1
    return *_deduplicate_ngrams(symbols, ends, order), np.searchsorted(
        np.flatnonzero(is_predicted), offsets
    )


def _deduplicate_ngrams(
    symbols: np.ndarray, ends: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams ending at `ends` (exclusive), and each occurrence's index into them."""
    encoded = pa.array(hash_ranges(symbols, ends - order, ends)).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy()
    distinct_ends = np.empty(len(encoded.dictionary), np.int64)
    distinct_ends[ngram_ids] = ends
    return symbols[distinct_ends[:, None] + np.arange(-order, 0)], ngram_ids


def _normalise_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )
