import re
from collections import Counter, defaultdict
from math import log2
from random import Random
from zlib import crc32

import numpy as np
import pytest

from hopgraph.llm import kneser_ney, queries
from hopgraph.llm.kneser_ney import ALPHABET_SIZE, NgramScorer, estimate_models
from hopgraph.llm.language import fit_language_identifier
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_doc_id, generate_text

LABELLED_SCHEMA = "text string, lang string"


def reference_char_ngrams(text):
    padded_text = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded_text[end - 4 : end] for end in range(4, len(padded_text) + 1)]


class ReferenceKneserNey:
    def __init__(self, texts):
        counts, self.orders = (
            Counter(ngram for text in texts for ngram in reference_char_ngrams(text)),
            [],
        )
        for _ in range(4):
            counts_by_context = defaultdict(Counter)
            count_of_counts = Counter(counts.values())
            for ngram, n in counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = n
            discount = (count_of_counts[1] + 1) / (
                count_of_counts[1] + 2 * count_of_counts[2] + 2
            )
            self.orders.insert(0, (counts_by_context, min(max(discount, 0.1), 0.9)))
            counts = Counter(ngram[1:] for ngram in counts)

    def chance(self, ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        counts_by_context, discount = self.orders[len(ngram) - 1]
        counts = counts_by_context[ngram[:-1]]
        lower_order_prob = self.chance(ngram[1:])
        return (
            (
                max(counts[ngram[-1]] - discount, 0)
                + discount * len(counts) * lower_order_prob
            )
            / counts.total()
            if counts
            else lower_order_prob
        )

    def cross_entropy(self, text):
        return np.mean(
            [-log2(self.chance(ngram)) for ngram in reference_char_ngrams(text)]
        )


@pytest.fixture
def model_of(frame):
    def fit_model(text, order):
        counts = Counter(
            text[start : start + order].encode("utf-32-le")
            for start in range(len(text) - order + 1)
        )
        counts_df = frame(counts.items(), "gram binary, n bigint").selectExpr(
            "*", "struct('only') AS model"
        )
        return estimate_models(counts_df, order, shard_size=10)["only",]

    return fit_model


def bits(model, *ngrams):
    return NgramScorer().bits(
        [model], np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)
    )[0]


@pytest.fixture(scope="module")
def training(frame):
    rows = [
        (generate_text(seed, 60, language), language)
        for seed in range(80)
        for language in ("ka", "bl")
    ]
    return frame(
        [*rows, (generate_text(0, 60, "zh"), None), (None, "none"), ("123", "none")],
        LABELLED_SCHEMA,
    )


@pytest.mark.parametrize("context", ["ab", "xa", "??"])
def test_probabilities_sum_to_one_in_any_context(model_of, context):
    model = model_of("abracadabra abacus cab", 3)
    assert np.exp2(
        -bits(
            model, *(context + chr(code_point) for code_point in range(ALPHABET_SIZE))
        )
    ).sum() == pytest.approx(1)


def test_lower_orders_use_continuation_counts(model_of):
    single_context_bits, multi_context_bits = bits(
        model_of("qu" * 50 + "aebecede", 2), "?u", "?e"
    )
    assert multi_context_bits < single_context_bits


def test_query_accuracy_on_held_out_documents(spark, samples, sample):
    predictions = collect_by_doc_id(queries.language_id(spark, samples))
    assert all(
        row["held_out"] == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    held_out = [
        row for row in sample("documents") if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.97
    )
    assert np.mean([row["rejected"] for row in predictions.values()]) < 0.01
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


@pytest.mark.parametrize("max_grams", [250_000, 150])
def test_rejects_unknown_languages_and_texts_without_letters(docs, training, max_grams):
    texts = [
        generate_text(-1, 30).upper(),
        generate_text(-2, 30, "bl"),
        generate_text(-3, 30, "zh"),
        None,
        "",
        "12 - 3 \u0301",
    ]
    predictions = collect_by_doc_id(
        fit_language_identifier(training, max_grams=max_grams).identify(
            docs(enumerate(texts))
        )
    )
    assert [predictions[doc_id]["rejected"] for doc_id in range(6)] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert [predictions[doc_id]["lang_pred"] for doc_id in (0, 1, 3, 4, 5)] == [
        "ka",
        "bl",
        "und",
        "und",
        "und",
    ]
    assert predictions[2]["lang_pred"] in ("ka", "bl")
    assert predictions[2]["score"] < 0.01 and predictions[0]["score"] > 0.99


def test_scores_are_exact_when_ngrams_exceed_task_memory_budget(
    docs, frame, training, monkeypatch
):
    # Synthetic text with a large alphabet, so nearly every n-gram occurs only once.
    large_alphabet_texts = [
        "".join(
            chr(0x4E00 + offset) for offset in Random(seed).choices(range(300), k=60)
        )
        for seed in range(40)
    ]
    training = training.union(
        frame([(text, "wide") for text in large_alphabet_texts], LABELLED_SCHEMA)
    )
    texts = [
        generate_text(-1, 30),
        generate_text(-1, 30),
        generate_text(-2, 30, "bl"),
        generate_text(-3, 30, "zh"),
        large_alphabet_texts[0],
        large_alphabet_texts[1][::-1],
        *EDGE_CASE_TEXTS,
    ]
    in_memory_results = collect_by_doc_id(
        fit_language_identifier(training).identify(docs(enumerate(texts)))
    )
    monkeypatch.setattr(kneser_ney, "HELD_BYTES", 20_000)
    monkeypatch.setattr(kneser_ney, "GRAMS_PER_SWEEP", 100)
    out_of_core_results = collect_by_doc_id(
        fit_language_identifier(training, max_grams=150).identify(
            docs(enumerate(texts))
        )
    )
    assert out_of_core_results == in_memory_results

    rows = training.collect()
    reference_models = {
        name: ReferenceKneserNey(row.text for row in rows if row.lang == name)
        for name in ("bl", "ka", "wide")
    }
    for doc_id, text in enumerate(texts[:6]):
        min_entropy, language = min(
            (model.cross_entropy(text), name)
            for name, model in reference_models.items()
        )
        assert (
            in_memory_results[doc_id]["lang_pred"],
            in_memory_results[doc_id]["cross_entropy"],
        ) == (language, pytest.approx(min_entropy, rel=1e-12))


def test_identify_does_not_shuffle_or_join(docs, training):
    predictions_df = fit_language_identifier(training, max_grams=1000).identify(
        docs([(1, "words")])
    )
    assert not re.search(
        "Exchange|Join", predictions_df._jdf.queryExecution().executedPlan().toString()
    )


def test_prediction_uses_full_text(docs, training):
    text = f"{generate_text(1, 2000, 'bl')} {generate_text(2, 20_000)}"
    assert (
        fit_language_identifier(training).identify(docs([(1, text)])).first().lang_pred
        == "ka"
    )


def test_breaks_ties_alphabetically_by_language(docs, frame):
    identifier = fit_language_identifier(
        frame([("same words", "b"), ("same words", "a")], LABELLED_SCHEMA)
    )
    assert identifier.identify(docs([(1, "same")])).first().lang_pred == "a"


def test_rejects_only_texts_without_letters_when_training_set_is_empty(docs, frame):
    predictions = (
        fit_language_identifier(frame([], LABELLED_SCHEMA))
        .identify(docs([(1, "words"), (2, "")]))
        .collect()
    )
    assert sorted((row.doc_id, row.lang_pred, row.rejected) for row in predictions) == [
        (1, "und", False),
        (2, "und", True),
    ]
