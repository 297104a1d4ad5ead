import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from hopgraph.llm import queries, resampling
from hopgraph.llm.byte_ranges import ByteRanges
from hopgraph.llm.ngram_table import NgramTable
from hopgraph.llm.resampling import fit_importance_weights
from tests.helpers import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_doc_id, generate_text


def reference_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_ngrams(text):
    words = reference_words(text)
    return [
        b" ".join(words[start : start + n])
        for n in (1, 2, 3)
        for start in range(len(words) - n + 1)
    ]


def reference_resample(texts, targets, percent):
    """Return the expected `(doc_id, n_features, weight, score, rank)` rows for texts keyed by document ID."""
    buckets = {
        doc_id: [crc32(ngram) % 10_000 for ngram in reference_ngrams(text)]
        for doc_id, text in texts.items()
    }
    raw_counts = Counter(
        bucket for doc_buckets in buckets.values() for bucket in doc_buckets
    )
    target_counts = Counter(
        crc32(ngram) % 10_000 for text in targets for ngram in reference_ngrams(text)
    )
    n_raw = raw_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
            )
        )
        for b in range(10_000)
    ]
    weights = {
        doc_id: sum(log_ratios[bucket] for bucket in doc_buckets)
        for doc_id, doc_buckets in buckets.items()
    }
    scores = {}
    for doc_id, weight in weights.items():
        uniform = (
            int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        scores[doc_id] = weight + math.floor(-1000 * math.log(-math.log(uniform)))
    ranked_ids = sorted(
        (doc_id for doc_id in texts if len(reference_words(texts[doc_id])) >= 20),
        key=lambda doc_id: (-scores[doc_id], doc_id),
    )
    ranks = {
        doc_id: rank
        for rank, doc_id in enumerate(ranked_ids[: percent * len(ranked_ids) // 100], 1)
    }
    return [
        (
            doc_id,
            len(buckets[doc_id]),
            weights[doc_id],
            scores[doc_id],
            ranks.get(doc_id),
        )
        for doc_id in texts
    ]


def test_byte_range_hashes_and_equality_match_reference_libraries():
    rng = np.random.default_rng(0)
    data = np.tile(rng.integers(256, size=50, dtype=np.uint8), 9)
    data[260] ^= 1
    starts = 25 * rng.integers(15, size=3000)
    lengths = np.repeat(np.arange(100), 30)
    ranges = ByteRanges(data, starts, lengths)
    chunks = [data[start : start + n].tobytes() for start, n in zip(starts, lengths)]
    indices = np.arange(len(chunks))
    assert ranges.xxh64(42).tolist() == [xxh64_intdigest(chunk, 42) for chunk in chunks]
    assert ranges.crc32(indices).tolist() == list(map(crc32, chunks))
    assert ranges.are_equal(indices[1:], indices[:-1]).tolist() == list(
        map(bytes.__eq__, chunks[1:], chunks)
    )


@pytest.mark.parametrize("keys_collide", [False, True])
def test_each_distinct_ngram_gets_one_slot_despite_hash_collisions(
    monkeypatch, keys_collide
):
    if keys_collide:
        monkeypatch.setattr(
            ByteRanges,
            "xxh64",
            lambda ranges: np.full(len(ranges), 2**64 - 3, np.uint64),
        )
    texts = [generate_text(1, 60), "", "Ka, KA! ka_ka é", generate_text(1, 30)]
    table = NgramTable(pa.array(texts), 3, 97)
    ngrams = [ngram for text in texts for ngram in reference_ngrams(text)]
    assert len(set(zip(ngrams, table.slots))) == len(set(ngrams)) == len(table.used)
    assert table.count[table.slots].tolist() == [
        ngrams.count(ngram) for ngram in ngrams
    ]
    assert table.bucket[table.slots].tolist() == [crc32(ngram) % 97 for ngram in ngrams]


def test_query_matches_reference(spark, samples, sample):
    texts = {row["doc_id"]: row["text"] for row in sample("documents")}
    expected = reference_resample(
        texts, [row["text"] for row in sample("benchmark")], 5
    )
    assert_same_rows(queries.importance_resampling(spark, samples), expected)


@pytest.mark.parametrize(
    "targets",
    [[], [None, generate_text(0, 3000, "bl")]],
    ids=["empty target", "another language"],
)
def test_resampling_matches_reference_for_edge_case_texts(docs, targets):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    generate_text(seed, 19 + seed % 4, ("ka", "bl")[seed % 2])
                    for seed in range(132)
                ),
            ]
        )
    )
    docs_df = docs(texts.items())
    resampled_df = fit_importance_weights(docs_df, docs(enumerate(targets))).resample(
        docs_df, 0.29
    )
    assert_same_rows(
        resampled_df.select("doc_id", "n_features", "weight", "score", "rank"),
        reference_resample(texts, targets, 29),
    )


def test_breaks_ties_by_lowest_doc_id(docs, monkeypatch):
    monkeypatch.setattr(resampling, "_gumbel", lambda seed: lit(0))
    docs_df = docs((doc_id, generate_text(0, 30)) for doc_id in (7, None, -3, 5))
    actual = collect_by_doc_id(
        fit_importance_weights(docs_df, docs_df).resample(docs_df, 0.5)
    )
    assert {doc_id: row["rank"] for doc_id, row in actual.items()} == {
        -3: 1,
        5: 2,
        7: None,
        None: None,
    }
