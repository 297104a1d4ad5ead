from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopgraph.llm import queries
from hopgraph.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from hopgraph.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_doc_id, generate_text


def reference_suffix_dedup(texts, length):
    """Return each document's bytes and a boolean mask of the bytes to remove."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        duplicate_mask = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + length] = True
        seen.update(windows)
        result[doc_id] = np.frombuffer(data, np.uint8), duplicate_mask
    return result


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"ab", b"\x00", b"\xff", b"abcabcabcab"]), min_size=1
    ),
    st.integers(1, 30),
)
def test_lcp_array_matches_sorted_rotations(fragments, threshold):
    text = b"".join(fragments)
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data, threshold)
    rotations = [
        (text * (threshold + 1))[start : start + threshold] for start in suffixes
    ]
    assert rotations == sorted(rotations)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(rotations, rotations[1:]))]
    assert build_lcp_array(data[suffixes - 1], threshold).tolist() == expected


def test_query_matches_sliding_window_reference(spark, samples, sample):
    expected = reference_suffix_dedup(
        {row["doc_id"]: row["text"] for row in sample("documents")}, 50
    )
    assert collect_by_doc_id(queries.suffix_dedup(spark, samples)) == {
        doc_id: {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "n_removed": duplicate_mask.sum(),
            "n_spans": (np.diff(duplicate_mask.astype(int), prepend=0) == 1).sum(),
            "kept_sha256": sha256(data[~duplicate_mask]).hexdigest(),
        }
        for doc_id, (data, duplicate_mask) in expected.items()
    }


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(50, 1 << 20), (50, 200), (9, 500)]
)
def test_handles_edge_case_texts_and_split_shards(docs, length, shard_bytes):
    rng = Random(length)
    source = generate_text(0, 2500, "bl")
    excerpts = [
        source[start : start + rng.randint(20, 90)]
        for start in rng.choices(range(3000, 3400), k=120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        source,
        *(
            f"{generate_text(seed, 5)}{excerpt}{generate_text(-seed, 3)}"
            for seed, excerpt in enumerate(excerpts)
        ),
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "b ab" * 9,
        source,
        *("".join(rng.choices("ab", k=200)) for _ in range(20)),
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = collect_by_doc_id(
        remove_repeated_bytes(docs(texts.items()), length, shard_bytes)
    )
    expected = {
        doc_id: data[~duplicate_mask].tobytes()
        for doc_id, (data, duplicate_mask) in reference_suffix_dedup(
            texts, length
        ).items()
    }
    assert {doc_id: row["kept_bytes"] for doc_id, row in actual.items()} == expected


def test_matches_do_not_cross_documents(docs):
    text = generate_text(1, 40)[:120]
    actual = collect_by_doc_id(
        remove_repeated_bytes(
            docs([(1, text[:60]), (2, text[60:]), (3, text[30:90]), (4, "#" + text)])
        )
    )
    assert actual[3]["removed_spans"] == []
    assert actual[4]["removed_spans"] == [{"start": 1, "end": 121}]


def test_deduplicates_only_against_lower_doc_ids(docs):
    text = generate_text(1, 30)
    rows = [(1, text), (1, text), (1, text + "!"), (2, text), (2, text), (None, text)]
    actual = remove_repeated_bytes(docs(rows)).select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, actual), key=str) == [(1, 0)] * 3 + [
        (2, len(text))
    ] * 2 + [(None, len(text))]
