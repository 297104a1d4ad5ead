import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hopgraph.llm import queries, simhash
from hopgraph.llm.byte_ranges import ByteRanges
from hopgraph.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_doc_id, generate_text


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def reference_components(fingerprints, max_distance):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return label_components(fingerprints, edges)


def test_query_matches_all_pairs_comparison(spark, samples, sample):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"]) for row in sample("documents")
    }
    components = reference_components(fingerprints, 4)
    assert collect_by_doc_id(queries.simhash_dedup(spark, samples)) == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{bits:016x}",
            "component_id": components[doc_id],
        }
        for doc_id, bits in fingerprints.items()
    }


def test_fingerprints_match_reference_for_short_and_edge_case_texts(docs):
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        "one TWO",
        " one\ttwo three\n",
        "a b c d",
        "a b c d e",
        "Éa b c d",
    ]
    actual = collect_by_doc_id(near_duplicate_groups(docs(enumerate(texts))))
    assert [
        actual[doc_id]["fingerprint"] % 2**64 for doc_id in range(len(texts))
    ] == list(map(plain_fingerprint, texts))
    assert [actual[doc_id]["component_id"] for doc_id in range(4)] == [0, 0, 0, 3]


@pytest.mark.parametrize(
    ("distance", "block_size", "row_cost"),
    [(4, 1024, 20), (4, 8, 1e-4), (2, 3, 20), (0, 8, 20)],
)
def test_spanning_edges_preserve_components_for_clusters_chains_and_skewed_buckets(
    frame, monkeypatch, distance, block_size, row_cost
):
    monkeypatch.setattr(simhash, "COMPARISONS_PER_ROW", row_cost)
    rng = Random(distance)

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centres = [rng.getrandbits(64) for _ in range(150)]
    values = {
        *centres,
        *(flip_random_bits(centre, distance + rng.randint(0, 1)) for centre in centres),
    }
    values |= {flip_random_bits(centres[0], rng.randint(1, 5)) for _ in range(200)} | {
        2**n - 1 for n in range(0, 65, 2)
    }
    fingerprints = {bits - (bits >> 63 << 64): bits for bits in values}
    edges = find_spanning_edges(
        frame([(bits,) for bits in fingerprints], "fingerprint bigint"),
        distance,
        block_size,
    ).collect()
    assert label_components(fingerprints, edges) == reference_components(
        fingerprints, distance
    )


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
def test_multi_stripe_range_hashes_match_xxhash(seed):
    data = Random(0).randbytes(400)
    lengths = np.arange(300).repeat(2)
    starts = np.arange(len(lengths)) % 97
    hashes = ByteRanges(np.frombuffer(data, np.uint8), starts, lengths).xxh64(
        seed, long=255
    )
    assert hashes.tolist() == [
        xxh64_intdigest(data[start : start + size], seed)
        for start, size in zip(starts, lengths)
    ]


def test_equal_popcounts_do_not_imply_a_match(frame):
    assert (
        find_spanning_edges(
            frame([(0b010101,), (0b101010,)], "fingerprint bigint")
        ).count()
        == 0
    )


def test_keeps_one_row_per_near_duplicate_group(docs):
    text = generate_text(1, 3000)
    second_text = generate_text(2, 100)
    third_text = generate_text(3, 100)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (9, second_text),
        (9, third_text),
        (None, "alone"),
    ]
    actual = drop_near_duplicates(docs(rows)).collect()
    assert sorted(map(tuple, actual), key=str) == sorted([rows[1], *rows[4:]], key=str)


def test_deduplication_shuffles_text_only_once(docs, as_if_large):
    deduplicated_df = drop_near_duplicates(
        docs((doc_id, generate_text(doc_id % 5, 30)) for doc_id in range(20))
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(5))
    plan = deduplicated_df.sparkSession._jvm.PythonSQLUtils.explainString(
        deduplicated_df._jdf.queryExecution(), "formatted"
    )
    shuffle_outputs = re.findall(
        r"\) ShuffleQueryStage\nOutput \[\d+\]: \[(.*)\]", plan
    )
    assert (
        sum("text#" in columns or "first#" in columns for columns in shuffle_outputs)
        == 1
    )
