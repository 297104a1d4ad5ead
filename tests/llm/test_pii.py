"""All names, addresses and numbers in these tests are synthetic."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import log
from random import Random

from hopgraph.llm import queries
from hopgraph.llm.pii import sanitise
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_doc_id, generate_text, words


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_spans_match_reference(spark, samples, sample):
    actual = collect_by_doc_id(queries.pii_sanitisation(spark, samples))
    for row in sample("documents"):
        spans, result = reference_spans(row["text"] or ""), actual[row["doc_id"]]
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            result["base_sha256"]
            == sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in result["spans"].split(",")
            if span and not span.startswith("term")
        ] == formatted_spans
        assert all(
            result[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PII_RULES
        )


def test_spans_match_reference_for_edge_cases_and_long_texts(docs):
    rng = Random(0)
    fragments = [
        *"a@.+- (😀",
        "a@b.c",
        "1.2.",
        "255",
        "256",
        "007",
        "+1 (555) 010",
        "4111 1111 1111 1111",
        "0000000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1" * 3000,
        "1 " * 30_000,
        "a@b" + ".c" * 20_000,
        "é 1.2.3.4," * 5000,
    ]
    actual = collect_by_doc_id(sanitise(docs(enumerate(texts))))
    for doc_id, text in enumerate(texts):
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in actual[doc_id]["spans"]
            if span["kind"] != "term"
        ]
        assert spans == reference_spans(text or ""), text


def test_masks_entities_including_overlaps(docs):
    expected_by_text = {
        "😀 to a.b@example.org, from 10.0.0.1.": "😀 to [EMAIL], from [IP].",
        "x@1.2.3.4 and +4111 1111 1111 1111": "[EMAIL] and +[CARD]",
        "+1 555 010 2.3.4.5@example.org!": "[PHONE][EMAIL]!",
        "nothing in 2024": "nothing in 2024",
    }
    actual = sanitise(docs([*enumerate(expected_by_text)] * 2)).collect()
    assert sorted((row.text, row.sanitised_text) for row in actual) == sorted(
        [*expected_by_text.items()] * 2
    )


def test_generalises_or_removes_quasi_identifiers(docs):
    filler = [f"the village harbour {generate_text(seed, 40)}" for seed in range(60)]
    mentions = [
        f"{generate_text(seed, 8)} the village Harpsichordist of Zyxwood is Jo Roe"
        for seed in range(5)
    ]
    texts = [*mentions, "a zyxwood walk", "Once only: q@example.org", *filler]
    actual = collect_by_doc_id(
        sanitise(docs(enumerate(texts + ["of is"] * 30)), protected_names=["jo roe"])
    )
    assert (
        actual[0]["sanitised_text"]
        == f"{generate_text(0, 8)} the village har… of [REMOVED] is [NAME]"
    )
    assert actual[5]["sanitised_text"] == "a [REMOVED] walk"
    assert actual[5]["spans"] == [
        {"kind": "term", "start": 2, "end": 9, "replacement": "[REMOVED]"}
    ]
    assert actual[6]["sanitised_text"] == "Once only: [EMAIL]"
    assert all(
        actual[doc_id]["sanitised_text"] == texts[doc_id]
        for doc_id in range(7, len(texts))
    )


def test_detects_quasi_identifier_far_from_entity_in_same_document(docs):
    pii_texts = [
        f"Zyxwood {generate_text(seed, 30)} quill@example.org" for seed in range(3)
    ]
    texts = [
        *pii_texts,
        "a zyxwood quill",
        *(generate_text(seed % 3, 30) for seed in range(300)),
    ]
    actual = collect_by_doc_id(sanitise(docs(enumerate(texts + pii_texts))))
    assert actual[0]["sanitised_text"] == f"[REMOVED] {generate_text(0, 30)} [EMAIL]"
    assert actual[3]["sanitised_text"] == "a [REMOVED] quill"
    assert all(
        actual[doc_id]["sanitised_text"] == texts[doc_id]
        for doc_id in range(4, len(texts))
    )


def reference_replacements(texts, near_duplicate_ids):
    """Map each quasi-identifier to its replacement. Assumes plain words and emails separated by single spaces."""

    def expand_concepts(terms):
        return [concept for term in terms for concept in (term, f"{term[:3]}…")]

    corpus_counts = Counter(expand_concepts(re.findall("[a-z]+", " ".join(texts))))
    scope_sizes = Counter()
    cooccurrences = Counter()
    supporting_docs = defaultdict(set)
    for doc_id, text in enumerate(texts):
        segments = re.split(r"(\S+@\S+)", text)
        gaps, entities = [gap.split() for gap in segments[::2]], segments[1::2]
        scopes = [
            ((entity, "text"), sum(gaps, []), len(re.findall("[a-z]+", text)))
            for entity in set(entities)
        ]
        for entity, before, after in zip(entities, gaps, gaps[1:]):
            scopes.append(
                (
                    (entity, "reach"),
                    before[-10:] + after[:10],
                    len(before[-10:] + after[:10]),
                )
            )
        for scope, terms, size in scopes:
            scope_sizes[scope] += size
            for concept in expand_concepts(terms):
                cooccurrences[scope, concept] += 1
                supporting_docs[scope, concept] |= {doc_id} - near_duplicate_ids
    unsafe = set()
    for (scope, concept), n in cooccurrences.items():
        information = log(corpus_counts.total() / 2 / scope_sizes[scope])
        if (
            len(supporting_docs[scope, concept]) > 1
            and log(n / corpus_counts[concept]) + information > 0.95 * information
        ):
            unsafe.add(concept)
    generalised = {term: f"{term[:3]}…" for term in unsafe if "…" not in term}
    return {
        term: "[REMOVED]" if prefix in unsafe or len(term) < 4 else prefix
        for term, prefix in generalised.items()
    }


def test_term_spans_match_brute_force_cooccurrence_counts(docs):
    rng, texts = Random(1), []
    people = [
        (f"p{i}@example.org", [f"zy{x}wood", f"kaki{x}z", *words(i, 2)])
        for i, x in enumerate("bcdfghjlpq", 500)
    ]
    for seed in range(150):
        tokens = words(seed, 60)
        for address, quasi_identifiers in rng.sample(
            people, rng.choice([0, 0, 0, 1, 2])
        ):
            for token in (
                rng.sample(quasi_identifiers, 2)
                + [address] * rng.choices([0, 1, 2], [1, 8, 1])[0]
            ):
                tokens.insert(rng.randrange(len(tokens)), token)
        texts.append(" ".join(tokens))
    texts += [
        text.partition(" ")[2] for text in texts[:30] if "@" not in text.split()[0]
    ]
    expected = reference_replacements(texts, set(range(150, len(texts))))
    assert {"…", "]"} == {replacement[-1] for replacement in expected.values()}

    actual = collect_by_doc_id(sanitise(docs(enumerate(texts))))
    for doc_id, text in enumerate(texts):
        spans = [
            ("term", *word.span(), expected[word[0]])
            for word in re.finditer(r"\S+", text)
            if word[0] in expected
        ]
        assert [
            tuple(span.values())
            for span in actual[doc_id]["spans"]
            if span["kind"] == "term"
        ] == spans


def test_near_duplicates_alone_do_not_create_quasi_identifiers(docs, sample):
    texts = [row["text"] or "" for row in sample("documents")]
    pii_docs = [text.split(" ") for text in texts if "@" in text and len(text) > 400]
    edited = [
        [word if i % step else "edit" for i, word in enumerate(tokens, 1)]
        for tokens in pii_docs
        for step in (9, 47)
    ]
    result_df = sanitise(docs(enumerate([*texts, *map(" ".join, edited)])))
    assert (
        pii_docs
        and result_df.filter("exists(spans, span -> span.kind = 'term')").count() == 0
    )


def test_work_scales_linearly_with_contact_list_length(docs, stages):
    def count_stage_rows(n_contacts):
        names = [
            "".join(chr(ord("a") + int(digit)) for digit in f"{i:05d}")
            for i in range(n_contacts)
        ]
        lines = [f"{name} p{i}@example.org" for i, name in enumerate(names)]
        contact_lists = lines, [*lines, "more"], Random(0).sample(lines, len(lines))
        docs_df = docs(
            enumerate(
                [*map("\n".join, contact_lists), generate_text(0, 5 * n_contacts)]
            )
        )
        with stages() as row_counts:
            actual = collect_by_doc_id(sanitise(docs_df))
        assert (
            not any(name in actual[1]["sanitised_text"] for name in names)
            and not actual[3]["spans"]
        )
        return sum(map(sum, row_counts))

    assert count_stage_rows(3000) < 3.3 * count_stage_rows(1000)
