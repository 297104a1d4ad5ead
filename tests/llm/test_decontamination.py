from random import Random

import pytest

from hopgraph.llm import queries
from hopgraph.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from tests.helpers import assert_same_rows
from tests.llm import plain_templates
from tests.llm.made_up import collect_by_doc_id, generate_text

# These benchmark questions are synthetic test data.
QUESTION_TEMPLATE = "{0} walks {2} {4} to the market, and {1} walks {3} {4} more than {0} does. How far does {1} walk in all?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", 3, 12, "miles")
SUM_EQUATION = "12 + 7 + 30 + 4 + 19 + 2 + 8 + 5 = 87"
BENCHMARK_ITEMS = [
    (4, ORIGINAL_QUESTION),
    (7, ORIGINAL_QUESTION),
    (5, "Which river flows through Vienna today?"),
    (6, SUM_EQUATION),
    (8, None),
    (9, "Yes"),
]
MARBLES_TEMPLATE = "A crate holds {} red and {} blue marbles, while a sack holds {} red and {} blue marbles."
BENCHMARK_ITEMS += [
    (10, "Who wrote Paradise Lost?"),
    (11, "Solve 3x + 7 = 22 - 4 * 9 + 11"),
    (12, MARBLES_TEMPLATE.format(4, 4, 9, 9)),
]
BENCHMARK_ITEMS += [
    (13, "Was ist die Hauptstadt von Frankreich?"),
    (14, f"5 and 5 {generate_text(99, 30)}"),
]
CASES = {
    "verbatim": (ORIGINAL_QUESTION, 4, False),
    "other case and spacing": (ORIGINAL_QUESTION.upper().replace(" ", " \n"), 4, False),
    "other parameters": (
        QUESTION_TEMPLATE.format("Carol", "Émile", "1,200.5", "seven", "km"),
        4,
        True,
    ),
    "one name for two people": (
        QUESTION_TEMPLATE.format("Carol", "Carol", 1, 2, "km"),
        None,
        False,
    ),
    "four names for two people": (
        ORIGINAL_QUESTION.replace("Alice", "Eve", 1).replace("Bob", "Dan", 1),
        None,
        False,
    ),
    "a short piece": (ORIGINAL_QUESTION[:44], None, False),
    "a long piece": (ORIGINAL_QUESTION[6:90], 4, False),
    "a whole short item": ("Which river flows through Lyon today?", 5, True),
    "the same sum": (SUM_EQUATION, 6, False),
    "the sum with other numbers": (SUM_EQUATION.replace("4", "6"), 6, True),
    "those numbers with other signs": (SUM_EQUATION.replace("+", "*"), None, False),
    "title case": (ORIGINAL_QUESTION.title(), 4, False),
    "lower case": (ORIGINAL_QUESTION.lower(), 4, False),
    "title case and other parameters": (
        QUESTION_TEMPLATE.format("Carol", "Dan", 5, 5, "feet").title(),
        4,
        True,
    ),
    "a name that is usually a word": (
        QUESTION_TEMPLATE.format("River", "Dan", 5, 6, "km"),
        4,
        True,
    ),
    "markup between the words": (
        ORIGINAL_QUESTION.replace("market", "**market**").replace(", ", "\n> "),
        4,
        False,
    ),
    "an item of four tokens": ("who wrote paradise lost", 10, False),
    "another book": ("Who wrote Moby Dick?", None, False),
    "an equation with other numbers": ("Solve 5x+2 = 31 − 6 × 2 + 10", 11, True),
    "numbers repeated alike": (MARBLES_TEMPLATE.format(2, 2, 7, 7), 12, True),
    "numbers repeated otherwise": (MARBLES_TEMPLATE.format(1, 2, 3, 7), None, False),
    "a long copy with one number changed": (
        f"5 and 6 {generate_text(99, 30)}",
        14,
        True,
    ),
    "a question in German": ("Was ist die Hauptstadt von Frankreich?", 13, False),
    "a look-alike in German": ("Was ist die Ursache von Kopfschmerzen?", None, False),
    "two items covered equally": (
        f"{SUM_EQUATION} Which river flows through Vienna today?",
        5,
        False,
    ),
    "an item too short to tell": ("Yes", None, False),
}


@pytest.fixture(scope="module")
def corpus(docs):
    return docs(
        (doc_id, f"{generate_text(doc_id, 20)} {text} {generate_text(-doc_id, 20)}")
        for doc_id, (text, *_) in enumerate(CASES.values())
    )


@pytest.fixture(scope="module")
def leaks(corpus, frame):
    return find_contamination(
        corpus, frame(BENCHMARK_ITEMS, queries.SCHEMAS["benchmark"])
    )


def test_flags_copied_and_reparameterised_questions(corpus, leaks):
    results = collect_by_doc_id(flag_contamination(corpus, leaks))
    actual = {
        name: (results[doc_id]["item_id"], results[doc_id]["reparameterised"])
        for doc_id, name in enumerate(CASES)
    }
    assert actual == {name: case[1:] for name, case in CASES.items()}
    assert (results[0]["coverage"], results[0]["n_items"]) == (1.0, 1)


def test_reports_very_short_item_as_weak_match(corpus, leaks):
    weak_matches = [
        (row.doc_id, row.contaminated)
        for row in flag_contamination(corpus, leaks)
        .filter("n_weak_items > 0")
        .collect()
    ]
    assert weak_matches == [(list(CASES).index("an item too short to tell"), False)]


def test_matches_reference_implementation_on_random_variations(docs, frame):
    rng = Random(0)
    pools = [
        "3 4 4 12 seven",
        "km kg feet",
        "Ann Bo Cy Rose",
        "the of and",
        "rose buys x y more cake",
        "+ - =",
    ]
    pools = [pool.split() for pool in pools]
    templates = [
        rng.choices(pools, [rng.random() for _ in pools], k=rng.randint(1, 30))
        for _ in range(60)
    ]
    items = [[rng.choice(pool) for pool in template] for template in templates]

    def generate_variation():
        item_index = rng.randrange(len(items))
        mutation_rate = rng.choice([0, 0.1, 0.4])
        pairs = zip(items[item_index], templates[item_index])
        text = " ".join(
            rng.choice(pool) if rng.random() < mutation_rate else token
            for token, pool in pairs
        )
        return rng.choice([str, str, str.lower, str.title, str.upper])(text)

    texts, items = {
        doc_id: f"{generate_variation()} {generate_variation()}"
        for doc_id in range(200)
    }, dict(enumerate(map(" ".join, items)))
    matches_df = find_contamination(
        docs(texts.items()), frame(items.items(), queries.SCHEMAS["benchmark"])
    )
    assert_same_rows(
        matches_df.withColumn("doc", matches_df.doc.rank),
        plain_templates.leaks(texts, items),
    )


def test_drop_contaminated_keeps_only_clean_documents(corpus, leaks):
    assert set(collect_by_doc_id(drop_contaminated(corpus, leaks))) == {
        doc_id for doc_id, case in enumerate(CASES.values()) if case[1] is None
    }


def test_does_not_match_item_split_across_documents(docs, frame):
    docs_df = docs(
        [
            (1, ORIGINAL_QUESTION[:49]),
            (2, ORIGINAL_QUESTION[49:52]),
            (3, ORIGINAL_QUESTION[57:]),
        ]
    )
    assert (
        find_contamination(
            docs_df, frame(BENCHMARK_ITEMS, queries.SCHEMAS["benchmark"])
        ).count()
        == 0
    )


def test_matches_mostly_numeric_item_with_different_numbers(docs, frame):
    template = "{0} - sort these, append {0} and average {0}"
    item, variation = (
        template.format(", ".join(map(str, range(first, first + 10))))
        for first in (1, 50)
    )
    texts = [
        f"{generate_text(1, 20)} {variation} {generate_text(2, 20)}",
        f"7 8 {variation} 9",
        item,
        variation.replace("append", "drop"),
        "1 " * 40,
    ]
    matches = find_contamination(
        docs(enumerate(texts)), frame([(1, item)], queries.SCHEMAS["benchmark"])
    ).collect()
    actual = {row.doc.rank: (row.coverage, row.reparameterised) for row in matches}
    assert actual == {0: (1.0, True), 1: (1.0, True), 2: (1.0, False)}


def test_empty_benchmark_returns_no_matches(corpus, frame):
    assert (
        find_contamination(corpus, frame([], queries.SCHEMAS["benchmark"])).count() == 0
    )


def test_query_flags_all_copies_and_only_overlapping_documents(spark, samples, sample):
    items = {row["item_id"]: row["text"] for row in sample("benchmark")}
    results = collect_by_doc_id(queries.decontamination(spark, samples))
    for row in sample("documents"):
        text, result = row["text"] or "", results[row["doc_id"]]
        if any(item in text for item in items.values()):
            assert result["contaminated"]
        elif result["contaminated"]:
            words, normalised_text = items[result["item_id"]].split(), " ".join(
                text.split()
            )
            assert any(
                " ".join(words[start : start + 7]) in normalised_text
                for start in range(len(words) - 6)
            )
    assert any(result["contaminated"] for result in results.values())
    reference_matches = plain_templates.leaks(
        {row["doc_id"]: row["text"] for row in sample("documents")}, items
    )
    sorted_matches = sorted(
        (match for match in reference_matches if match[-1]),
        key=lambda match: (match[3], -match[1]),
    )
    flagged = {
        doc_id: (row["item_id"], row["coverage"])
        for doc_id, row in results.items()
        if row["contaminated"]
    }
    assert flagged == {
        doc_id: (item_id, coverage)
        for doc_id, item_id, _, coverage, *_ in sorted_matches
    }
