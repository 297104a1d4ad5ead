import re
import string
import unicodedata
from itertools import groupby

from hopgraph.llm import queries
from hopgraph.llm.unit_dedup import remove_repeated_units
from tests.llm.made_up import collect_by_doc_id, generate_text

ONE, TWO, THREE = (generate_text(seed, 12) for seed in range(3))


def collect_kept_text(df):
    return {doc_id: row["kept_text"] for doc_id, row in collect_by_doc_id(df).items()}


def normalise(segment):
    folded = unicodedata.normalize("NFKC", segment).casefold()
    content_chars = set(folded) - set(string.punctuation + string.whitespace)
    return (
        " ".join(re.sub(r"[.,;:!?]+(?!\S)", "", folded).split())
        if content_chars
        else ""
    )


def reference_sentence_dedup(text, seen):
    """Return the deduplicated text and the spans of duplicates too short to remove. Adds sentences to `seen`."""
    units = []
    for line_number, line in enumerate(re.finditer(".*\n?", text)):
        sentences = [
            sentence
            for sentence in re.finditer(r"(?s).*?[.!?][ \t]+|.+", line[0])
            if normalise(sentence[0])
        ]
        boundaries = [
            line.start(),
            *(line.start() + sentence.start() for sentence in sentences[1:]),
            line.end(),
        ]
        for sentence, start, end in zip(sentences, boundaries, boundaries[1:]):
            content = normalise(sentence[0])
            units.append(
                (
                    content in seen,
                    line_number,
                    len(sentences),
                    len(content.encode()),
                    start,
                    end,
                )
            )
            seen.add(content)
    output_chars, retained_spans = list(text), []
    for run in (
        list(run)
        for is_duplicate, run in groupby(units, lambda unit: unit[0])
        if is_duplicate
    ):
        for _, line, n_in_line, _, start, end in run:
            is_whole_line = sum(unit[1] == line for unit in run) == n_in_line
            end -= text[end - 1] == "\n" and not is_whole_line
            if is_whole_line or sum(unit[3] for unit in run) >= 30:
                output_chars[start:end] = [""] * (end - start)
            else:
                retained_spans.append(f"{start}:{end}")
    return "".join(output_chars), ",".join(retained_spans)


def test_line_dedup_matches_sequential_reference(spark, samples, sample):
    seen, expected = set(), {}
    for row in sorted(sample("documents"), key=lambda row: row["doc_id"]):
        expected[row["doc_id"]] = ""
        for line in re.findall(".*\n?", row["text"] or ""):
            normalised = normalise(line)
            if not normalised or normalised not in seen:
                expected[row["doc_id"]] += line
            seen.add(normalised)
    assert (
        collect_kept_text(
            remove_repeated_units(
                queries.load_table(spark, samples, "documents"), "line"
            )
        )
        == expected
    )


def test_keeps_first_occurrence_and_reports_original_offsets(docs):
    uppercase_variant = ONE.upper().replace(" ", ",  ")
    rows = [
        (2, f"é😀\n{uppercase_variant}\n{TWO}\nok\n{TWO}"),
        (1, f"ok\n{ONE}"),
        (None, ONE),
    ]
    actual = collect_by_doc_id(remove_repeated_units(docs(rows)))
    assert [actual[doc_id]["kept_text"] for doc_id in (1, 2, None)] == [
        f"ok\n{ONE}",
        f"é😀\n{TWO}\n",
        "",
    ]
    removed = [
        rows[0][1][span["start"] : span["end"]] for span in actual[2]["removed_spans"]
    ]
    assert removed == [f"{uppercase_variant}\n", f"ok\n{TWO}"]


def test_paragraph_dedup_requires_full_match(docs):
    rows = [(1, f"{ONE}\n{TWO}\n\n{THREE}"), (2, f"{ONE} {TWO}\n \n{ONE}")]
    assert collect_kept_text(remove_repeated_units(docs(rows), "paragraph")) == {
        1: rows[0][1],
        2: ONE,
    }


def test_sentence_dedup_removes_passage_within_line(docs):
    passage = f"{ONE}. No. {TWO}! {THREE}."
    rows = [(1, f"first {passage} and so on"), (2, f"second {passage}\nnext line")]
    assert collect_kept_text(remove_repeated_units(docs(rows))) == {
        1: rows[0][1],
        2: f"second {ONE}. \nnext line",
    }


def test_removes_duplicate_lines_regardless_of_length(docs):
    menu = "Home\nNews\nAbout us\nYes. No.\n"
    rows = [
        (1, menu + ONE),
        (2, f"{TWO}\n{menu}{THREE}"),
        (3, "La la.\n" * 50),
        (4, "new\nYes. No.\nnewer"),
    ]
    actual = collect_kept_text(remove_repeated_units(docs(rows)))
    assert actual == {
        1: menu + ONE,
        2: f"{TWO}\n{THREE}",
        3: "La la.\n",
        4: "new\nnewer",
    }


def test_removes_runs_of_short_duplicate_sentences_but_keeps_isolated_ones(docs):
    dialogue = "Who is it? It is me. Come in! Sit down. Thank you. "
    rows = [
        (1, f"Dr. {ONE}. {dialogue}One end"),
        (2, f"{TWO}. {dialogue}Another end"),
        *[(3, f"Dr. {THREE}")] * 20,
    ]
    actual = {
        (row.doc_id, row.kept_text)
        for row in remove_repeated_units(docs(rows)).collect()
    }
    assert actual == {rows[0], (2, f"{TWO}. Another end"), rows[2]}


def test_lines_with_different_signs_or_operators_are_not_duplicates(docs):
    rows = [
        (1, "if (x == 1)\nbalance: -500\nI use C++\n3.14\n}"),
        (2, "if (x != 1)\nbalance: +500\nI use C#\n3,14\n}"),
    ]
    actual = collect_kept_text(
        remove_repeated_units(docs([*rows, (3, "BALANCE  -500 !\nＩ use c++.\nnew")]))
    )
    assert actual == dict(rows) | {3: "new"}


def test_identical_rows_with_same_doc_id_both_keep_their_text(docs):
    assert [
        row.kept_text
        for row in remove_repeated_units(docs([(1, ONE), (1, ONE)])).collect()
    ] == [ONE, ONE]


def test_query_matches_reference_and_accounts_for_every_character(
    spark, samples, sample
):
    actual = collect_by_doc_id(queries.substring_dedup(spark, samples))
    seen = set()
    for row in sorted(sample("documents"), key=lambda row: row["doc_id"]):
        text, result = row["text"] or "", actual[row["doc_id"]]
        assert (result["text"], result["spared_spans"]) == reference_sentence_dedup(
            text, seen
        )
        boundaries = [
            0,
            *map(int, re.findall(r"\d+", result["removed_spans"])),
            len(text),
        ]
        assert result["text"] == "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        assert result["n_removed"] == len(text) - len(result["text"])
    assert any(row["n_removed"] for row in actual.values()) and any(
        row["spared_spans"] for row in actual.values()
    )
