from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from hopgraph.llm.queries import SCHEMAS
from tests.llm.made_up import collect_by_doc_id, generate_text

BENCHMARK_ITEM = generate_text(-1, 30)


def write_tables(frame, directory, documents, extra_columns=()):
    docs_df = frame(documents, SCHEMAS["documents"]).withColumns(
        dict.fromkeys(extra_columns, lit("mine"))
    )
    docs_df.write.parquet(f"{directory}/documents.parquet")
    frame([(1, BENCHMARK_ITEM), (None, None)], SCHEMAS["benchmark"]).write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, frame, tmp_path):
    clean_texts = {
        doc_id: generate_text(doc_id + 10, 80, "ka" if doc_id % 2 else "bl")
        for doc_id in range(60)
    } | {61: generate_text(5, 20_000)}
    rows = [
        (doc_id, text, "ka" if doc_id % 2 else "bl", "web", len(text))
        for doc_id, text in clean_texts.items()
    ]
    dropped_texts = [
        generate_text(0, 80, "zh"),
        None,
        "",
        clean_texts[1],
        clean_texts[61] + " ka",
        f"{generate_text(2, 40)} {BENCHMARK_ITEM}",
    ]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(dropped_texts, 100)
    ]
    # The email address is synthetic.
    rows += [
        rows[0],
        (None, generate_text(3, 50), None, None, None),
        (70, f"{generate_text(4, 50)} kami@example.org", "ka", "web", 0),
    ]
    extra_columns = [
        "row",
        "doc",
        "spans",
        "score",
        "rejected",
        "fingerprint",
        "sanitised_text",
        "item_id",
    ]

    actual = collect_by_doc_id(
        corpus_pipeline.run(spark, write_tables(frame, tmp_path, rows, extra_columns))
    )
    masked = f"{generate_text(4, 50)} [EMAIL]"
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == clean_texts | {
        None: generate_text(3, 50),
        70: masked,
    }
    assert (actual[70]["n_chars"], actual[None]["n_chars"]) == (len(masked), None)
    assert all(
        len(row["token_ids"]) == 4 * row["n_tokens"] > 0 for row in actual.values()
    )
    assert {row[name] for row in actual.values() for name in extra_columns} == {"mine"}


def test_stages_preserve_schema_on_empty_input(spark, frame, tmp_path):
    input_dir = write_tables(frame, tmp_path, [])
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, input_dir)
        assert result_df.collect() == []
        assert (
            result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
        )


# The email address is synthetic.
TWICE = (5, generate_text(5, 80))
LETTER = (6, f"{generate_text(6, 80)} kami@example.org")
LEAK = (7, f"{generate_text(7, 200_000)} {BENCHMARK_ITEM}")
ROWS_WITHOUT_LETTERS = [(1, None), (2, ""), (3, " \n"), (None, None)]
DUPLICATE_ID_ROWS = [
    (8, generate_text(8, 80)),
    (8, generate_text(9, 80)),
    (None, generate_text(10, 80)),
]
EDGE_CASE_ROWS = [*ROWS_WITHOUT_LETTERS, TWICE, TWICE, LETTER, LEAK, *DUPLICATE_ID_ROWS]
EXPECTED_ROWS_BY_STAGE = {
    "language_id": [TWICE, TWICE, LETTER, LEAK, *DUPLICATE_ID_ROWS],
    "simhash_dedup": [(1, None), TWICE, LETTER, LEAK, *DUPLICATE_ID_ROWS],
    "decontamination": [
        *ROWS_WITHOUT_LETTERS,
        TWICE,
        TWICE,
        LETTER,
        *DUPLICATE_ID_ROWS,
    ],
    "pii_sanitisation": [
        *ROWS_WITHOUT_LETTERS,
        TWICE,
        TWICE,
        (6, f"{generate_text(6, 80)} [EMAIL]"),
        LEAK,
        *DUPLICATE_ID_ROWS,
    ],
    "bpe_codec": EDGE_CASE_ROWS,
}


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_STAGE)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, frame, tmp_path, name
):
    extra_columns = [
        "row",
        "doc",
        "spans",
        "score",
        "rejected",
        "fingerprint",
        "item_id",
        "version",
        "hash",
        "anchor",
    ]
    input_dir = write_tables(
        frame,
        tmp_path,
        [(*row, row[1] and "ka", None, None) for row in EDGE_CASE_ROWS],
        extra_columns,
    )
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, input_dir)
    actual = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        EXPECTED_ROWS_BY_STAGE[name]
    )
    assert {row[column] for row in actual for column in extra_columns} == {"mine"}
    assert result_df.dtypes == docs_df.dtypes or all(
        row.n_tokens == 0 for row in actual if not row.text
    )
