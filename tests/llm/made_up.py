"""Synthetic text data for tests."""

from random import Random

SYLLABLES = {
    "ka": "ka ki ku ta te to mi mo na ni ra ro su".split(),
    "bl": "bl ör ög fj äv dy gg yx wy lb".split(),
    "zh": "жи ве те до бро зем ля ры ба".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "12 34",
    "😀 é\u00a0ß İ ΑΣ \u2028 漢字",
]
EDGE_CASE_TEXTS += ["a" * 30_000, "ab " * 20_000]


def words(seed, count, language="ka"):
    rng = Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(seed, count, language="ka"):
    return " ".join(words(seed, count, language))


def collect_by_doc_id(df):
    """Collect DataFrame rows as dictionaries keyed by `doc_id`, asserting that it is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}
