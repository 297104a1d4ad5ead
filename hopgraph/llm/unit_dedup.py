"""Deduplicate lines, paragraphs or sentences by hashing their normalised text."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode, row_number, struct
from xxhash import xxh3_128_digest

from hopgraph.llm.batches import text_udf
from hopgraph.llm.documents import doc_key, materialise_table, clean_utf8
from hopgraph.llm.spans import remove_spans
from hopgraph.scratch import release

# For each unit type: the block delimiter, and an optional delimiter for units within a block.
UNIT_DELIMITERS = {
    "paragraph": (re.compile(r"\n\s*\n"), None),
    "line": (re.compile(r"\n"), None),
    "sentence": (re.compile(r"\n"), re.compile(r"[.!?][ \t]+")),
}

# `size` is the normalised length in bytes. `before` and `after` count the preceding and following units in the block.
_UNIT_FIELDS = "start: long, end: long, digest: binary, size: int, before: int, after: int, has_break: boolean"
_UNITS_TYPE = pa.list_(
    pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "digest": pa.binary()}
        | {
            "size": pa.int32(),
            "before": pa.int32(),
            "after": pa.int32(),
            "has_break": pa.bool_(),
        }
    )
)
# Punctuation stripped from the end of each word, and bytes that do not form a unit on their own.
_SENTENCE_PUNCTUATION = b".,;:!?"
_PUNCTUATION_AND_WHITESPACE = (string.punctuation + string.whitespace).encode()


def remove_repeated_units(
    docs: DataFrame, unit: str = "sentence", min_length: int = 30
) -> DataFrame:
    """Deduplicate text units across the corpus, keeping the first occurrence by `doc_id` and then by offset.

    `unit` is "paragraph", "line" or "sentence". Sentence mode further splits lines at sentence boundaries, so it also
    detects passages pasted into the middle of a line. Units are compared by a 128-bit digest, ignoring case, Unicode
    form, whitespace and any .,;:!? at the end of a word. Signs and operators are significant, so "x != -1" and "x == 1"
    differ. Lines and paragraphs containing only ASCII punctuation and whitespace are kept.

    Duplicate lines and paragraphs are removed regardless of length. Part of a line is removed only if its run of
    consecutive duplicate units has at least `min_length` bytes, so unique text does not lose an isolated "Dr." or "1.".
    Duplicates kept for this reason are listed in `spared_spans`; there are none when `min_length` is 0.

    Adds `kept_text`, `removed_spans` (maximal spans, in code points of the original text) and `n_removed`. Duplicate
    rows count as a single occurrence. Different texts with the same id are ordered by a hash of the text.
    """
    split_udf = text_udf(
        partial(_split_into_units, *UNIT_DELIMITERS[unit]),
        f"array<struct<{_UNIT_FIELDS}>>",
    )
    units = docs.select(doc_key().alias("doc"), split_udf(clean_utf8()).alias("units"))
    units = materialise_table(
        units.select("doc", posexplode("units").alias("index", "unit")).select(
            "doc", "index", "unit.*"
        )
    )
    position = struct("doc", "start")
    digest_stats = units.groupBy("digest").agg(
        F.min(position).alias("earliest"), count("*").alias("n_occurrences")
    )
    repeated_digests = materialise_table(digest_stats.filter("n_occurrences > 1"))
    duplicates = (
        units.join(repeated_digests, "digest")
        .filter(position > col("earliest"))
        .drop(*repeated_digests.columns)
    )
    spans = materialise_table(_find_duplicate_spans(duplicates, min_length))
    release(units, repeated_digests)
    return remove_spans(docs, spans, clean_utf8(), "kept_text")


def _find_duplicate_spans(duplicates: DataFrame, min_length: int) -> DataFrame:
    """Return `(doc, start, end, is_spared)` for each duplicate unit.

    A unit is marked for removal if its run covers the whole block or has at least `min_length` bytes.
    """
    duplicates = duplicates.repartition("doc").distinct()
    duplicates = duplicates.withColumn(
        "run",
        col("index") - row_number().over(Window.partitionBy("doc").orderBy("index")),
    )
    run_aggs = {
        "run_first": F.min("index"),
        "run_last": F.max("index"),
        "run_size": F.sum("size"),
    }
    duplicates = duplicates.withColumns(
        {
            name: agg.over(Window.partitionBy("doc", "run"))
            for name, agg in run_aggs.items()
        }
    )
    covers_block = expr("run_first <= index - before AND run_last >= index + after")
    # Keep the line break when removing only the end of a line; otherwise the remainder would merge with the next line.
    end = col("end") - (col("has_break") & ~covers_block).cast("long")
    is_spared = ~covers_block & (col("run_size") < min_length)
    return duplicates.select(
        "doc", "start", end.alias("end"), is_spared.alias("is_spared")
    )


def _split_into_units(
    block_ends: re.Pattern, unit_ends: re.Pattern | None, texts: pa.Array
) -> pa.Array:
    return pa.array(
        [list(_iter_units(text, block_ends, unit_ends)) for text in texts.to_pylist()],
        _UNITS_TYPE,
    )


def _iter_units(
    text: str, block_ends: re.Pattern, unit_ends: re.Pattern | None
) -> Iterator[tuple]:
    """Yield a tuple matching `_UNIT_FIELDS` for each unit.

    Segments containing only punctuation and whitespace are merged into an adjacent unit in the same block.
    """
    for block_start, block_end in _pieces(text, block_ends, 0, len(text)):
        segments = _pieces(text, unit_ends, block_start, block_end)
        units = [
            (start, content)
            for start, end in segments
            if (content := _normalise_unit(text[start:end]))
        ]
        start = block_start
        for n_before, (_, content) in enumerate(units):
            n_after = len(units) - n_before - 1
            end = units[n_before + 1][0] if n_after else block_end
            yield start, end, xxh3_128_digest(content), len(
                content
            ), n_before, n_after, text[end - 1] == "\n"
            start = end


def _pieces(
    text: str, delimiter: re.Pattern | None, start: int, end: int
) -> Iterator[tuple[int, int]]:
    boundaries = (
        [match.end() for match in delimiter.finditer(text, start, end)]
        if delimiter
        else []
    )
    return pairwise([start, *boundaries, end])


def _normalise_unit(segment: str) -> bytes:
    normalised = unicodedata.normalize("NFKC", segment).casefold().encode()
    if not normalised.lstrip(_PUNCTUATION_AND_WHITESPACE):
        return b""
    return b" ".join(
        [
            stripped
            for word in normalised.split()
            if (stripped := word.rstrip(_SENTENCE_PUNCTUATION))
        ]
    )
