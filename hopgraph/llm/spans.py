"""Remove spans from documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from hopgraph.llm.batches import make_struct_array, slice_by_bytes
from hopgraph.llm.documents import join_on_doc_key, with_struct_fields

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_spans(
    docs: DataFrame, spans: DataFrame, content: Column, output_col: str
) -> DataFrame:
    """Remove `spans(doc, start, end)` from `content`. Offsets are in code points for strings and bytes for binary.

    Adds the remaining content as `output_col`, the merged `removed_spans` at their original offsets, and their total
    length `n_removed`. If `spans` has an `is_spared` column, flagged spans are listed in `spared_spans`, not removed.
    """

    def remove_from_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for contents, span_lists in batches:
            for chunk in slice_by_bytes(contents):
                merged = [
                    _merge_spans(row or []) for row in span_lists[chunk].to_pylist()
                ]
                yield make_struct_array(
                    removed_spans=pa.array(merged, _SPANS_TYPE),
                    n_removed=pa.array(
                        [sum(end - start for start, end in row) for row in merged],
                        pa.int64(),
                    ),
                    **{
                        output_col: pa.array(
                            map(_delete_spans, contents[chunk].to_pylist(), merged),
                            contents.type,
                        )
                    },
                )

    content_type = docs.select(content).dtypes[0][1]
    return_schema = f"removed_spans array<struct<start: long, end: long>>, n_removed long, {output_col} {content_type}"
    span_filters = {"removed_spans": lit(True)}
    if "is_spared" in spans.columns:
        span_filters = {
            "removed_spans": ~col("is_spared"),
            "spared_spans": col("is_spared"),
        }
    span = struct("start", "end")
    aggregations = (
        sort_array(collect_list(when(condition, span))).alias(name)
        for name, condition in span_filters.items()
    )
    docs = join_on_doc_key(docs, spans.groupBy("doc").agg(*aggregations))
    docs = docs.withColumns({name: coalesce(name, array()) for name in span_filters})
    return with_struct_fields(
        docs,
        arrow_udf(remove_from_batches, return_schema).asNondeterministic()(
            content, "removed_spans"
        ),
    )


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans. The input must be sorted."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _delete_spans(content: str | bytes, spans: list[tuple[int, int]]) -> str | bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(content)]
    return content[:0].join(
        content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
