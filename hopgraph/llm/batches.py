"""Vectorised helpers for processing text batches within a task, as flat arrays with offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Bounds memory regardless of Spark's batch size: a slice's working arrays take roughly 50 times its text size.
SLICE_BYTES = 1 << 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def text_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies `function` to slices of whole, non-null texts (see `slice_by_bytes`)."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, slice_bytes):
                yield function(texts[row_slice])

    # Mark as nondeterministic so the optimizer does not inline the UDF into a later filter and evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous row slices of about `slice_bytes` bytes each. Longer texts are never split."""
    bounds = find_run_offsets(
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // slice_bytes
    )
    return [slice(start, end) for start, end in pairwise(bounds.tolist())]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no group spans two batches. The input must be sorted by the integer column `key`."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = int(find_run_offsets(batch[key].to_numpy())[-2])
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all `columns` are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so any subset of the output bits can be used as a hash."""
    values = (values ^ (values >> 32)) * np.uint64(_HASH_MULTIPLIER)
    return values ^ (values >> 29)


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each `values[start:end]` using prefix sums."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), _HASH_MULTIPLIER, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(len(values) + 1, pow(_HASH_MULTIPLIER, -1, 2**64), np.uint64)
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a null-free string or binary array, along with its row offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array in which each row holds the raw bytes of one segment of `values`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` on ASCII whitespace. Returns the flattened words and each text's offsets into them."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points of `texts` and each text's offsets into them."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        [len(text) for text in texts]
    )


def map_characters(
    code_points: np.ndarray, function: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map `function` over the characters in `code_points`, calling it once per distinct character."""
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), dtype)
    lookup[counts > 0] = [
        function(chr(code_point)) for code_point in np.flatnonzero(counts)
    ]
    return lookup.take(code_points)
