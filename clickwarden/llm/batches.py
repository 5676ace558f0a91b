"""Utilities for passing rows to NumPy in bounded slices, regardless of Spark's Arrow batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwarden.llm.arrays import sizes_to_offsets, run_start_mask, run_offsets

# Intermediate arrays are tens of times larger than the slice and should fit in the CPU cache.
SLICE_BYTES = 1 << 18

# Fixed per-row overhead, so that slices of empty strings are also bounded.
_ROW_BYTES = 64


def slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive rows into slices of about ``target_size``, never splitting a row."""
    bounds = run_offsets(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row_slice, texts)`` chunks of about ``target_bytes``. Nulls become empty strings."""
    # Casting a sliced array leaves a nonzero buffer offset, but some kernels assume it is zero.
    texts = pa.concat_arrays([texts]) if texts.offset else texts
    texts = texts.fill_null("").cast(pa.large_string())
    for row_slice in slices(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, target_bytes
    ):
        yield row_slice, texts[row_slice]


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, target_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to row slices of texts and any extra columns.

    Only the UDF's arguments leave the JVM, so other columns can have any name and type.
    """

    def apply_kernel(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        results = [
            kernel(chunk, *(column[row_slice] for column in extra_columns))
            for row_slice, chunk in iter_text_slices(texts, target_bytes)
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_kernel, return_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, payload_col: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key_col`` to about ``target_bytes`` of ``payload_col`` per batch.

    Rows with the same key stay in one batch, so the caller must bound the size of each group.
    """
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        group_offsets = run_offsets(run_start_mask(combined[key_col].to_numpy()))
        sizes = np.add.reduceat(
            pc.binary_length(combined[payload_col]).to_numpy(), group_offsets[:-1]
        )
        *complete, last = (
            combined[group_offsets[s.start] : group_offsets[s.stop]]
            for s in slices(sizes, target_bytes)
        )
        yield from complete
        pending = [last]
    yield from pending


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of a flat array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of a flat array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )
