"""Helpers for vectorized text processing in sub-batches of bounded byte size."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Sized so that a sub-batch's per-byte and per-word arrays fit in the CPU cache.
SUB_BATCH_BYTES = 1 << 19


def iter_sub_batches(
    texts: pa.Array, target_bytes: int = SUB_BATCH_BYTES
) -> Iterator[slice]:
    """Split a batch into row slices, each under twice ``target_bytes`` or a single long text."""
    lengths = pc.binary_length(texts).to_numpy()
    crossings = np.flatnonzero(np.diff(np.cumsum(lengths) // target_bytes, prepend=0))
    oversized_ends = np.flatnonzero(lengths > target_bytes) + 1
    split_points = np.unique(
        np.concatenate([[0, len(texts)], crossings, oversized_ends])
    )
    return (slice(start, stop) for start, stop in pairwise(split_points.tolist()))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer, with the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array, given the row offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def histograms(
    row_indices: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    """Count elements by row and bin, returning an ``(n_rows, n_bins)`` matrix."""
    return np.bincount(row_indices * n_bins + bins, minlength=n_rows * n_bins).reshape(
        -1, n_bins
    )


def map_texts_to_struct(
    text_col: str,
    func: Callable[[pa.Array], Columns],
    fields: str,
    target_bytes: int = SUB_BATCH_BYTES,
) -> Column:
    """Apply ``func`` to sub-batches of texts and return one struct of ``fields`` per text.

    Before ``func`` is called, nulls become empty strings and invalid UTF-8 is replaced with U+FFFD.
    """
    output_schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(output_schema)

    def map_batch(texts: pa.Array) -> pa.Array:
        results = (
            func(texts[batch_slice])
            for batch_slice in iter_sub_batches(texts, target_bytes)
        )
        return pa.concat_arrays(
            [pa.record_batch(cols, arrow_schema).to_struct_array() for cols in results]
        )

    return arrow_udf(map_batch, output_schema)(
        make_valid_utf8(coalesce(text_col, lit("")))
    )


def flat_map_texts(
    df: DataFrame,
    key: Column,
    func: Callable[[pa.Array, pa.Array], Iterator[Columns]],
    fields: str,
    target_bytes: int = SUB_BATCH_BYTES,
) -> DataFrame:
    """Flat-map ``func(keys, texts)`` over sub-batches, returning rows of ``key`` and ``fields``.

    Output is streamed from the task, so a text may produce any number of rows. Nulls and invalid
    UTF-8 are handled as in ``map_texts_to_struct``.
    """
    keyed_df = df.select(key, make_valid_utf8(coalesce("text", lit(""))))
    output_schema = StructType(
        [keyed_df.schema[0], *StructType.fromDDL(fields)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.columns
            for batch_slice in iter_sub_batches(texts, target_bytes):
                for cols in func(keys[batch_slice], texts[batch_slice]):
                    yield pa.record_batch(cols, arrow_schema)

    return keyed_df.mapInArrow(flat_map_batches, output_schema)
