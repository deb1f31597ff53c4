"""Substring deduplication using content-defined chunking.

Each text is split wherever a rolling gear hash has a local maximum within a radius. Chunk
boundaries therefore depend only on nearby bytes: an insertion only moves adjacent boundaries, and a
passage is chunked the same way wherever it appears. Only the first occurrence of each chunk digest
in the corpus counts as new. Everything between first occurrences is duplicate text.

First occurrences are found in a single aggregation with map-side partial aggregation, so even a
chunk shared by a third of the corpus is shuffled once per task. No self-join on chunks is needed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from lotwatch.llm.batches import (
    SUB_BATCH_BYTES,
    Columns,
    flat_map_texts,
    to_utf8_buffer,
)
from lotwatch.llm.rows import bind_once, document_key, with_lookup

# The gear hash shifts by one bit per byte, so its window in bytes equals its width in bits.
GEAR_WINDOW = 16
GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
# Any byte can be a chunk boundary, so long texts are scanned in blocks to limit memory use.
_SCAN_BLOCK_BYTES = 2 * SUB_BATCH_BYTES


def remove_repeated_passages(
    docs: DataFrame, radius: int = 24, min_repeat: int = 80
) -> DataFrame:
    """Remove runs of duplicate chunks of at least ``min_repeat`` bytes from each ``text``.

    A chunk is a duplicate if it occurs in a document with a smaller id (nulls first) or earlier in
    the same text. Chunks average twice ``radius`` bytes and end on word boundaries where possible.
    The parts of a passage outside its first and last chunk boundary are kept, about 60 bytes each
    by default, so a 50-word passage is almost always detected while short common phrases are not.
    A consecutively repeated word or line is split at every repetition, so it is also shortened in
    the first document that contains it.

    Adds ``removed``, the byte ranges removed from the original text, and ``n_removed_bytes``. No
    rows are dropped: a full duplicate gets an empty text, and a null text stays null. Rows with the
    same id and text count as one document, not as duplicates of each other. Texts that share an id
    are ordered by hash. Long texts are not truncated, and empty input produces empty output.
    """
    first_occurrences = (
        split_content_defined_chunks(docs, radius)
        .groupBy("digest_high", "digest_low")
        .agg(F.min(struct("doc.*", "start", "end")).alias("first"))
        .groupBy(struct("first.doc_id", "first.variant").alias("doc"))
        .agg(
            sort_array(collect_list(struct("first.start", "first.end"))).alias("spans")
        )
    )

    def deduplicate_text(match: Column) -> Column:
        def remove_duplicates(data: Column) -> Column:
            gaps = _span_gaps(
                coalesce(match["spans"], array()), coalesce(length(data), lit(0))
            )
            duplicate_spans = F.filter(
                gaps, lambda gap: _span_length(gap) >= max(min_repeat, 1)
            )
            return bind_once(duplicate_spans, partial(_remove_spans, data))

        return bind_once(make_valid_utf8("text").cast("binary"), remove_duplicates)

    return with_lookup(docs, document_key(), first_occurrences, deduplicate_text)


def split_content_defined_chunks(docs: DataFrame, radius: int = 24) -> DataFrame:
    """Split each ``doc`` into chunks with ``start`` and ``end`` byte offsets and a 128-bit digest.

    Chunks cover the text without overlap, except that only the first of consecutive identical
    chunks is emitted per megabyte. The rest are always duplicates, and a run of a single repeated
    byte would otherwise emit one chunk per byte.
    """
    if radius < 4:
        raise ValueError("radius must be at least 4 bytes, the length of a character")
    schema = "start int, end int, digest_high long, digest_low long"
    return flat_map_texts(
        docs, document_key().alias("doc"), partial(_generate_chunks, radius), schema
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, doubling the window each pass."""
    hashes, window = GEAR[data], 1
    while window < GEAR_WINDOW:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def _generate_chunks(radius: int, docs: pa.Array, texts: pa.Array) -> Iterator[Columns]:
    data, offsets = to_utf8_buffer(texts)
    content, is_boundary, boundaries = (
        data.tobytes(),
        _mark_chunk_boundaries(data, offsets, radius),
        offsets[:0],
    )
    for pos in range(0, len(is_boundary), _SCAN_BLOCK_BYTES):
        boundaries = np.append(
            boundaries[-1:],
            np.flatnonzero(is_boundary[pos : pos + _SCAN_BLOCK_BYTES]) + pos,
        )
        row_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        duplicates = _find_consecutive_duplicates(data, boundaries, row_idx)
        row_idx, starts, ends = (
            np.delete(values, duplicates)
            for values in (row_idx, boundaries[:-1], boundaries[1:])
        )
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        digests = b"".join(
            [xxhash.xxh3_128_digest(content[start:end]) for start, end in spans]
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        yield {
            "doc": docs.take(row_idx),
            "start": starts - offsets[row_idx],
            "end": ends - offsets[row_idx],
            "digest_high": high,
            "digest_low": low,
        }


def _mark_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return a mask of chunk boundaries, with an entry before each byte and after the last."""
    is_boundary = np.zeros(len(data) + 1, bool)
    lookback = GEAR_WINDOW + radius
    is_boundary[offsets] = True
    for pos in range(0, len(data), _SCAN_BLOCK_BYTES):
        block = data[pos : pos + lookback + _SCAN_BLOCK_BYTES + radius]
        peaks = _find_local_maxima(gear_hashes(block), radius) + pos
        row_idx = np.searchsorted(offsets, peaks, "right") - 1
        # Skip peaks near the edges of their text or block, as they would depend on bytes beyond it.
        is_interior = (peaks >= np.maximum(offsets[row_idx], pos) + lookback) & (
            peaks + radius < offsets[row_idx + 1]
        )
        is_boundary[
            _align_to_text_boundary(block, peaks[is_interior] - pos, radius) + pos
        ] = True
    return is_boundary


def _find_consecutive_duplicates(
    data: np.ndarray, boundaries: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Return the indices of chunks identical to the previous chunk in the same text."""
    lengths = np.diff(boundaries)
    candidates = (
        np.flatnonzero((lengths[1:] == lengths[:-1]) & (row_idx[1:] == row_idx[:-1]))
        + 1
    )
    lengths = lengths[candidates]
    starts = np.cumsum(lengths) - lengths
    positions = np.repeat(boundaries[candidates] - starts, lengths) + np.arange(
        lengths.sum()
    )
    is_equal = data[positions] == data[positions - np.repeat(lengths, lengths)]
    return candidates[np.logical_and.reduceat(is_equal, starts)]


def _find_local_maxima(values: np.ndarray, radius: int) -> np.ndarray:
    """Return the positions whose value is no less than the ``radius`` values on either side.

    Ties are included because every maximum is tied in text with a period of at most ``radius``.
    """
    if len(values) <= 2 * radius:
        return np.zeros(0, np.int64)
    rolling_max, window = values, 1
    while step := min(window, radius - window):
        rolling_max = np.maximum(rolling_max[:-step], rolling_max[step:])
        window += step
    neighbour_max = np.maximum(rolling_max[: -radius - 1], rolling_max[radius + 1 :])
    return np.flatnonzero(values[radius:-radius] >= neighbour_max) + radius


def _align_to_text_boundary(
    data: np.ndarray, positions: np.ndarray, max_shift: int
) -> np.ndarray:
    """Move each position past the next whitespace within ``max_shift``, or to a UTF-8 boundary."""
    breaks = np.append(np.flatnonzero(data <= ord(" ")) + 1, len(data) + max_shift + 1)
    word_boundary = breaks[np.searchsorted(breaks, positions, "right")]
    char_boundary = positions
    for _ in range(3):
        char_boundary = char_boundary + (data[char_boundary] & 0xC0 == 0x80)
    return np.where(
        word_boundary <= positions + max_shift, word_boundary, char_boundary
    )


def _span_length(span: Column) -> Column:
    return span["end"] - span["start"]


def _span_gaps(spans: Column, size: Column) -> Column:
    """Return the gaps around sorted ``spans`` in a text of ``size`` bytes, including empty gaps."""
    return zip_with(
        concat(array(lit(0)), spans["end"]),
        concat(spans["start"], array(size)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove ``spans`` from UTF-8 ``data``, returning the text, the spans and their total size."""
    remaining = transform(
        _span_gaps(spans, length(data)),
        lambda gap: substring(data, gap["start"] + 1, _span_length(gap)).cast("string"),
    )
    n_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + _span_length(span)
    )
    return struct(
        when(data.isNotNull(), concat_ws("", remaining)).alias("text"),
        spans.alias("removed"),
        n_removed.alias("n_removed_bytes"),
    )
