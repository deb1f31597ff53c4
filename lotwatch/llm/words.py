"""Vectorized word splitting for batches of texts, without creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lotwatch.llm.batches import offsets_to_row_indices, to_utf8_buffer
from lotwatch.llm.hashing import P1, read_lanes

# Spark regex that matches a word as defined by ``PRESERVE_CASE``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Byte translation tables that map every separator to a space. ASCII whitespace is always a
# separator; ``ALPHANUMERIC`` also treats every other non-alphanumeric ASCII character as one.
PRESERVE_CASE = re.sub(rb"\s", b" ", bytes(range(256)))
LOWER_CASE = PRESERVE_CASE.lower()
ALPHANUMERIC = re.sub(rb"[^a-z0-9\x80-\xff]", b" ", LOWER_CASE)

_SPACE_BYTE = ord(" ")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch."""

    data: bytes
    """The UTF-8 encoded words, each followed by one space."""
    starts: np.ndarray
    """Byte offsets of the words in ``data``."""
    bounds: np.ndarray
    """Offsets of the texts in the word sequence."""
    owner: np.ndarray
    """Row index of the text that each word belongs to."""

    @property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow string array, including their trailing spaces."""
        buffers = pa.py_buffer(self.starts), pa.py_buffer(self.data)
        return pa.LargeStringArray.from_buffers(len(self.owner), *buffers)

    def windows(self, ngram_size: int) -> np.ndarray:
        """Return the start index of every word n-gram that lies within a single text."""
        last_word_rows = self.owner[ngram_size - 1 :]
        return np.flatnonzero(self.owner[: len(last_word_rows)] == last_word_rows)

    def sketches(self, ngram_size: int) -> np.ndarray:
        """Compute a cheap hash of every word n-gram, including those that cross text boundaries.

        Only each word's length and first eight bytes are hashed. Equal n-grams have equal hashes,
        so the result identifies candidates for an exact comparison.
        """
        lengths = np.diff(self.starts).view(np.uint64)
        prefixes = read_lanes(self.data)[self.starts[:-1]] << (
            64 - 8 * np.minimum(lengths, 8)
        )
        prefixes += lengths
        hashes = np.zeros(max(len(prefixes) - ngram_size + 1, 0), np.uint64)
        for offset in range(ngram_size):
            hashes ^= prefixes[offset : offset + len(hashes)]
            hashes = (hashes ^ hashes >> 32) * P1
        return hashes ^ hashes >> 32

    def joined(self, start: np.ndarray, stop: np.ndarray) -> list[bytes]:
        """Return the space-separated words in each ``[start, stop)`` range."""
        data = self.data
        ends = (self.starts[stop] - 1).tolist()
        return [
            data[a:b] for a, b in zip(self.starts[start].tolist(), ends, strict=True)
        ]


def split_words(texts: pa.Array, translation_table: bytes = PRESERVE_CASE) -> Words:
    """Split texts into words. ``texts`` must not contain nulls."""
    raw, offsets = to_utf8_buffer(texts)
    terminated = np.insert(raw, offsets[1:], _SPACE_BYTE)
    translated = np.frombuffer(
        terminated.tobytes().translate(translation_table), np.uint8
    )
    in_word = translated != _SPACE_BYTE
    is_word_end = np.zeros_like(in_word)
    is_word_end[1:] = in_word[:-1] & ~in_word[1:]
    data = translated[in_word | is_word_end]
    text_offsets = np.searchsorted(
        np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
    )
    starts = np.append(0, np.flatnonzero(data == _SPACE_BYTE) + 1)
    return Words(
        data.tobytes(), starts, text_offsets, offsets_to_row_indices(text_offsets)
    )
