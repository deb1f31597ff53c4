"""Per-text statistics shared by the quality classifier and the quality rules."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwatch.llm.batches import histograms, offsets_to_row_indices, to_utf8_buffer
from lotwatch.llm.hashing import P2
from lotwatch.llm.words import Words

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
LETTER, CAPITAL, DIGIT, SPACE, PUNCTUATION, SYMBOL, OTHER = range(
    len(CHARACTER_CLASSES)
)

# Characters typical of tables, templates and spam rather than prose.
SYMBOLS = "#*$%&|<>"


def classify_character(character: str) -> int:
    """Return a character's class. As in word splitting, only ASCII whitespace counts as space."""
    category = unicodedata.category(character)
    if character in " \t\n\v\f\r":
        return SPACE
    if character in SYMBOLS:
        return SYMBOL
    if category in ("Lu", "Lt"):
        return CAPITAL
    return {"L": LETTER, "M": LETTER, "N": DIGIT, "P": PUNCTUATION}.get(
        category[0], OTHER
    )


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count code points by class, with one row per text and one column per class."""
    data, offsets = to_utf8_buffer(texts)
    n_classes = len(CHARACTER_CLASSES)
    # Non-ASCII bytes get a placeholder class, in which only UTF-8 continuation bytes will remain.
    class_table = bytes(
        classify_character(chr(byte)) if byte < 0x80 else n_classes
        for byte in range(256)
    )
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    # Most bytes are lowercase letters, so skip them here and count them by subtraction.
    other_idx = np.flatnonzero(byte_classes != LETTER)
    classes = byte_classes[other_idx]
    other_bytes = data[other_idx]
    other_offsets = np.searchsorted(other_idx, offsets)
    code_points = np.frombuffer(
        other_bytes[other_bytes >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    classes[other_bytes >= 0xC0] = np.array(
        [classify_character(chr(code_point)) for code_point in distinct]
    )[inverse]
    counts = histograms(
        offsets_to_row_indices(other_offsets), classes, len(texts), n_classes + 1
    )[:, :n_classes]
    counts[:, LETTER] += np.diff(offsets - other_offsets)
    return counts


def count_repeated_words(words: Words, width: int = 3) -> np.ndarray:
    """Count the words in each text covered by n-grams of size ``width`` that repeat within it."""
    starts = _find_repeat_candidates(words, width)
    n_words = len(words.owner)
    # Factorizing after each word keeps the n-gram ids small and collision-free.
    ngram_ids = words.owner[starts]
    for offset in range(width):
        ngram_ids = _factorize(
            ngram_ids * n_words + _factorize(words.to_arrow().take(starts + offset))
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(n_words, bool)
    for offset in range(width):
        covered[repeated_starts + offset] = True
    return np.bincount(words.owner[covered], minlength=len(words.per_text))


def count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and total bytes of non-blank lines that repeat an earlier line, per text."""
    counts = np.zeros((2, len(texts)), np.int64)
    for index, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        lines = [line for line in text.split(b"\n") if line.strip()]
        if n_duplicates := len(lines) - len(distinct := set(lines)):
            counts[:, index] = n_duplicates, sum(map(len, lines)) - sum(
                map(len, distinct)
            )
    return counts[0], counts[1]


def _find_repeat_candidates(words: Words, width: int) -> np.ndarray:
    """Return the start indices of n-grams whose hash matches another n-gram in the same text."""
    starts = words.windows(width)
    salted_hashes = (
        words.sketches(width)[starts] + words.owner[starts].view(np.uint64) * P2
    )
    # Pack the position into the low bits of the hash, so a plain sort can replace an argsort.
    index_bits = len(words.owner).bit_length()
    packed = np.sort(salted_hashes >> index_bits << index_bits | starts.view(np.uint64))
    matches = np.flatnonzero((packed[1:] ^ packed[:-1]) >> index_bits == 0)
    is_candidate = np.zeros(len(packed), bool)
    is_candidate[matches] = is_candidate[matches + 1] = True
    return (packed[is_candidate] & (1 << index_bits) - 1).view(np.int64)


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
