"""Vectorized text operations match their plain Python equivalents."""

import re
import string

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm.batches import iter_sub_batches
from lotwatch.llm.hashing import xxh64
from lotwatch.llm.words import ALPHANUMERIC, WORD_PATTERN, split_words

TEXTS = st.lists(st.text(st.sampled_from("aB1 \n\t\x00\x1c,_é漢😀\xa0")), max_size=6)
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def group_words_by_text(words) -> list[list[str]]:
    indices = np.arange(len(words.owner))
    tokens = [word.decode() for word in words.joined(indices, indices + 1)]
    return [
        tokens[start:end]
        for start, end in zip(words.bounds, words.bounds[1:], strict=False)
    ]


@settings(database=None, deadline=None)
@given(TEXTS)
def test_split_words_matches_regex_tokenization(texts):
    array = pa.array(["sliced off", *texts])[1:]
    assert group_words_by_text(split_words(array)) == [
        re.findall(WORD_PATTERN, text) for text in texts
    ]
    assert group_words_by_text(split_words(array, ALPHANUMERIC)) == [
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(ASCII_LOWERCASE_TABLE)
        )
        for text in texts
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 30), max_size=20))
def test_sub_batches_cover_input_and_have_bounded_size(lengths):
    sub_batches = [
        lengths[span]
        for span in iter_sub_batches(pa.array(["x" * n for n in lengths], "string"), 10)
    ]
    assert sum(sub_batches, []) == lengths
    assert all(len(batch) == 1 or sum(batch) < 20 for batch in sub_batches)


def test_xxh64_matches_reference_across_input_lengths():
    rng = np.random.default_rng(1)
    data = rng.bytes(1000)
    lengths = np.append(np.repeat(np.arange(260), 130), [700, 1000])
    starts = rng.integers(0, len(data) - lengths + 1)
    for subset in (slice(None), slice(None, None, 50)):
        ranges = zip(starts[subset], (starts + lengths)[subset], strict=True)
        expected = [
            xxhash.xxh64_intdigest(data[start:end], 42) for start, end in ranges
        ]
        assert (
            xxh64(data, starts[subset], (starts + lengths)[subset], 42).tolist()
            == expected
        )
