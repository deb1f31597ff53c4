"""Tests that fast-path token counts match the tokenizer library."""

import sys
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from lotwatch.llm import token_counts as counting
from lotwatch.llm.queries import TOKENIZER, read_table, token_counts
from lotwatch.llm.token_counts import (
    count_tokens,
    count_tokens_per_text,
    resolve_tokenizer_path,
    find_single_token_strings,
)
from lotwatch.llm.vocabularies import ByteLevelBpe, load_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    make_documents,
    make_numbered_documents,
    make_random_text,
)
from tests.support import assert_same_rows

FRAGMENTS = ["<|endoftext|>", "<|", "'", "s", "'ll", "the", "42", ".", "é"]
FRAGMENTS += [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "\u3000"]
FRAGMENTS += ["<s>", "\u2581", "\u0301", "Σ"]


@pytest.fixture(
    scope="module", params=[TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path))
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def counter(path):
    vocabulary = load_vocabulary(path)
    single_tokens = find_single_token_strings(vocabulary)
    cache = {}
    assert len(single_tokens) > 10_000
    return lambda texts: count_tokens_per_text(
        vocabulary, single_tokens, cache, pa.array(texts)
    ).tolist()


def expected(tokenizer: Tokenizer | SentencePieceProcessor, text: str | None) -> int:
    encode_kwargs = (
        {"add_special_tokens": False} if isinstance(tokenizer, Tokenizer) else {}
    )
    return len(tokenizer.encode(text or "", **encode_kwargs))


def test_matches_library_for_arbitrary_texts(library, counter):
    text_strategy = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map(
        "".join
    )

    @settings(database=None, deadline=None, max_examples=300)
    @given(st.lists(text_strategy, min_size=1))
    def assert_counts_match(texts):
        assert counter(texts) == [expected(library, text) for text in texts]

    assert_counts_match()


def test_matches_library_for_all_three_fragment_sequences(library, counter):
    texts = list(map("".join, product(FRAGMENTS, repeat=3)))
    assert counter(texts) == [expected(library, text) for text in texts]


def test_matches_library_across_unicode_range(library, counter):
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 211)]
    texts = [f"a{c}'s 1{c}\n\n {c}" for c in map(chr, code_points)]
    assert counter(texts) == [expected(library, text) for text in texts]


def test_entry_unreachable_by_merges_is_not_a_single_token():
    token_ids = {
        entry: index for index, entry in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(token_ids, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    vocabulary = ByteLevelBpe(tokenizer)
    single_tokens = find_single_token_strings(vocabulary)
    cache = {}
    assert single_tokens == token_ids.keys() - {"abc"}
    assert count_tokens_per_text(
        vocabulary, single_tokens, cache, pa.array(["abc", "bc"])
    ).tolist() == [2, 1]
    assert cache == {"abc": 2}


def test_token_count_cache_is_bounded(path, library, monkeypatch):
    monkeypatch.setattr(counting, "_MEMO_ENTRIES", 200)
    vocabulary, cache = load_vocabulary(path), {}
    for text in (make_random_text(seed, 100) for seed in range(9)):
        assert count_tokens_per_text(
            vocabulary, frozenset(), cache, pa.array([text])
        ) == expected(library, text)
        assert len(cache) <= 300


def test_counts_tokens_in_edge_case_rows(spark, path, library):
    texts = [*EDGE_CASE_TEXTS, make_random_text(1, 100_000), "x" * 50_000]
    rows = [*enumerate(texts), (None, "a"), (1, ""), (1, "")]
    actual = count_tokens(make_documents(spark, rows).coalesce(2), path)
    expected_counts = [(doc_id, expected(library, text)) for doc_id, text in rows]
    assert_same_rows(actual.select("doc_id", "n_tokens"), expected_counts)


def test_empty_input_and_column_passthrough(spark):
    def add_token_counts(docs):
        return count_tokens(docs, resolve_tokenizer_path(TOKENIZER))

    assert add_token_counts(make_numbered_documents(spark, [])).collect() == []
    assert_passes_columns_through(
        add_token_counts,
        make_numbered_documents(spark, EDGE_CASE_TEXTS).coalesce(1),
        ("n_tokens",),
    )


@pytest.mark.parametrize(
    "model", [models.WordPiece(), models.BPE(end_of_word_suffix="</w>")]
)
def test_rejects_unsupported_tokenizer(spark, tmp_path, model):
    Tokenizer(model).save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_numbered_documents(spark, []), tmp_path / "other.json")


def test_query_matches_library(spark, sample):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    docs = read_table(spark, sample, "documents").collect()
    expected_counts = [
        (doc.doc_id, len(doc.text.encode()), expected(tokenizer, doc.text))
        for doc in docs
    ]
    assert_same_rows(
        token_counts(spark, sample), [(*row, row[2] > 1024) for row in expected_counts]
    )
