"""Tests for language identification: cross-parsing correctness and held-out accuracy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm.language_id import (
    count_phrases,
    fit_language_model,
    identify_language,
    build_suffix_automaton,
)
from lotwatch.llm.queries import language_predictions, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    collect_by_id,
    make_documents,
    make_numbered_documents,
    make_random_text,
)

ALPHABETS = {"latin": "etaoin", "greek": "αβγδεζ", "kana": "あいうえおか"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_random_text(i, 50, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for i in range(9)
    ]
    rows += [
        (None, make_random_text(99, 9), "latin"),
        (1, "xyz", None),
        (2, None, "none"),
        (3, "42", "math"),
    ]
    return fit_language_model(make_documents(spark, rows * 2))


def reference_phrase_count(reference: bytes, text: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", max_size=30), min_size=1),
)
def test_phrase_counts_match_naive_longest_match_search(reference, texts):
    padded = np.array(
        [list(text.encode().ljust(30, b"\0")) for text in texts], np.uint8
    )
    counts = count_phrases(build_suffix_automaton(reference.encode()), padded.T)
    assert counts.tolist() == [
        reference_phrase_count(reference.encode(), text.encode()) for text in texts
    ]


def test_prediction_uses_full_text(spark, model):
    greek = make_random_text(50, 300_000, ALPHABETS["greek"])
    latin = make_random_text(51, 20_000, ALPHABETS["latin"])
    rows = [
        (1, f"{latin} {greek}"),
        (2, latin[:40].upper()),
        (None, "あい"),
        (None, "あい"),
    ]
    predictions = identify_language(make_documents(spark, rows), model).collect()
    assert [row.lang_pred for row in predictions] == ["greek", "latin", "kana", "kana"]


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.langs == sorted(ALPHABETS)
    for row in identify_language(
        make_numbered_documents(spark, EDGE_CASE_TEXTS), model
    ).collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    docs = make_documents(spark, [(1, "same text", "b"), (1, "same text", "a")])
    prediction = identify_language(docs, fit_language_model(docs)).first()
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(docs, max_languages=1)


def test_empty_input_and_column_passthrough(spark, model):
    empty_docs = make_numbered_documents(spark, [])
    docs = make_numbered_documents(spark, EDGE_CASE_TEXTS)
    assert identify_language(empty_docs, model).collect() == []
    untrained_predictions = identify_language(docs, fit_language_model(empty_docs))
    assert {row.lang_pred for row in untrained_predictions.collect()} == {"und"}
    assert_passes_columns_through(
        lambda df: identify_language(df, model), docs, ("score",)
    )


def test_held_out_accuracy(spark, sample):
    predictions = collect_by_id(language_predictions(spark, sample))
    docs = [
        d
        for d in read_table(spark, sample, "documents").collect()
        if predictions[d.doc_id].held_out
    ]
    is_correct = [predictions[doc.doc_id].lang_pred == doc.lang for doc in docs]
    assert len(is_correct) > 150 and sum(is_correct) >= 0.97 * len(is_correct)
