"""Tests for quality rules: exact counts and filtering by distance to language references."""

import random
from dataclasses import replace

import numpy as np
import pytest

from lotwatch.llm.definitions import QUALITY_BASE_COUNTS
from lotwatch.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    fit_references,
    jensen_shannon_distance,
)
from lotwatch.llm.queries import quality_verdicts, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_query,
    assert_passes_columns_through,
    collect_by_id,
    make_documents,
    make_numbered_documents,
    make_random_text,
)
from tests.support import assert_same_rows

STOP_WORDS = {"en": ["the", "of", "and", "to"], "de": ["der", "die", "und", "zu"]}


def make_text_in_language(lang: str, seed: int, n_words: int = 150) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(STOP_WORDS[lang])} {word}"
        for word in make_random_text(seed, n_words).split()
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (seed, make_text_in_language(lang, seed), lang)
        for lang in STOP_WORDS
        for seed in range(20)
    ]
    rows += [
        (90, "$$$ " * 300, "en"),
        (91, None, "en"),
        (92, "too few", "xx"),
        (93, "", None),
    ]
    return fit_references(make_documents(spark, rows), n_common=4)


def test_jensen_shannon_distance_of_known_histograms():
    distances = jensen_shannon_distance(
        np.array([[5, 5, 0], [0, 0, 3], [1, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, np.sqrt(1.5 - 0.75 * np.log2(3))])


def test_references_contain_common_words_and_ignore_noise(references):
    assert {
        reference.lang: set(reference.common_words) for reference in references
    } == {lang: set(words) for lang, words in STOP_WORDS.items()}
    assert references[0].class_shares == pytest.approx(
        references[1].class_shares, abs=0.02
    )


def test_applies_base_and_distribution_rules(spark, references):
    valid_text = make_text_in_language("de", 77)
    texts = [
        valid_text,
        valid_text.upper(),
        valid_text.replace(" ", "$$ "),
        make_random_text(78, 300),
        make_text_in_language("en", 79, 20),
    ]
    actual = collect_by_id(
        apply_quality_rules(make_numbered_documents(spark, texts), references)
    )
    assert [(actual[i].base_failed, actual[i].kept) for i in range(5)] == [
        (False, True),
        (False, False),
        (False, False),
        (False, False),
        (True, False),
    ]
    assert actual[0].nearest_lang == "de" and actual[3].word_distance > 0.5


def test_short_texts_are_exempt_from_distribution_rules(spark, references):
    docs = make_numbered_documents(
        spark, ["LOUD AND SHORT", make_random_text(1, 40, "ABC")]
    )
    actual = collect_by_id(
        apply_quality_rules(docs, references, replace(QualityRules(), min_words=1))
    )
    assert (actual[0].kept, actual[1].kept) == (True, False)


def test_applies_only_base_rules_without_references(spark):
    docs = make_documents(
        spark, [(None, make_random_text(1, 60).upper()), (2, None), (2, None)]
    )
    actual = apply_quality_rules(
        docs, fit_references(make_numbered_documents(spark, []))
    )
    expected = [(None, True, None), (2, False, None), (2, False, None)]
    assert_same_rows(actual.select("doc_id", "kept", "class_distance"), expected)


def test_empty_input_and_column_passthrough(spark, references):
    def apply_rules(docs):
        return apply_quality_rules(docs, references)

    assert apply_rules(make_numbered_documents(spark, [])).collect() == []
    assert_passes_columns_through(
        apply_rules,
        make_numbered_documents(spark, EDGE_CASE_TEXTS),
        ("kept", "n_words"),
    )


def test_counts_very_long_text_without_truncation(spark, references):
    text = " ".join(f"w{index}" for index in [*range(300_000), 0, 1, 2, 3])
    actual = apply_quality_rules(
        make_numbered_documents(spark, [text]), references
    ).first()
    assert (actual.n_words, actual.n_repeat_words) == (300_004, 8)


def test_counts_match_reference_query(spark, sample, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(seed, seed, "ab") for seed in range(80)),
        "a b a b a",
        "a b a",
    ]
    make_numbered_documents(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (sample, str(tmp_path)):
        actual = quality_verdicts(spark, data_dir)
        assert_same_rows(
            actual.select(actual.columns[:7]), run_query(data_dir, QUALITY_BASE_COUNTS)
        )


def test_verdicts_match_labels(spark, sample):
    verdicts = quality_verdicts(spark, sample).filter("NOT base_failed")
    rows = verdicts.join(read_table(spark, sample, "labels"), "doc_id").collect()
    for quality in (0, 1):
        predictions = [row.kept for row in rows if row.quality == quality]
        assert len(predictions) > 10 and predictions.count(bool(quality)) >= 0.95 * len(
            predictions
        )
