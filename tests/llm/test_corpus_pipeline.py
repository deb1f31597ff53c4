"""Integration tests for each corpus pipeline stage and for the pipeline end to end."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from lotwatch.files import FileSystem
from lotwatch.llm.queries import read_table
from lotwatch.session import materialize
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS
from tests.llm.test_decontamination import reference_search
from tests.llm.test_sharding import assert_contiguous_slots
from tests.llm.test_simhash import reference_groups
from tests.support import SimulatedFailure, assert_same_rows


def run_stages(spark, docs, data_dir) -> list[list]:
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    return results


def n_words(rows) -> int:
    return sum(len((row.text or "").encode().split()) for row in rows)


def assert_stages_match_inputs(spark, results, data_dir) -> None:
    filtered, deduplicated, decontaminated, mixed, sharded = results
    groups = reference_groups([(row.doc_id, row.text) for row in filtered])
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        {min_doc_id for _, _, min_doc_id in groups}
    )
    items = read_table(spark, data_dir, "benchmark").collect()
    contamination = reference_search(
        [(row.doc_id, row.text) for row in deduplicated], items
    )
    assert {row.doc_id for row in decontaminated} == {
        row[0] for row in contamination if not row[-1]
    }
    assert n_words(mixed) == pytest.approx(1.5 * n_words(decontaminated), abs=11)
    assert Counter(row[: len(mixed[0])] for row in sharded) == Counter(
        map(tuple, mixed)
    )
    assert_contiguous_slots(sharded)


def test_sample_corpus(spark, sample):
    docs = read_table(spark, sample, "documents")
    results = run_stages(spark, docs, sample)
    assert (
        docs.count()
        > len(results[0])
        > len(results[1])
        > len(results[2])
        > docs.count() / 2
    )
    assert_stages_match_inputs(spark, results, sample)
    assert_same_rows(corpus_pipeline.run(spark, sample), map(tuple, results[-1]))


def test_edge_case_rows_and_extra_columns(cluster_like, sample):
    docs = read_table(cluster_like, sample, "documents")
    edge_case_rows = [
        (-1 - index, text, None, None, None)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    long_text = "\n".join(row.text for row in docs.orderBy("doc_id").take(12))
    extra_docs = cluster_like.createDataFrame(
        [*edge_case_rows, (None, long_text, None, None, None)], docs.schema
    )
    input_df = (
        docs.union(docs)
        .union(extra_docs)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    )
    results = run_stages(cluster_like, materialize(input_df), sample)
    assert_stages_match_inputs(cluster_like, results, sample)
    assert {row[name] for row in results[-1] for name in CONFLICTING_COLUMNS} == {
        "mine"
    }


def test_failed_run_resumes_after_last_completed_stage(
    spark, sample, output, monkeypatch
):
    scratch_files = []

    def filter_even_ids(spark, docs, data_dir):
        filtered_df = materialize(docs.filter("doc_id % 2 = 0"))
        scratch_files.extend(filtered_df.inputFiles())
        return filtered_df

    def simulate_failure(spark, docs, data_dir):
        raise SimulatedFailure

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", filter_even_ids), ("second", simulate_failure)],
    )
    with pytest.raises(SimulatedFailure):
        corpus_pipeline.run(spark, sample, output)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", simulate_failure), ("second", filter_even_ids)],
    )
    expected = read_table(spark, sample, "documents").filter("doc_id % 2 = 0").collect()
    assert_same_rows(corpus_pipeline.run(spark, sample, output), map(tuple, expected))
    assert scratch_files and not any(
        FileSystem(spark, path).exists(path) for path in scratch_files
    )


def test_empty_corpus(spark, sample):
    empty_df = materialize(read_table(spark, sample, "documents").limit(0))
    assert run_stages(spark, empty_df, sample) == [[]] * 5
