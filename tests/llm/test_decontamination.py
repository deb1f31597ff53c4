"""Tests that the prefix-filtered join exactly matches a brute-force reference search."""

import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from lotwatch.llm import decontamination
from lotwatch.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from lotwatch.llm.definitions import BENCHMARK_OVERLAP
from lotwatch.llm.queries import benchmark_overlap
from lotwatch.operators.skew import salted_join
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_query,
    assert_passes_columns_through,
    make_documents,
    make_numbered_documents,
    make_random_text,
)
from tests.support import assert_same_rows


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_search(
    rows: list[tuple], items: list[tuple], ngram_size: int = 13
) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + width]):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted_ids,
                0 < len(words) <= 20 * len(matched_positions),
            )
        )
    return results


def assert_matches_reference_search(spark, rows, items, rule=ContaminationRule()):
    result_df = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), rule
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert_same_rows(
        result_df.select(*columns), reference_search(rows, items, rule.window)
    )


def test_edge_case_documents_and_benchmark_items(cluster_like):
    item_text = make_random_text(1, 30)
    first_twelve_words = " ".join(make_random_text(1, 30).split()[:12])
    items = [
        (9, item_text),
        (10, item_text),
        (10, item_text),
        (None, make_random_text(2, 15)),
        (11, "One"),
        (12, "la " * 14),
    ]
    items += [(20 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, item_text),
        (None, first_twelve_words),
        (50, item_text),
        (50, item_text),
        (50, "x"),
    ]
    rows += [
        (51, item_text.upper().replace(" ", ",\n")),
        (52, f"{make_random_text(3, 250_000)} {item_text}"),
        (53, f"{make_random_text(2, 15)} {make_random_text(4, 285)}"),
        (54, f"{make_random_text(2, 15)} {make_random_text(4, 286)}"),
    ]
    assert_matches_reference_search(cluster_like, rows, items)


def test_distinguishes_words_with_common_prefix(spark):
    item_text = " ".join(f"longprefix{index:02d}a" for index in range(13))
    assert_matches_reference_search(
        spark, [(1, item_text), (2, item_text.replace("05a", "05b"))], [(1, item_text)]
    )


@pytest.mark.parametrize("cell_bits", [1, 22])
def test_dense_overlaps_match_reference_regardless_of_filter_selectivity(
    spark, monkeypatch, cell_bits
):
    monkeypatch.setattr(decontamination, "_MAX_CELL_BITS", cell_bits)
    rng = random.Random(cell_bits)

    def make_random_rows(n_rows: int, min_words: int, max_words: int) -> list[tuple]:
        lengths = (rng.randint(min_words, max_words) for _ in range(n_rows))
        return list(
            enumerate(" ".join(rng.choices("abcd", k=length)) for length in lengths)
        )

    assert_matches_reference_search(
        spark,
        make_random_rows(200, 0, 40),
        make_random_rows(25, 2, 9),
        ContaminationRule(5),
    )


def test_joins_on_rarest_shingle_in_corpus(spark, monkeypatch):
    calls = []
    original_occurrences = decontamination._occurrences

    def occurrences_spy(probes, prefixes):
        calls.append(
            (probes.where("token IS NOT NULL").count(), prefixes.first().offset)
        )
        return original_occurrences(probes, prefixes)

    monkeypatch.setattr(decontamination, "_occurrences", occurrences_spy)
    common_text = make_random_text(1, 12)
    rows = list(enumerate([f"{common_text} rare", *[common_text] * 50]))
    assert_matches_reference_search(spark, rows, [(1, f"{common_text} rare")])
    assert calls == [(1, 10)]


def test_join_on_skewed_passage_is_distributed_across_tasks(spark, monkeypatch):
    session = spark.newSession()
    max_task_fractions = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")

    def salted_join_spy(*args):
        joined = salted_join(*args)
        partition_ids = (
            joined.select(spark_partition_id().alias("task")).toPandas().task
        )
        max_task_fractions.append(partition_ids.value_counts(normalize=True).max())
        return joined

    monkeypatch.setattr(decontamination, "salted_join", salted_join_spy)
    shared_passage = make_random_text(0, 13)
    rows = [
        (index, f"{make_random_text(index, 5)} {shared_passage}")
        for index in range(1, 600)
    ]
    assert_matches_reference_search(
        session, rows, [(1, shared_passage), (2, shared_passage)]
    )
    assert len(max_task_fractions) == 2 and max(max_task_fractions) < 0.2


def test_empty_tables(spark):
    assert_matches_reference_search(spark, [], [(1, make_random_text(1, 20))])
    assert_matches_reference_search(spark, [(1, make_random_text(1, 20))], [])


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs = make_numbered_documents(
        spark, [make_random_text(1, 20), make_random_text(2, 20), None]
    )
    items = [(1, make_random_text(1, 20))]

    def decontaminate(df):
        return drop_contaminated(df, make_benchmark(spark, items))

    assert {row.doc_id for row in decontaminate(docs).collect()} == {1, 2}
    assert_passes_columns_through(decontaminate, docs)


def test_query_matches_reference_sql(spark, sample):
    assert_same_rows(
        benchmark_overlap(spark, sample), run_query(sample, BENCHMARK_OVERLAP)
    )
