"""Tests that source mixing samples each source to its target size."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, length

from lotwatch.llm.mixing import (
    Mixture,
    mix_sources,
    plan_mix,
    with_source_targets,
    word_count,
)
from lotwatch.llm.queries import MIXTURE, source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    make_documents,
    make_numbered_documents,
    make_random_text,
)

SOURCES = ["Zeta", "alpha", "", "～", "😀", None]


def reference_targets(sizes: dict, mixture: Mixture) -> dict:
    """Compute targets by repeatedly capping sources at max_epochs and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, [*mixture.weights] * len(sizes), strict=False))
    targets, remaining_budget = {}, mixture.budget * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        over_limit = [
            source
            for source in shares
            if shares[source] > mixture.max_epochs * sizes[source]
        ]
        if not over_limit:
            return targets | shares
        for source in over_limit:
            targets[source] = mixture.max_epochs * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def corpus(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(0, 200_000),
        *(make_random_text(i, rng.randint(1, 900)) for i in range(300)),
    ]
    rows = [
        (index, text, None, rng.choice(SOURCES)) for index, text in enumerate(texts)
    ]
    return make_documents(
        spark, [*rows, (None, "no id", None, "alpha"), (999, None, None, "wordless")]
    )


def assert_meets_targets(rows, mixture: Mixture) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes, mixture).items():
        source_rows = by_source[source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5 + 1e-6
        assert all(row.taken <= mixture.max_epochs * row.size for row in source_rows)
        assert sum(row.partial > 0 for row in source_rows) <= 1
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


@pytest.mark.parametrize("budget", [0, 0.3, 1.5, 1.9, 5])
def test_targets_match_iterative_redistribution(spark, budget):
    rng = random.Random(budget)
    sizes = {
        name: rng.choice([0, 50, rng.randint(1, 9999)])
        for name in [*SOURCES, *"bcdefgh"]
    }
    sizes_df = spark.createDataFrame(
        list(sizes.items()), "source string, source_size long"
    )
    mixture = Mixture((5, 2, 1), budget, 2)
    actual = {
        row.source: row.target
        for row in with_source_targets(sizes_df, mixture).collect()
    }
    assert actual == pytest.approx(reference_targets(sizes, mixture))


def test_assigns_weights_round_robin_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    names = [*SOURCES, *(f"host{number}" for number in range(5000))]
    sizes = {name: int(rng.lognormvariate(5, 3)) for name in names}
    sizes_df = session.createDataFrame(
        list(sizes.items()), "source string, source_size long"
    )
    targets = with_source_targets(sizes_df, MIXTURE)
    actual = {row.source: row.target for row in targets.collect()}
    assert actual == pytest.approx(reference_targets(sizes, MIXTURE))
    assert len(targets.inputFiles()) > 2


def test_mix_matches_plan_and_meets_targets(spark, cluster_like):
    docs = corpus(spark).withColumn("size", word_count())
    plan = plan_mix(docs, MIXTURE, col("size")).collect()
    assert all(row.size == len((row.text or "").encode().split()) for row in plan)
    assert_meets_targets(plan, MIXTURE)

    docs_with_length = (
        corpus(cluster_like).repartition(5).withColumn("n_chars", length("text"))
    )
    mixed = mix_sources(docs_with_length, MIXTURE)
    word_counts = Counter()
    assert mixed.dtypes == docs_with_length.dtypes
    texts = {row.doc_id: row.text for row in plan}
    for row in mixed.collect():
        assert texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        word_counts[row.doc_id] += len(row.text.encode().split())
    assert dict(word_counts) == {row.doc_id: row.taken for row in plan if row.taken}


def test_respects_named_weights_and_seed(spark):
    docs = make_documents(
        spark, [(i, "w", None, ["web", None, "spam"][i % 3]) for i in range(300)]
    )
    mixes = [
        mix_sources(docs, Mixture({"web": 3, None: 1}, budget=0.2, seed=seed)).collect()
        for seed in (1, 2)
    ]
    assert all(
        Counter(row.source for row in mix) == {"web": 45, None: 15} for mix in mixes
    )
    assert set(mixes[0]) != set(mixes[1])


def test_rows_with_duplicate_ids_are_sampled_at_same_rate(spark):
    docs = make_documents(
        spark,
        [
            (1, make_random_text(1, 10)),
            (1, make_random_text(1, 10)),
            (1, make_random_text(2, 20)),
        ],
    )
    plan = plan_mix(docs, Mixture((1,), budget=1.5, max_epochs=2), word_count())
    assert sorted(row.taken for row in plan.collect()) == [15, 15, 30]


def test_empty_input_and_column_passthrough(spark):
    assert mix_sources(make_numbered_documents(spark, []), MIXTURE).count() == 0
    docs = make_numbered_documents(spark, EDGE_CASE_TEXTS)
    assert_passes_columns_through(lambda df: mix_sources(df, MIXTURE), docs)


def test_query_meets_targets(spark, sample):
    assert_meets_targets(source_mix(spark, sample).collect(), MIXTURE)
