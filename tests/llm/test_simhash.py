"""Tests that SimHash covering masks find all near-duplicates, regardless of bucket size."""

import random

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm import simhash
from lotwatch.llm.queries import read_table, simhash_groups
from lotwatch.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    make_documents,
    make_numbered_documents,
    make_random_text,
)
from tests.support import assert_same_rows


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1) if words else 0)]
    bits = "".join(
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    )
    return int(
        "".join(
            str(int(2 * bits[i::64].count("1") > len(shingles))) for i in range(64)
        ),
        2,
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_components(fingerprints: set[int], radius: int = 4) -> dict:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= radius
    )
    return find_connected_components(fingerprints, edges)


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components({value for _, value in fingerprints})
    fingerprints_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (i for i, other in fingerprints_with_id if other in components[value]),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


@settings(database=None, deadline=None)
@given(st.sets(st.integers(0, 63), min_size=6), st.integers(0, 5), st.randoms())
def test_at_least_one_mask_excludes_all_differing_bits(free_positions, radius, rng):
    free_bits = sum(1 << bit for bit in free_positions)
    differing_bits = sum(1 << bit for bit in rng.sample(sorted(free_positions), radius))
    masks = build_covering_masks(free_bits, radius)
    assert any(mask & differing_bits == 0 for mask in masks)
    assert all(
        mask & free_bits and (mask | free_bits) % 2**64 == 2**64 - 1 for mask in masks
    )


@pytest.mark.parametrize(("radius", "max_bucket"), [(4, 1024), (4, 16), (2, 4)])
def test_spanning_edges_yield_same_components_as_brute_force(
    cluster_like, radius, max_bucket
):
    rng = random.Random(radius)
    fingerprints = {0, 2**63, 2**64 - 1}
    for n_varying in (9, 20, 64):
        centre, varying_positions = rng.getrandbits(64), rng.sample(
            range(64), n_varying
        )
        for _ in range(300):
            fingerprints.add(
                centre
                ^ sum(
                    1 << bit for bit in rng.sample(varying_positions, rng.randint(1, 8))
                )
            )
    signed_rows = [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints]
    fingerprints_df = cluster_like.createDataFrame(signed_rows, "fingerprint long")
    edges = find_spanning_edges(fingerprints_df, radius, max_bucket)
    actual = find_connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges.collect()]
    )
    assert actual == reference_components(fingerprints, radius)


@pytest.mark.parametrize("piece_members", [1, 50, 10**6])
def test_each_bucket_yields_one_star_graph_per_component(monkeypatch, piece_members):
    monkeypatch.setattr(simhash, "_PIECE_MEMBERS", piece_members)
    rng = random.Random(1)
    buckets = [
        sorted(rng.sample(range(1 << 10), rng.randint(2, 60))) for _ in range(80)
    ]
    batch = pa.record_batch({"members": [[0, 1], *buckets]}).slice(1)
    actual = [
        (e["a"], e["b"])
        for edge_batch in simhash._build_spanning_forests(2, [batch])
        for e in edge_batch.to_pylist()
    ]
    memberships = [
        item
        for bucket in buckets
        for item in reference_components(set(bucket), 2).items()
    ]
    assert_same_rows(
        actual,
        [
            (min(component), node)
            for node, component in memberships
            if node > min(component)
        ],
    )


def test_groups_match_reference_for_edge_case_and_long_texts(cluster_like):
    words = make_random_text(1, 600).split()
    edited_texts = [
        " ".join([*words[:pos], "edit", *words[pos + 1 :]]) for pos in range(0, 600, 20)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *edited_texts,
                make_random_text(2, 300_000),
                *["copied text"] * 40,
            ]
        )
    ]
    rows += [(None, "copied  TEXT"), (None, "alone"), (3, "one"), (3, "another")]
    actual = find_near_duplicate_groups(
        make_documents(cluster_like, rows), 4, 4
    ).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert_same_rows(unsigned_rows, reference_groups(rows))


def test_keeps_one_row_per_group_and_shuffles_texts_once(cluster_like, capsys):
    rows = [
        (None, "a"),
        (7, "a", "en"),
        (7, "a", "de"),
        (8, "A"),
        (None, "b"),
        (9, None),
        (10, ""),
    ]
    deduplicated = drop_near_duplicates(make_documents(cluster_like, rows)).select(
        "doc_id", "text", "lang"
    )
    deduplicated.explain()
    plan_above_scan = capsys.readouterr().out.partition("ExistingRDD")[0]
    assert plan_above_scan.count("Exchange ") == 1
    assert_same_rows(deduplicated, [(7, "a", "de"), (None, "b", None), (9, None, None)])


def test_empty_input_and_column_passthrough(spark):
    assert drop_near_duplicates(make_numbered_documents(spark, [])).count() == 0
    assert_passes_columns_through(
        drop_near_duplicates, make_numbered_documents(spark, EDGE_CASE_TEXTS)
    )


def test_query_matches_brute_force_reference(spark, sample):
    docs = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_groups(docs)
    ]
    assert_same_rows(simhash_groups(spark, sample).drop("component_size"), expected)
