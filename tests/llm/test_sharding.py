"""Tests for sharding: weighted placement, localized rebalancing and contiguous slots."""

from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit, md5

from lotwatch.llm.queries import read_table, shard_layout
from lotwatch.llm.sharding import (
    assign_shards,
    build_uniform_topology,
    shard_placement,
    with_new_shard,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    collect_by_id,
    make_documents,
    make_numbered_documents,
)

N_KEYS = 40_000
UNEVEN_TOPOLOGY = {
    "east": {"a": {0: 1, 1: 3}, "b": {2: 2, 3: 0}},
    "west": {"a": {4: 1.5, 5: 0.5}},
    "north": {"a": {6: 1}, "b": {7: 1}},
}


def count_shard_moves(spark, old_topology, new_topology) -> Counter:
    shards = (
        shard_placement(col("id"), topology)["shard"]
        for topology in (old_topology, new_topology)
    )
    return Counter(map(tuple, spark.range(N_KEYS).select(*shards).collect()))


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_distributes_keys_by_shard_weight(spark):
    counts = count_shard_moves(spark, UNEVEN_TOPOLOGY, UNEVEN_TOPOLOGY)
    shares = [10 * counts[shard, shard] / N_KEYS for shard in range(8)]
    assert shares == pytest.approx([1, 3, 2, 0, 1.5, 0.5, 1, 1], rel=0.07)


@pytest.mark.parametrize("n_shards", [1, 5, 8, 11])
def test_adding_shard_moves_only_its_share_of_keys(spark, n_shards):
    topology = build_uniform_topology(n_shards)
    move_counts = {
        pair: n
        for pair, n in count_shard_moves(
            spark, topology, with_new_shard(topology)
        ).items()
    }
    assert {new for old, new in move_counts if old != new} == {n_shards}
    n_moved = sum(n for (old, new), n in move_counts.items() if old != new)
    assert n_moved / N_KEYS == pytest.approx(1 / (n_shards + 1), rel=0.07)


def test_increasing_shard_weight_moves_keys_only_into_its_region(spark):
    new_topology = {**UNEVEN_TOPOLOGY, "west": {"a": {4: 4, 5: 0.5}}}
    moves = [
        pair
        for pair in count_shard_moves(spark, UNEVEN_TOPOLOGY, new_topology)
        if pair[0] != pair[1]
    ]
    assert {new for _, new in moves} == {4, 5} and (4, 5) not in moves


def test_reweighting_within_rack_moves_keys_only_within_that_rack(spark):
    new_topology = {**UNEVEN_TOPOLOGY, "west": {"a": {4: 1, 5: 1}}}
    assert {
        pair
        for pair in count_shard_moves(spark, UNEVEN_TOPOLOGY, new_topology)
        if pair[0] != pair[1]
    } == {(4, 5)}


def test_slots_for_edge_case_rows_are_independent_of_partitioning(spark):
    rows = [*enumerate([*EDGE_CASE_TEXTS * 20, "x" * 3_000_000])]
    rows += [(None, "a"), (None, "b"), (1, ""), (1, "")]
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    first, second = (
        assign_shards(docs, UNEVEN_TOPOLOGY).withColumn("text", md5("text")).collect()
        for docs in (
            make_documents(spark, rows),
            make_documents(other_session, rows[::-1]).repartition(3),
        )
    )
    assert len(first) == len(rows) and sorted(first, key=str) == sorted(second, key=str)
    assert len({row.shard for row in first if row.doc_id == 1}) == 1
    assert_contiguous_slots(first)


def test_empty_input_and_column_passthrough(spark):
    assert (
        assign_shards(make_numbered_documents(spark, []), UNEVEN_TOPOLOGY).count() == 0
    )
    docs = make_numbered_documents(spark, EDGE_CASE_TEXTS)
    assert_passes_columns_through(
        lambda df: assign_shards(df, UNEVEN_TOPOLOGY), docs, ("shard", "slot")
    )


@pytest.mark.parametrize(
    "topology", [{}, {"r": {"a": {0: 0}}}, {"r": {"a": {0: 1}, "b": {0: 1}}}]
)
def test_rejects_invalid_topology(spark, topology):
    with pytest.raises(ValueError):
        shard_placement(lit(1), topology)


def test_writes_each_shard_in_slot_order(spark, output):
    write_shards(
        assign_shards(
            make_numbered_documents(spark, ["x"] * 500), build_uniform_topology(4)
        ),
        output,
    )
    slots_by_shard = [
        [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"]
        ]
        for shard_dir in Path(output).glob("region=*/rack=*/shard=*")
    ]
    assert len(slots_by_shard) == 4 and sum(map(len, slots_by_shard)) == 500
    assert all(
        [slot.as_py() for slot in slots] == list(range(len(slots)))
        for slots in slots_by_shard
    )


def test_query_computes_checksum_for_every_document(spark, sample):
    layout = collect_by_id(shard_layout(spark, sample))
    for doc in read_table(spark, sample, "documents").collect():
        row, data = layout[doc.doc_id], doc.text.encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, crc32(data))
        assert row.shard in range(8) and row.grown_shard in (row.shard, 8)
    assert_contiguous_slots(layout.values())


def test_query_computes_checksums_after_sharding(spark, sample, monkeypatch):
    def assign_shards_and_append_suffix(docs, *args, **kwargs):
        return assign_shards(docs, *args, **kwargs).withColumn(
            "text", concat("text", lit("!"))
        )

    monkeypatch.setattr(
        "lotwatch.llm.queries.assign_shards", assign_shards_and_append_suffix
    )
    layout = collect_by_id(shard_layout(spark, sample))
    for doc in read_table(spark, sample, "documents").collect():
        row = layout[doc.doc_id]
        data = f"{doc.text}!".encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, crc32(data))
