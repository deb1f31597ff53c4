"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score, with its weight as the rate,
from a hash of the key and its own path. The child with the lowest score is selected, with
probability proportional to its weight. Scores are independent of siblings, so when weights change,
keys only move into or out of the changed subtrees, never between two unchanged ones.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from lotwatch.llm.prefix_sums import with_prefix_sum
from lotwatch.llm.rows import bind_once, flatten_struct
from lotwatch.operators.frames import unique_column_name

# Shard weights, keyed by region, rack and shard number.
Topology = Mapping[str, Mapping[str, Mapping[int, float]]]

LEVELS = ("region", "rack", "shard")


def build_uniform_topology(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> Topology:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order."""
    regions: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(n_shards):
        region, rack = divmod(shard // shards_per_rack, racks_per_region)
        regions.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[
            shard
        ] = 1.0
    return regions


def with_new_shard(topology: Topology, weight: float = 1.0) -> Topology:
    """Return the topology with a new shard in its own region, so keys only move to that shard.

    Adding it to an existing rack would increase the weight of that rack and its region, which
    would also move keys to their other shards.
    """
    shard = max(_list_shards(topology)) + 1
    return {**topology, f"region_of_shard{shard}": {"rack0": {shard: weight}}}


def shard_placement(key: Column, topology: Topology) -> Column:
    """Return the ``region``, ``rack`` and ``shard`` for a nullable key, hashed as a string."""
    shards = _list_shards(topology)
    if len(set(shards)) < len(shards):
        raise ValueError("a shard number stands in more than one rack")
    if not (regions := _build_weighted_nodes(topology, "")):
        raise ValueError("no shard has a positive weight")
    node_fields = "name: string, path: string, weight: double"
    schema = f"array<struct<{node_fields}>>"
    for _ in LEVELS[1:]:
        schema = f"array<struct<{node_fields}, children: {schema}>>"

    def select_child(children: Column) -> Column:
        def score_child(child: Column) -> Column:
            key_hash = shiftrightunsigned(
                xxhash64(key.cast("string"), child["path"]), 12
            )
            score = -log((key_hash + 0.5) / 2**52) / child["weight"]
            return struct(score.alias("wait"), child.alias("child"))

        return array_min(transform(children, score_child))["child"]

    def descend(children: Column, names: list[Column]) -> Column:
        if len(names) < len(LEVELS) - 1:
            return bind_once(
                select_child(children),
                lambda node: descend(node["children"], [*names, node["name"]]),
            )
        path = [*names, select_child(children)["name"].cast("int")]
        return struct(
            *(name.alias(level) for name, level in zip(path, LEVELS, strict=True))
        )

    return descend(from_json(lit(json.dumps(regions)), schema), [])


def assign_shards(
    docs: DataFrame, topology: Topology, ties: Column | None = None
) -> DataFrame:
    """Add the ``region``, ``rack`` and ``shard`` for each ``doc_id``, and the row's ``slot`` in it.

    Slots are consecutive from 0 and ordered by a hash of the id, which randomizes the order within
    each shard. Rows with the same id, including null, share a shard and get adjacent slots ordered
    by ``ties``, which defaults to a hash of the text. Nothing else affects placement, so null,
    empty and long texts are treated like any other. Empty input produces empty output.
    """
    sort_key = struct(
        xxhash64(col("doc_id").cast("string")).alias("hash"),
        "doc_id",
        (xxhash64("text") if ties is None else ties).alias("tie"),
    )
    assigned = docs.select(
        struct("*").alias("row"),
        shard_placement(col("doc_id"), topology).alias("place"),
        sort_key.alias("order"),
        sort_key["hash"].alias("hash"),
    ).withColumns({"shard": coalesce("place.shard", lit(0)), "one": lit(1)})
    temp_col = unique_column_name(docs, "added")
    numbered = with_prefix_sum(assigned, "shard", "order", col("hash"), "one")
    fields = struct("place.*", col("before").alias("slot"))
    return flatten_struct(numbered.select("row.*", fields.alias(temp_col)), temp_col)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the output of ``assign_shards`` to a new folder, partitioned by region, rack and shard.

    Multiple tasks write each shard. Reading its files in name order yields the rows in slot order.
    """
    sorted_df = sharded.repartitionByRange(*LEVELS, "slot").sortWithinPartitions(
        *LEVELS, "slot"
    )
    sorted_df.write.partitionBy(*LEVELS).parquet(folder)


def _list_shards(topology: Topology) -> list[int]:
    return [
        shard
        for racks in topology.values()
        for rack in racks.values()
        for shard in rack
    ]


def _build_weighted_nodes(children: Mapping, path: str) -> list[dict]:
    """Build the subtrees with positive weight. An inner node's weight is the sum of its shards'."""
    nodes = []
    for name, subtree in children.items():
        node = {"name": str(name), "path": f"{path}/{name}", "weight": subtree}
        if isinstance(subtree, Mapping):
            node["children"] = _build_weighted_nodes(subtree, node["path"])
            node["weight"] = sum(child["weight"] for child in node["children"])
        if node["weight"] > 0:
            nodes.append(node)
    return nodes
