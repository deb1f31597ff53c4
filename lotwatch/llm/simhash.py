"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each bit position is assigned a non-zero vector of r + 1 bits, and each non-zero vector v defines a
mask of the positions whose vector has an odd dot product with v. Any r positions span fewer than
r + 1 dimensions, so some mask excludes them all. Fingerprints within Hamming distance r therefore
collide under at least one mask, and there are no false negatives.

Exact duplicates share a fingerprint and are indexed once. Buckets skewed by near duplicates are
split recursively, using covering masks over the bits that vary within them, until all are small.
Each bucket emits a spanning forest instead of all pairs, and connected components merges the
forests.
"""

from collections.abc import Iterator
from functools import partial
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
)

from lotwatch.llm.batches import Columns, histograms, map_texts_to_struct
from lotwatch.llm.hashing import xxh64
from lotwatch.llm.rows import document_key
from lotwatch.llm.words import LOWER_CASE, split_words
from lotwatch.operators.frames import union_by_name, unique_column_name
from lotwatch.operators.graph import connected_components
from lotwatch.operators.skew import salted_join
from lotwatch.session import materialize, materialize_and_count

SEED = 42
_SUB_BATCH_BYTES = 1 << 20
# Approximate number of fingerprints searched at once. Buckets are never split across searches.
_PIECE_MEMBERS = 1 << 14


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, radius: int = 4, max_bucket: int = 1024
) -> DataFrame:
    """Group documents by transitively linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row with ``doc_id``, the document key ``doc``, the ``fingerprint``
    from ``simhash``, the group's smallest id as ``component_id``, its row count as
    ``component_size``, and an ``is_representative`` flag. ``max_bucket`` limits the work per task
    and does not affect the result.

    Null and empty texts have fingerprint 0 and are linked like any other. Null ids sort last, and
    texts that share an id are ordered by hash. Rows with the same id and text count as one
    document. Empty input produces empty output.
    """
    fingerprints = materialize(
        docs.select(document_key().alias("doc"), simhash(shingle).alias("fingerprint"))
    )
    edges = find_spanning_edges(fingerprints.select("fingerprint"), radius, max_bucket)
    components = materialize(
        connected_components(edges).toDF("fingerprint", "component")
    )
    labelled = materialize(
        salted_join(fingerprints, components, ["fingerprint"], "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    groups = materialize(
        labelled.groupBy("component")
        .agg(
            F.min(struct(isnull("doc.doc_id"), "doc"))["doc"].alias("first"),
            count("*").alias("n_rows"),
        )
        .filter("n_rows > 1")
    )
    representative = coalesce("first", "doc")
    return salted_join(labelled, groups, ["component"], "left").select(
        "doc.doc_id",
        "doc",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        coalesce("n_rows", lit(1)).alias("component_size"),
        (representative == col("doc")).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one unchanged row of ``docs`` per group found by ``find_near_duplicate_groups``.

    If the representative has several rows, keep the one that sorts first by its non-text columns.
    """
    key_col = unique_column_name(docs, "doc")
    rank_col = unique_column_name(docs, "rank")
    groups = find_near_duplicate_groups(docs, shingle, radius)
    representatives = groups.filter("is_representative").select(
        col("doc").alias(key_col)
    )
    tiebreaker = to_json(struct("*").dropFields("text"))
    return (
        docs.withColumn(key_col, document_key())
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
        )
        .filter(col(rank_col) == 1)
        # The join reuses the window's partitioning, so the texts are shuffled only once.
        .join(representatives.distinct(), key_col)
        .drop(key_col, rank_col)
    )


def simhash(shingle: int = 4) -> Column:
    """Compute the 64-bit SimHash of ``text``: the bitwise majority of its shingles' XXH64 hashes.

    Tied bits are 0. Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer
    than ``shingle`` words forms a single shingle. Long texts are not truncated.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle)
    return map_texts_to_struct(
        "text", fingerprint_fn, "fingerprint long", _SUB_BATCH_BYTES
    )["fingerprint"]


def build_covering_masks(free_bits: int, radius: int) -> list[int]:
    """Build masks such that any ``radius`` of the ``free_bits`` are all excluded by some mask.

    Each mask includes all fixed bits and about half of the free bits. Unit vectors are assigned
    first, so that each mask includes at least one free bit if there are more than ``radius``.
    """
    vectors = range(1, 2 ** (radius + 1))
    sorted_vectors = sorted(
        vectors, key=lambda v: (v.bit_count() % 2 == 0, v.bit_count())
    )
    assignments = list(
        zip((bit for bit in range(64) if free_bits >> bit & 1), cycle(sorted_vectors))
    )
    excluded = [
        sum(1 << bit for bit, u in assignments if (u & v).bit_count() % 2 == 0)
        for v in vectors
    ]
    return (~np.array(excluded, np.uint64)).view(np.int64).tolist()


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket: int = 1024
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the graph of ``fingerprint`` pairs within ``radius``."""
    if not 0 <= radius < 64 or max_bucket < 2**radius:
        raise ValueError(
            "radius must be a number of bits, and max_bucket at least 2 ** radius"
        )

    @arrow_udf("array<long>")
    def covering_masks_udf(free_bits: pa.Array) -> pa.Array:
        masks = [build_covering_masks(bits, radius) for bits in free_bits.to_pylist()]
        return pa.array(masks, pa.list_(pa.int64()))

    bucket_cols = ["key", "mask"]
    fingerprint = col("fingerprint")
    initial_masks = lit(build_covering_masks(-1, radius)).cast("array<long>")
    # Each row explodes to one row per mask, so partitions sized by file split would be too large.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct = materialize(fingerprints.distinct()).repartition(
        n_partitions, fingerprint
    )
    members = distinct.withColumn("masks", initial_masks)
    final_entries = []
    while True:
        entries = members.select(fingerprint, explode("masks").alias("mask"))
        entries = entries.withColumn("key", fingerprint.bitwiseAND(col("mask")))
        free_bits = bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint))
        oversized, n_oversized = materialize_and_count(
            entries.groupBy(*bucket_cols)
            .agg(free_bits.alias("free"), count("*").alias("size"))
            .filter(col("size") > max_bucket)
        )
        if not n_oversized:
            final_entries.append(entries)
            break
        final_entries.append(entries.join(oversized, bucket_cols, "left_anti"))
        split_masks = oversized.select(
            *bucket_cols, covering_masks_udf("free").alias("masks")
        )
        # A bucket holds all fingerprints with its key, so buckets reached twice can be merged.
        members = materialize(
            entries.join(split_masks, bucket_cols)
            .select(fingerprint, explode("masks").alias("mask"))
            .distinct()
            .select(fingerprint, array("mask").alias("masks"))
        )
    return materialize(
        union_by_name(final_entries)
        .repartition(*bucket_cols)
        .groupBy(*bucket_cols)
        .agg(collect_list(fingerprint).alias("members"))
        .filter(size("members") > 1)
        .select(sort_array("members").alias("members"))
        .mapInArrow(partial(_build_spanning_forests, radius), "a long, b long")
        .distinct()
    )


def _build_spanning_forests(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from each component's first fingerprint to its other members, per bucket."""
    for batch in batches:
        buckets = batch["members"]
        values = buckets.flatten().to_numpy()
        bucket_ids = buckets.value_parent_indices().to_numpy()
        offsets = np.unique(np.searchsorted(bucket_ids, bucket_ids[::_PIECE_MEMBERS]))
        for start, stop in pairwise([*offsets, len(values)]):
            a, b = _search_buckets(values[start:stop], bucket_ids[start:stop], radius)
            yield pa.record_batch({"a": a, "b": b})


def _search_buckets(
    values: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> np.ndarray:
    """Run a vectorized graph search over all buckets and return the edges as a 2 x N array.

    Each step expands and removes one pivot per bucket, preferring a member that is already reached.
    A bucket is dropped once all its members are reached, so near duplicates take few steps.
    """
    root, reached, edges = values.copy(), np.zeros(len(values), bool), []
    while n := len(values):
        starts = np.flatnonzero(np.append(True, bucket_ids[1:] != bucket_ids[:-1]))
        sizes = np.diff(starts, append=n)
        pivots = np.minimum.reduceat(np.arange(n) + n * ~reached, starts) % n
        reached[pivots] = True
        diff_bits = (values ^ values[pivots].repeat(sizes)).view(np.uint64)
        neighbours = np.flatnonzero(~reached & (np.bitwise_count(diff_bits) <= radius))
        root[neighbours] = root[
            pivots[np.searchsorted(starts, neighbours, "right") - 1]
        ]
        reached[neighbours] = True
        edges.append((root[neighbours], values[neighbours]))
        active = ~np.logical_and.reduceat(reached, starts).repeat(sizes)
        active[pivots] = False
        values, bucket_ids, root, reached = (
            arr[active] for arr in (values, bucket_ids, root, reached)
        )
    return np.hstack(edges)


def _compute_fingerprints(shingle: int, texts: pa.Array) -> Columns:
    words = split_words(texts, LOWER_CASE)
    is_short = (words.per_text > 0) & (words.per_text < shingle)
    start = np.concatenate([words.windows(shingle), words.bounds[:-1][is_short]])
    row_idx = words.owner[start]
    stop = np.minimum(start + shingle, words.bounds[row_idx + 1])
    hashes = xxh64(words.data, words.starts[start], words.starts[stop] - 1, SEED)
    # Histogramming bytes takes an eighth of the passes needed to count each bit separately.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    hash_bytes = hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    votes = np.hstack(
        [
            histograms(row_idx, byte, len(texts), 256) @ byte_to_bits
            for byte in hash_bytes
        ]
    )
    majority = 2 * votes > np.bincount(row_idx, minlength=len(texts))[:, None]
    return {
        "fingerprint": np.packbits(majority, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }
