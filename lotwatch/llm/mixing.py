"""Mix sources to target weights, exactly and deterministically.

Each source gets a token budget. Its documents are ordered by hash and selected in that order, over
multiple epochs if needed, until the prefix sum of their sizes reaches the budget.

Only ids and sizes are sorted. This produces one cutoff per source, which each document's hash is
compared against, so the texts need no shuffle. There may be as many sources as documents.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lotwatch.llm.prefix_sums import with_position, with_prefix_sum
from lotwatch.llm.rows import with_lookup
from lotwatch.llm.words import WORD_PATTERN
from lotwatch.operators.frames import unique_column_name
from lotwatch.operators.skew import salted_join
from lotwatch.session import materialize


@dataclass(frozen=True)
class Mixture:
    """Configures how much to sample from each ``source``. Null is treated as a regular source."""

    weights: Mapping[str | None, float] | Sequence[float]
    """Weights by source name, defaulting to 0, or a sequence of weights cycled over the sources
    in code point order, with null last."""
    budget: float = 1.0
    """The output size, as a multiple of the total size of all documents."""
    max_epochs: float = 1.0
    """The cap on each source, as a multiple of its size. Any excess is redistributed by weight."""
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and no number in it may be negative"
            )


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def plan_mix(docs: DataFrame, mixture: Mixture, size: Column) -> DataFrame:
    """Add each document's allocation in the mix, given its token count ``size``.

    Adds the source's ``source_size`` and ``target``, the number of full ``copies``, the token count
    of a final ``partial`` copy, and ``taken``, the total tokens allocated. A source's allocations
    sum exactly to its rounded target, and at most one of its documents is truncated.

    Null and negative sizes count as 0. Within a source, rows with the same id, including null, are
    sampled together. If they fall on the cutoff, each contributes the same fraction, rounded down.
    Empty input produces empty output. ``docs`` is read twice, so materialize it first if it or the
    sizes are expensive to compute.
    """
    n_tokens = greatest(size.cast("long"), lit(0))
    return _with_source_cutoff(
        docs,
        mixture,
        n_tokens,
        lambda cutoff: _document_allocation(cutoff, mixture, n_tokens),
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row of ``docs`` once per copy allocated by ``plan_mix``, with sizes in words.

    A partial copy is truncated after its last allocated word, and ``n_chars`` is updated if that
    column exists. Documents with no words contribute nothing and are dropped.
    """
    allocation_col = unique_column_name(docs, "share")
    is_partial_col = unique_column_name(docs, "copy")

    def build_allocation_fields(cutoff: Column) -> Column:
        allocation = _document_allocation(cutoff, mixture, word_count())
        copy_fields = struct(
            *(allocation[name].alias(name) for name in ("copies", "partial"))
        )
        return struct(copy_fields.alias(allocation_col))

    full_copies = col(allocation_col)["copies"]
    partial_words = col(allocation_col)["partial"]
    partial_flags = concat(
        array_repeat(lit(False), full_copies.cast("int")),
        array_repeat(lit(True), (partial_words > 0).cast("int")),
    )
    spaced_words = regexp_extract_all(
        "text", lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    truncated_text = concat_ws("", F.slice(spaced_words, 1, partial_words))
    updates = {"text": truncated_text, "n_chars": length(truncated_text)}
    dtypes = dict(docs.dtypes)
    return (
        _with_source_cutoff(docs, mixture, word_count(), build_allocation_fields)
        .filter(col("text").rlike(WORD_PATTERN))
        .withColumn(is_partial_col, explode(partial_flags))
        .withColumns(
            {
                name: when(col(is_partial_col), value.cast(dtypes[name])).otherwise(
                    col(name)
                )
                for name, value in updates.items()
                if name in dtypes
            }
        )
        .drop(allocation_col, is_partial_col)
    )


def with_source_targets(sizes_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``target`` to a DataFrame with one row per ``source`` and its ``source_size``.

    Each target is the source's weight times a common scale factor, limited to the source's cap.
    """
    cap = col("source_size") * float(mixture.max_epochs)
    weighted_df = materialize(_with_weight(sizes_df, mixture))
    uncapped_target = col("weight") * _solve_tokens_per_weight(weighted_df, mixture)
    return weighted_df.select(
        *sizes_df.columns, least(cap, uncapped_target).alias("target")
    )


def _solve_tokens_per_weight(weighted_df: DataFrame, mixture: Mixture) -> float:
    """Solve for the tokens per unit of ``weight`` that exhaust the budget or cap every source.

    Each iteration runs one aggregation, fixing capped sources at their caps and splitting the
    remaining budget among the others. This is Newton's method on a concave function of the scale
    factor, so it reaches the exact solution from below in a few iterations, without sorting.
    """
    weight = col("weight")
    size = col("source_size")
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= size * float(mixture.max_epochs))
        total_size, capped_size, uncapped_weight, next_cap_scale = weighted_df.agg(
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            F.min(
                when(~is_capped, try_divide(size * float(mixture.max_epochs), weight))
            ),
        ).first()
        if not uncapped_weight:
            return scale
        new_scale = (
            mixture.budget * total_size - mixture.max_epochs * capped_size
        ) / uncapped_weight
        if new_scale <= max(scale, next_cap_scale):
            return max(new_scale, scale)
        scale = new_scale


def _with_weight(sizes_df: DataFrame, mixture: Mixture) -> DataFrame:
    if isinstance(mixture.weights, Mapping):
        weight_exprs = (
            when(col("source").eqNullSafe(lit(name)), float(weight))
            for name, weight in mixture.weights.items()
        )
        return sizes_df.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    weights = lit([float(weight) for weight in mixture.weights])
    indexed_df = with_position(sizes_df, struct(isnull("source"), "source"))
    return indexed_df.withColumn(
        "weight", weights[col("position") % len(mixture.weights)]
    )


def _random_key(mixture: Mixture) -> Column:
    return xxhash64(lit(f"mix {mixture.seed}"), col("doc_id").cast("string"))


def _with_source_cutoff(
    docs: DataFrame,
    mixture: Mixture,
    size: Column,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Add the columns that ``build_fields`` derives from the cutoff for each row's source."""
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct("source")
    keyed_df = materialize(
        docs.select(
            join_key.alias("group"),
            _random_key(mixture).alias("key"),
            size.alias("size"),
        )
        .groupBy("group", "key")
        .agg(F.sum("size").alias("size"))
    )
    sizes_df = keyed_df.groupBy("group").agg(F.sum("size").alias("source_size"))
    cap = floor(col("source_size") * float(mixture.max_epochs))
    targets_df = materialize(
        with_source_targets(sizes_df.select("*", "group.source"), mixture)
        .withColumn("tokens", least(F.round("target").cast("long"), cap))
        .withColumn("epochs", expr("tokens div greatest(source_size, 1)"))
        .withColumn("rest", col("tokens") - col("epochs") * col("source_size"))
    )
    remaining_tokens = col("rest") - col("before")
    boundary_df = (
        with_prefix_sum(keyed_df, "group", "key", col("key"), "size")
        .join(targets_df.select("group", "rest"), "group")
        .filter((remaining_tokens >= 0) & (remaining_tokens < col("size")))
        .select("group", "key", "size", remaining_tokens.alias("left"))
    )
    cutoffs_df = materialize(targets_df.join(boundary_df, "group", "left"))
    return with_lookup(docs, join_key, cutoffs_df, build_fields, salted_join)


def _document_allocation(cutoff: Column, mixture: Mixture, size: Column) -> Column:
    """Compute a document's allocation from its source's ``cutoff``."""
    key = _random_key(mixture)
    copies = cutoff["epochs"] + when(key < cutoff["key"], 1).otherwise(0)
    prorated_tokens = call_function(
        "div", size.cast("decimal(19,0)") * cutoff["left"], cutoff["size"]
    )
    partial_tokens = when(key == cutoff["key"], prorated_tokens).otherwise(0)
    return struct(
        cutoff["source_size"].alias("source_size"),
        cutoff["target"].alias("target"),
        copies.alias("copies"),
        partial_tokens.alias("partial"),
        (copies * size + partial_tokens).alias("taken"),
    )
