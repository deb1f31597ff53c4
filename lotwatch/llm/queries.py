"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from lotwatch.llm.decontamination import find_contamination
from lotwatch.llm.html_extraction import extract_main_text
from lotwatch.llm.language_id import fit_language_model, identify_language
from lotwatch.llm.mixing import Mixture, plan_mix, word_count
from lotwatch.llm.quality_classifier import (
    fit_discriminant,
    quality_features,
    score_quality,
)
from lotwatch.llm.quality_rules import apply_quality_rules, fit_references
from lotwatch.llm.sharding import (
    assign_shards,
    build_uniform_topology,
    shard_placement,
    with_new_shard,
)
from lotwatch.llm.simhash import find_near_duplicate_groups
from lotwatch.llm.substring_dedup import remove_repeated_passages
from lotwatch.llm.token_counts import count_tokens, resolve_tokenizer_path
from lotwatch.session import materialize

TOPOLOGY = build_uniform_topology(8)
MIXTURE = Mixture(weights=(5, 2, 1), budget=1.5, max_epochs=2)
SIMHASH_SHINGLE, SIMHASH_RADIUS = 4, 4
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from its Parquet file or directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quality labels, excluding the 25% holdout set."""
    return read_table(spark, folder, "labels").filter(~_is_quality_holdout())


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without duplicate passages, and the byte ranges removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "text", "n_removed_bytes", "removed"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after adding one to the topology.

    Size and checksum are computed from the text after shard assignment.
    """
    docs = read_table(spark, folder, "documents")
    content = coalesce("text", lit("")).cast("binary")
    return assign_shards(docs, TOPOLOGY, ties=crc32(content)).select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_placement(col("doc_id"), with_new_shard(TOPOLOGY))["shard"].alias(
            "grown_shard"
        ),
        "region",
        "rack",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, training without the holdout."""
    docs = read_table(spark, folder, "documents")
    features = materialize(docs.select("doc_id", quality_features().alias("features")))
    model = fit_discriminant(features, training_labels(spark, folder))
    return score_quality(features, model, features=col("features")).select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens of each document and flag those exceeding the context length."""
    return count_tokens(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(TOKENIZER)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    return plan_mix(sizes, MIXTURE, col("size")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "partial",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances to the nearest language and ``kept`` flag."""
    docs = read_table(spark, folder, "documents")
    return apply_quality_rules(
        docs.select("doc_id", "text"), fit_references(docs)
    ).drop("text")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _in_fold(0, 5))
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicate_groups(docs, SIMHASH_SHINGLE, SIMHASH_RADIUS).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "component_size",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _in_fold(2, 4)
