"""Pipeline that turns raw documents into a sharded training corpus.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input directory that also contains
``labels`` and ``benchmark``, and processes the full output of the previous stage. All stages except
the last preserve the input columns, and empty input produces empty output. Handling of nulls, ties
and duplicate rows is summarized below and documented in full on each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession

from lotwatch.llm.decontamination import drop_contaminated
from lotwatch.llm.mixing import mix_sources
from lotwatch.llm.quality_classifier import drop_low_quality, fit_quality_model
from lotwatch.llm.queries import (
    MIXTURE,
    SIMHASH_RADIUS,
    SIMHASH_SHINGLE,
    TOPOLOGY,
    read_table,
    training_labels,
)
from lotwatch.llm.sharding import assign_shards
from lotwatch.llm.simhash import drop_near_duplicates
from lotwatch.session import new_shared_path, scratch_scope
from lotwatch.sinks.versions import StoredFolder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier fit on the labels. No-op without negative examples."""
    return drop_low_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, SIMHASH_SHINGLE, SIMHASH_RADIUS)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Texts with no words are dropped."""
    return mix_sources(docs, MIXTURE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a region, rack, shard and slot. Copies of a document go to the same shard."""
    return assign_shards(docs, TOPOLOGY)


STAGES = [
    ("quality_classifier", keep_good),
    ("simhash_near_dedup", keep_distinct),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet for the next stage.

    Each stage is committed to ``output`` on completion, and its scratch tables are then deleted.
    Rerunning with the same ``output`` resumes after the last completed stage, so use a new output
    directory for each corpus.
    """
    output = output or new_shared_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint = StoredFolder(spark, f"{output}/{name}")
        if not checkpoint.version:
            with scratch_scope(spark), checkpoint.replacing() as version_dir:
                stage(spark, docs, sf_dir).write.parquet(
                    f"{version_dir}/documents.parquet"
                )
        docs = read_table(spark, checkpoint.current, "documents")
    return docs
