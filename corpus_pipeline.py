"""Build training shards from a raw corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory with the labels
and the benchmark. All but the last return the columns of `docs`, including any extra columns. See
each stage's operator for how it handles nulls, blank text, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cupel.llm.decontamination import find_leaks
from cupel.llm.jaccard import drop_near_duplicates
from cupel.llm.queries import (
    NUM_SHARDS,
    read_corpus_table,
    fit_corpus_toxicity_model,
    plan_training_mix,
)
from cupel.llm.rows import pack_rows, unpack_rows
from cupel.llm.sharding import assign_shards
from cupel.llm.toxicity import score_toxicity
from cupel.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents."""
    scored = score_toxicity(
        pack_rows(docs, text="text"), fit_corpus_toxicity_model(docs, sf_dir)
    )
    return unpack_rows(scored.filter("predicted = 0"))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return unpack_rows(
        find_leaks(pack_rows(docs, text="text"), benchmark).filter("NOT contaminated")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, truncate and repeat documents to meet each source's target. Repeats keep their id."""
    return (
        plan_training_mix(docs)
        .documents()
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, adding `size`, `shard` and `slot`."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
