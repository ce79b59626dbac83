"""Turn raw documents into a deduplicated, decontaminated, mixed and sharded training corpus.

Each stage takes a session, the documents that the last stage kept and the folder of the
other tables (``labels``, ``benchmark``), and returns the documents it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import decontaminate, jaccard_join, line_quality, mixing, resharding
from tickflow.llm.storage import stored

SHARDS = 8


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines a classifier, fitted on the labelled ones, finds good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    field = line_quality.fit_line_quality(docs, labels)
    return line_quality.score_quality(docs, field).where("score >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources: documents of light sources repeat, those of heavy ones are drawn from."""
    return mixing.mixed(docs, SHARDS).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard; shards have equal bytes."""
    return resharding.reshard(docs, SHARDS)


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``; each stage's result is written and reread."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
