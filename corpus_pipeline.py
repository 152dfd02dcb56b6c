"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)``
and works on all documents that the step before it kept. The result has whole
documents, with the shard and slot of each. Labels and benchmark items come from the
table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwasforge.llm import decontamination, jaccard_join, mixing, sharding, toxicity
from gwasforge.llm.queries import table
from gwasforge.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = toxicity.train(docs, table(spark, tables_dir, "labels"))
    scored = toxicity.score_documents(docs.select(F.struct(*docs.columns).alias("row"), "text"), model)
    return scored.where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.distinct_documents(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that contain benchmark items."""
    return decontamination.clean_documents(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source to its target weight."""
    return mixing.mixed_documents(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents of the mix, whole, to shards and number them there."""
    return sharding.sharded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is stored before the next reads it."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
