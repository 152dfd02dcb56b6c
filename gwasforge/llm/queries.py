"""Ready-made jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``.

They read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``
as ``<tables_dir>/<name>.parquet`` and return one row per record or per finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gwasforge.llm import (
    backoff_scores,
    decontamination,
    jaccard_join,
    mixing,
    phrases,
    quality,
    secret_scan,
    sharding,
    toxicity,
    url_rules,
    vector_neighbours,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources to target weights takes from each document."""
    return mixing.words_taken(table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in each document: counts, places and a digest."""
    return secret_scan.secret_report(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item found."""
    leaks = decontamination.contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "containment")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, by a model learned from the labelled ones."""
    return toxicity.toxicity_report(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of each embedding by cosine similarity."""
    return vector_neighbours.near_vectors(table(spark, tables_dir, "embeddings"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document, with near equal bytes per shard."""
    return sharding.assign_shards(table(spark, tables_dir, "documents"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of each document under the n-grams of the corpus."""
    return backoff_scores.score_documents(table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class, links and group of each document by the similarity of its word shingles."""
    return jaccard_join.near_duplicates(table(spark, tables_dir, "documents")).drop("key")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of each page's URL."""
    return url_rules.judge_urls(table(spark, tables_dir, "pages"))


def collocated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language, by how much of their parts' occurrences they hold."""
    return phrases.collocations(table(spark, tables_dir, "documents"))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, by a model learned from the labelled ones."""
    return quality.quality_report(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
