"""Operators and every pipeline stage return empty or neutral results for tables without rows."""

import corpus_pipeline
from gwasforge.llm import decontamination, tool_calls, toxicity, url_rules, vector_neighbours


def test_operators_on_empty_tables(spark, data_dir):
    def table(name):
        return spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")

    docs, labels, items = table("documents"), table("labels"), table("benchmark")
    calls = spark.createDataFrame([], "conv_id long, turn long, call_id string, tool string, arguments string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([], "tool string, name string, type string, required boolean")
    for found in (toxicity.toxicity_report(docs.limit(0), labels), decontamination.contaminated(docs.limit(0), items),
                  decontamination.contaminated(docs, items.limit(0)), url_rules.judge_urls(table("pages").limit(0)),
                  vector_neighbours.near_vectors(table("embeddings").limit(0)), tool_calls.tool_records(calls, results, schemas)):
        assert found.count() == 0
    # Nothing is known to be toxic or leaked, so all documents stay, with one score for all.
    assert decontamination.clean_documents(docs, items.limit(0)).count() == docs.count()
    assert toxicity.toxicity_report(docs, labels.limit(0)).groupBy("score").count().count() == 1


def test_pipeline_stages_on_empty_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, tables)
        assert found.count() == 0, name
        assert found.columns[: len(docs.columns)] == docs.columns, name
