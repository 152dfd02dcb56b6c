"""Documents whose columns are named like those that the jobs use or add, and short benchmark items."""

import pytest

from gwasforge.llm import decontamination, jaccard_join, mixing, sharding

NAMES = ["key", "_key", "row", "shard", "slot", "SLOT_", "mix_slot", "places", "no", "size", "a.b"]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for the test, each with the number of its document in all other columns."""
    rows = [(n, " ".join(f"w{n * k % 97}" for k in range(1, 40)), f"s{n % 3}", *[str(n)] * len(NAMES)) for n in range(60)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{name}` string" for name in NAMES))


def test_columns_come_back_unchanged(spark, docs):
    items = spark.createDataFrame([(1, docs.where("doc_id = 7").first()["text"])], "item_id long, text string")
    jobs = {
        "distinct": jaccard_join.distinct_documents(docs), "clean": decontamination.clean_documents(docs, items),
        "mixed": mixing.mixed_documents(docs), "sharded": sharding.sharded_documents(docs),
    }
    renamed = {"mixed": {"mix_slot": "mix_slot_"}, "sharded": {"shard": "shard_", "slot": "slot__"}}
    for job, result in jobs.items():
        names = [renamed.get(job, {}).get(name, name) for name in NAMES]
        assert result.columns[: len(docs.columns)] == ["doc_id", "text", "source", *names], job
        rows = result.collect()
        assert rows and all(row[name] == str(row["doc_id"]) for row in rows for name in names), job


def test_ties_do_not_depend_on_row_order(spark):
    rows = [(1, "five words are in here", "s", value) for value in "abcdef"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, other string")
    kept = {jaccard_join.distinct_documents(part).first()["other"] for part in (docs, docs.orderBy("other"), docs.orderBy(docs.other.desc()))}
    assert len(kept) == 1


def test_short_items_are_found(spark):
    """A document that holds three words in a row, one that holds them apart, and one that is nothing else."""
    filler = "lorem ipsum dolor " * 3000
    docs = spark.createDataFrame(
        [(1, filler + "Alpha, beta gamma! " + filler), (2, filler + "alpha gamma beta"), (3, "alpha beta gamma"), (4, None), (5, "")], "doc_id long, text string")
    long = "one two three four five six seven"
    items = spark.createDataFrame([(10, "alpha beta gamma"), (11, "zeta"), (12, " ?! "), (13, None), (14, long)], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in found) == [(1, 10, 1.0), (3, 10, 1.0)]
    assert sorted(r["doc_id"] for r in decontamination.clean_documents(docs, items).collect()) == [2, 4, 5]
    assert decontamination.contaminated(docs, items.where("false")).count() == 0
