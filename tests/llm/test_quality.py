"""The quality classifier on made-up texts: prose is good; shouting, tables and repeated words are not."""

import random

from gwasforge.llm import quality

SCHEMA = "doc_id long, text string, score string"


def made_up_texts(count):
    chance = random.Random(5)
    for n in range(count):
        words = ["".join(chance.choice(["ka", "lo", "mi", "ren", "tu"]) for _ in range(chance.randint(1, 4))) for _ in range(60)]
        kind = n % 6
        text = {0: "!! ".join(words).upper(), 1: " | ".join(words), 2: (words[0] + " ") * 60}.get(kind, " ".join(words) + ".")
        yield n, text, int(kind > 2)


def test_held_out_accuracy(spark):
    rows = list(made_up_texts(600))
    docs = spark.createDataFrame([(n, text, "x") for n, text, _ in rows], SCHEMA).repartition(4)
    labels = spark.createDataFrame([(n, good) for n, _, good in rows], "doc_id long, quality int")
    found = [r for r in quality.quality_report(docs, labels).collect() if r["held_out"]]
    assert len(found) > 80
    assert sum(r["predicted"] == rows[r["doc_id"]][2] for r in found) >= 0.9 * len(found)
    again = {r["doc_id"]: r["score"] for r in quality.quality_report(docs.repartition(7), labels).collect()}
    assert all(abs(again[r["doc_id"]] - r["score"]) < 1e-9 for r in found)


def test_odd_rows(spark):
    long = "good words here " * 200_000
    docs = spark.createDataFrame([(1, None, "a"), (1, "", None), (None, "text", "b"), (2, long, None), (2, "other", None)], SCHEMA)
    for marks in ([], [(1, None), (None, 1)], [(1, 1), (1, 0), (2, 1), (3, 0)]):
        rows = quality.quality_report(docs, spark.createDataFrame(marks, "doc_id long, quality int")).collect()
        assert len(rows) == 5
        assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    assert quality.quality_report(docs.where("false"), spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_pieces_hold_the_whole_text():
    text = "é word " * 400_000
    assert b"".join(quality.pieces(text)).decode() == text
