"""The tree of hashes compared with a plain version built in Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from gwasforge.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, place long"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root, and for each node its siblings as pairs of lists, level by level."""
    steps, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for member in groups[i]:
                    steps[member].append(([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]))
        groups = [[m for i in run for m in groups[i]] for run in runs]
        nodes = [H(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], steps


def expected(rows, changed):
    trees = {}
    for row in rows:
        trees.setdefault(row["source"], []).append(row)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    roots, steps = {}, {}
    for source in order:
        trees[source].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
        roots[source], steps[source] = climb([leaf(r, r["text"]) for r in trees[source]])
    root, above = climb([roots[s] for s in order])
    out = []
    for source, upper in zip(order, above):
        for row, lower in zip(trees[source], steps[source]):
            node = leaf(row, changed(row))
            for before, after in lower + upper:
                node = H(*before, node, *after)
            proof = H(*(h for before, after in lower + upper for h in before + after))
            out.append((row["doc_id"], leaf(row, row["text"]), roots[source], root, proof, node, node == root))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows(spark):
    """Sources of 1, 16, 17 and 300 rows, one without a name, with NULLs, repeated ids and full copies."""
    sizes = {None: 18, "": 1, "é": 16, "z": 17, "big": 300}
    rows = [(i * 7 % 301, f"Text {i} É", "en" if i % 3 else None, source, i, "x", 5) for source, n in sizes.items() for i in range(n)]
    rows += [(None, None, None, "big", None, None, None), (None, "", None, "big", 3, None, None), (7, "Again", None, "big", 3, None, None), rows[40], rows[40]]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_manifest_matches_plain_tree(rows):
    tampered = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    found = merkle.manifest(rows, {"text": tampered}).collect()
    want = expected(rows.collect(), lambda r: (r["text"] or "").lower() or r["text"] if r["doc_id"] is not None and r["doc_id"] % 5 == 0 else r["text"])
    assert sorted((tuple(r) for r in found), key=str) == want
    assert {r["verified"] for r in found} == {True, False}


def test_one_row_and_no_rows(spark, rows):
    only = merkle.manifest(rows.where("source = ''")).collect()
    assert len(only) == 1 and only[0]["leaf"] == only[0]["root"] == only[0]["folded_root"] and only[0]["proof_sha256"] == H("")
    assert merkle.manifest(rows.where("false")).count() == 0
