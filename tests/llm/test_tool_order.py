"""Order and references of tool calls; all calls are made up for the tests."""

import re

import numpy as np

from gwasforge.llm import tool_calls

CALLS = "conv_id long, turn long, call_id string, tool string, arguments string"
SCHEMA = "tool string, name string, type string, required boolean"


def plain_steps(uses: dict) -> dict:
    """Steps by settling one call after the other; those in circles are missing."""
    steps = {}
    while ready := [c for c in uses if c not in steps and all(u in steps for u in uses[c])]:
        steps |= {c: max((steps[u] + 1 for u in uses[c]), default=0) for c in ready}
    return steps


def test_steps_match_a_plain_order(spark):
    rng = np.random.default_rng(7)
    rows, expected = [], {}
    for conv in range(12):
        uses = {}
        for i in range(30):
            # Mostly earlier calls; in some conversations any, which makes circles.
            choice = range(i) if conv % 3 else range(30)
            n = min(len(choice), int(rng.choice([0, 1, 1, 1, 2, 3])))
            uses[f"c{i}"] = {f"c{j}" for j in rng.choice(choice, n, replace=False)} if n else set()
            rows.append((conv, i, f"c{i}", "t", "[" + ",".join(f'"${u}"' for u in [*uses[f"c{i}"], "gone"]) + "]"))
        steps = plain_steps(uses)
        expected |= {(conv, c): steps.get(c) for c in uses}
    found = tool_calls.call_steps(spark.createDataFrame(rows, CALLS)).collect()
    assert {(r["conv_id"], r["call_id"]): r["step"] for r in found} == expected and len(found) == len(expected)


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    written = []
    keep = tool_calls.stored
    monkeypatch.setattr(tool_calls, "stored", lambda df, name: written.append(name) or keep(df, name))
    rows = [(1, i, f"c{i}", "t", f'{{"x":"$c{i - 1}"}}') for i in range(1000)]
    found = tool_calls.call_steps(spark.createDataFrame(rows, CALLS)).collect()
    assert {r["call_id"]: r["step"] for r in found} == {f"c{i}": i for i in range(1000)}
    assert written.count("call-chains") <= 13


def test_only_known_calls_stand_for_values(spark):
    rows = [(1, 1, "a", "t", "{}"), (1, 2, "b", "t", '{"n":"$a"}'), (1, 3, "c", "t", '{"n":"$oops"}'), (1, 4, "d", "t", '{"n":"$"}')]
    results = spark.createDataFrame([(1, 9, c, "r") for c in "abcd"], "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("t", "n", "integer", False)], SCHEMA)
    found = {r["call_id"]: r["errors"] for r in tool_calls.tool_records(spark.createDataFrame(rows, CALLS), results, schemas).collect()}
    assert found == {"a": [], "b": [], "c": ["type n"], "d": ["type n"]}


def test_no_calls(spark):
    none, results = spark.createDataFrame([], CALLS), spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    assert tool_calls.tool_records(none, results, spark.createDataFrame([], SCHEMA)).count() == 0
