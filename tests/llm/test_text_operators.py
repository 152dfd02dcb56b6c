"""Text, chat and vector operators on small rows made up for the tests, against brute-force versions."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gwasforge.llm import (
    backoff_scores,
    decontamination,
    jaccard_join,
    mixing,
    secret_scan,
    sharding,
    tool_calls,
    toxicity,
    url_rules,
    vector_neighbours,
)
from gwasforge.llm.text_shingles import shingles

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with copies, near copies, NULLs, an empty text, a long one, a repeated row and extra columns."""
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(WORDS, 60)) for _ in range(60)]
    texts += [texts[0]] * 5 + [text + " tail" for text in texts[:8]] + [None, "", "one", " ".join(rng.choice(WORDS, 9000))]
    rows = [(i, text, f"s{i % 4}" if i % 9 else None, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id here", None, None, None)], "doc_id long, text string, source string, key string, size long").cache()


def test_mix_reaches_the_targets(docs):
    rows = mixing.words_taken(docs).collect()
    assert len(rows) == docs.count()
    assert sum(r["target"] for r in rows if r["source"] is None) > 0
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert own[0]["target"] <= 3 * own[0]["source_size"] == 3 * sum(r["size"] for r in own)
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.words_taken(docs.repartition(7)).collect()))
    assert mixing.mixed_documents(docs).columns == [*docs.columns, "mix_slot", "mix_position"]


def test_mix_keeps_the_scheduled_order(spark):
    rows = [(i, "w " * 20, "abc"[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = sorted(mixing.mixed_documents(docs).collect(), key=lambda r: (r["mix_slot"], r["mix_position"]))
    shares = Counter(r["source"] for r in mixed)
    # Each quarter of the mix has the sources in the proportions of the whole.
    for start in range(0, len(mixed), len(mixed) // 4)[:4]:
        part = Counter(r["source"] for r in mixed[start : start + len(mixed) // 4])
        assert all(abs(part[source] / part.total() - n / shares.total()) < 0.05 for source, n in shares.items())
    places = {(r["doc_id"], *place) for r in mixing.words_taken(docs).collect() for place in r["places"]}
    assert {(r["doc_id"], r["mix_slot"], r["mix_position"]) for r in mixed} <= places


def test_shards_are_even_and_numbered(docs):
    rows = sharding.assign_shards(docs, 4).collect()
    assert len(rows) == docs.count()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert all(r["text_crc32"] == zlib.crc32(texts[r["doc_id"]].encode()) for r in rows)


def test_shards_hold_whole_documents_in_order(docs):
    sharded = sharding.sharded_documents(docs, 4)
    rows = sharded.collect()
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert Counter(tuple(r)[:-2] for r in rows) == Counter(map(tuple, docs.collect()))
    assert [(r["shard"], r["slot"]) for r in rows] == sorted((r["shard"], r["slot"]) for r in rows)
    of_text = {}
    for r in rows:
        of_text.setdefault(r["text"], set()).add(r["shard"])
    assert all(len(shards) == 1 for shards in of_text.values())


def test_no_piece_of_a_shard_has_too_many_rows(spark, monkeypatch):
    # A third of the texts are empty, a third short, and the others have nearly all bytes.
    monkeypatch.setattr(sharding, "ROWS_PER_RANGE", 50)
    rows = [(i, ["", f"s{i % 99}", f"{i} " * 3000][i % 3]) for i in range(1500)]
    sizes = sharding.keyed(spark.createDataFrame(rows, "doc_id long, text string")).drop("row").cache()
    pieces = sharding.shard_plan(sizes, 2)(sizes).groupBy("shard", "piece").count().collect()
    assert sum(r["count"] for r in pieces) == 1500
    assert max(r["count"] for r in pieces) < 100


def test_secrets_match_a_plain_scan(spark):
    # Credentials are made up for the test.
    texts = ['é😀 PASSWORD = "Abc/def+g=" AKIA' + "B" * 16, "token=api_key: abcdefghi", None, "", "x" + "0af" * 12 + "g secret:12345678"]
    found = secret_scan.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        text, spans = texts[row["doc_id"]] or "", []
        for no, rule in enumerate(secret_scan.BASE_RULES):
            for m in re.finditer(rule.pattern, text, re.A):
                if len(m.group(rule.group)) >= rule.min_length:
                    spans.append((m.start(), no, f"{rule.kind}:{m.start()}:{m.end()}"))
        assert row["spans"] == ",".join(span for _, _, span in sorted(spans))
    assert secret_scan.trigram_query("ab(cd|e?f)") == {frozenset({"abc", "bcd"}), frozenset()}


def test_benchmark_items_are_found_in_long_texts(spark, docs):
    long_text = max((r["text"] or "" for r in docs.collect()), key=len)
    item = " ".join(long_text.split()[4000:4020]).upper() + "!"
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, item)], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert {r["item_id"] for r in found} == {1, 4} and {r["containment"] for r in found} == {1.0}
    assert decontamination.clean_documents(docs, items).count() == docs.count() - 2
    unnamed = spark.createDataFrame([(None, item)], "item_id long, text string")
    assert [r["item_id"] for r in decontamination.contaminated(docs, unnamed).collect()] == [None]
    assert decontamination.clean_documents(docs, unnamed).count() == docs.count() - 2


def test_near_duplicates_match_brute_force(docs):
    rows = jaccard_join.near_duplicates(docs).collect()
    sets = {r["doc_id"]: set(shingles(r["text"]).tolist()) for r in docs.collect()}
    copies = [r["doc_id"] for r in docs.collect()]
    for row in rows:
        own, links = sets[row["doc_id"]], -1 if sets[row["doc_id"]] else 0
        for other in copies:
            both = len(own & sets[other])
            links += bool(own) and both >= 0.8 * (len(own) + len(sets[other]) - both)
        assert row["n_links"] == links
    kept = jaccard_join.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert {None, "", "one"} <= {r["text"] for r in kept.collect()}


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 16))
    vectors = np.vstack([base, base[:10] + 0.1 * rng.standard_normal((10, 16)), base[:3]]).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0]]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vector_neighbours.near_vectors(rows).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [found[i]["n_links"] for i in range(len(links))] == links.tolist()
    assert all(found[len(vectors) + i]["n_links"] == 0 and found[len(vectors) + i]["kept"] for i in range(len(odd)))


def test_url_rules(spark):
    urls = ["HTTP://a.EXAMPLE.org/es/x", "http://org", "x://evil.net/x.org/", "x://xorg/", None, "", "y://com/de/?q"]
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert [r["rule"] for r in sorted(found)] == ["example.org/es/", None, None, None, None, None, "com/de/"]


def test_toxicity_learns_from_marks(spark):
    # Invented words stand in for insults.
    rng = np.random.default_rng(1)
    rows = [(i, " ".join([*rng.choice(WORDS, 30), *(["grumpf", "blorkish"] * (i % 4 == 0))]), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, mark) for i, _, mark in rows], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.toxicity_report(docs, labels).collect()}
    assert all(found[i]["predicted"] == mark for i, _, mark in rows) and found[900]["predicted"] == 0
    assert found[3]["held_out"] == (zlib.crc32(b"3") % 5 == 0)


def test_scores_prefer_known_word_pairs(spark):
    texts = ["a b c d", "a b c e", "q r s t", None, ""]
    rows = backoff_scores.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), order=2).collect()
    score = {r["doc_id"]: r["log_score"] for r in rows}
    # First word and "d" fall back to their frequency; two pairs occur once elsewhere.
    assert score[0] == pytest.approx(np.log(0.4 * 2 / 12) + 2 * np.log(1 / 2) + np.log(0.4 * 1 / 12))
    assert score[2] < score[1] and score[3] is None and score[4] is None


@pytest.mark.parametrize("order, part_bytes", [(1, 10**6), (2, 10**6), (3, 10**6), (3, 500)])
def test_scores_match_plain_counts(docs, monkeypatch, order, part_bytes):
    # Small blocks, so that counts come together from several; small parts are split up to four times.
    monkeypatch.setattr(backoff_scores, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(backoff_scores, "PART_BYTES", part_bytes)
    monkeypatch.setattr(backoff_scores, "PART_BITS", 2)
    texts = [(r["doc_id"], re.findall(r"\w+", (r["text"] or "").lower())) for r in docs.collect()]

    def grams(text):
        return Counter(tuple(text[i : i + n]) for n in range(1, order + 1) for i in range(len(text) - n + 1))

    counts = sum((grams(text) for _, text in texts), Counter())
    total = sum(n for gram, n in counts.items() if len(gram) == 1)
    expected = []
    for doc_id, text in texts:
        own, score = grams(text), 0.0
        for i in range(len(text)):
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(text[i + 1 - n : i + 1])
                seen, among = (counts[gram] - own[gram], counts[gram[:-1]]) if n > 1 else (counts[gram], total)
                if seen:
                    score += np.log(0.4 ** (order - n) * seen / among)
                    break
        expected.append((str(doc_id), len(text), round(score, 6) if text else None))
    scored = backoff_scores.score_documents(docs, order=order).collect()
    found = [(str(r["doc_id"]), r["n_words"], r["log_score"] and round(r["log_score"], 6)) for r in scored]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_rows_per_block_do_not_grow_with_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(backoff_scores, "BLOCK_BYTES", 2000)
    rng = np.random.default_rng(2)
    for n_docs in (200, 800):
        rows = [(i, " ".join(rng.choice(WORDS, 80))) for i in range(n_docs)]
        blocks = backoff_scores.text_blocks(spark.createDataFrame(rows, "doc_id long, text string")).cache()
        n_blocks = blocks.count()
        asked = backoff_scores.block_pieces(blocks, 2, 2).withColumn("team", F.pmod(F.xxhash64("list"), F.lit(n_blocks // 4)))
        assert asked.count() == 4 * n_blocks
        assert backoff_scores.merged_pieces(asked, 1, 2).count() <= 4 * n_blocks


def test_tool_calls_follow_what_they_use(spark):
    # Calls are made up for the test.
    calls = [(1, 1, "b", "find", '{"q": "$a"}'), (1, 2, "a", "find", '{ "n":1,"q":"x" }'), (1, 3, "c", "find", '{"q":"$c"}'), (1, 4, None, None, None)]
    results = spark.createDataFrame([(1, 5, "a", "42")], "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("find", "q", "string", True)], "tool string, name string, type string, required boolean")
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string")
    rows = {r["call_id"]: r for r in tool_calls.tool_records(calls, results, schemas).collect()}
    assert (rows["a"]["step"], rows["b"]["step"], rows["c"]["step"]) == (0, 1, None)
    assert rows["a"]["record"] == '{"arguments":{"n":1,"q":"x"},"call_id":"a","result":"42","tool":"find"}'
    assert rows["a"]["errors"] == ["unknown n"]


def test_every_call_result_and_message_has_a_record(spark):
    # The chat is made up for the test.
    calls = [(1, 1, "a", "find", "{}"), (1, 2, "a", "find", '{"q":"again"}'), (1, 3, None, "find", '{"q":"x"}'), (None, 4, "a", "find", '{"q":"y"}')]
    results = [(1, 5, "a", "first"), (1, 6, "a", "second"), (1, 7, "b", "unknown"), (1, 8, None, "none"), (None, 9, "a", "lost")]
    messages = [(1, 0, "system", "Be brief."), (None, None, None, "said")]
    schemas = spark.createDataFrame([("find", "q", "string", False)], "tool string, name string, type string, required boolean")
    rows = tool_calls.tool_records(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), schemas,
        spark.createDataFrame(messages, "conv_id long, turn long, role string, content string"),
    ).collect()
    found = {r["turn"]: (r["conv_id"], r["errors"], r["record"]) for r in rows}
    assert len(rows) == len(found) == 10
    assert found[1] == (1, [], '{"arguments":{},"call_id":"a","result":"first","tool":"find"}')
    assert found[2][1] == ["no result", "repeated identifier"] and found[3][1] == found[4][1] == ["no identifier", "no result"]
    assert found[6] == (1, ["repeated identifier"], '{"call_id":"a","result":"second"}')
    assert [found[turn][1] for turn in (7, 8, 9)] == [["no call"], ["no identifier"], ["no identifier"]]
    assert found[0] == (1, [], '{"content":"Be brief.","role":"system"}') and found[None] == (None, [], '{"content":"said"}')


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (mixing.words_taken(none), sharding.assign_shards(none), secret_scan.secret_report(none),
                   jaccard_join.near_duplicates(none), backoff_scores.score_documents(none)):
        assert result.count() == 0
