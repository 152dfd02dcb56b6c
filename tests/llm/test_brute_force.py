"""Mixing, sharding, URL rules and vector links against plain versions, on rows made up for the tests."""

from itertools import product

import numpy as np

from gwasforge.llm import mixing, sharding, url_rules, vector_neighbours


def plain_targets(sizes):
    """Target of each source: weights 5, 2, 1 in turn, none above three times its size."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(order)}
    full, rest = set(), sum(sizes.values())
    while True:
        left = rest - sum(3 * sizes[source] for source in full)
        free = sum(weights[source] for source in order if source not in full)
        targets = {source: 3 * sizes[source] if source in full else left * weights[source] / free for source in order}
        above = {source for source in order if source not in full and targets[source] > 3 * sizes[source]}
        if not above:
            return targets
        full |= above


def test_mix_targets_follow_the_weights(spark):
    lengths = {"a": 3, "b": 90, "é": 40, "c": 11, "B": 60, None: 25, "empty": 0}
    rows = [(i, "w " * words, source) for i, (source, words) in enumerate(list(lengths.items()) * 40)]
    expected = plain_targets({source: 40 * words for source, words in lengths.items()})
    found = mixing.words_taken(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == len(rows)
    taken = dict.fromkeys(expected, 0)
    for r in found:
        assert abs(r["target"] - expected[r["source"]]) < 1e-6
        assert r["source_size"] == 40 * lengths[r["source"]] and r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[source] - target) <= 1 for source, target in expected.items())


def test_shards_have_near_equal_bytes(spark):
    lengths = np.random.default_rng(5).pareto(1.5, 4000) * 300
    rows = [(i, f"{i} " + "x" * int(min(length, 20_000))) for i, length in enumerate(lengths)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    assert {r["doc_id"]: r["size"] for r in found} == {i: len(text) + 8 for i, text in rows}
    sizes = np.bincount([r["shard"] for r in found], [r["size"] for r in found], 8)
    assert sizes.max() - sizes.min() < 0.05 * sizes.mean()


def test_url_rules_match_a_plain_version(spark):
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block",
             ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
    hosts = ["org", "example.org", "a.b.Example.ORG", "notexample.org", "com", "x.com", "xcom", "org.net", "", "é.com"]
    paths = ["", "/", "/es", "/es/", "/ES/", "/en/1", "/en/12/x", "/en/2", "/fr/a/de/", "/de/", "//de/", "?/es/", "#/de/", "/de/?a#b", "/a://com/de/"]
    urls = [scheme + host + path for scheme, host, path in product(["http://", "://"], hosts, paths)] + [None, "", "org/", "http:/org/"]
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert len(found) == len(urls)
    for r in found:
        _, sign, rest = (urls[r["page_id"]] or "").partition("://")
        rest = rest if sign else ""
        path_and_host = rest.split("?")[0].split("#")[0]
        host, slash, path = path_and_host.partition("/")
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fitting = [(len(own + start), own + start, verdict) for (own, start), verdict in rules.items()
                   if ("." + host).endswith("." + own) and (slash + path).startswith(start)]
        assert (r["host"], r["path"]) == (host, slash + path), urls[r["page_id"]]
        _, rule, verdict = max(fitting, default=(0, None, r["verdict"]))
        assert (r["rule"], r["verdict"]) == (rule, verdict), urls[r["page_id"]]


def test_vector_links_over_many_cells(spark):
    rng = np.random.default_rng(7)
    base = rng.standard_normal((3000, 32))
    base /= np.linalg.norm(base, axis=1)[:, None]
    # Partners at a cosine of 0.90 to 0.95 to the first 600 vectors.
    aside = rng.standard_normal((600, 32))
    aside -= (aside * base[:600]).sum(1)[:, None] * base[:600]
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    cosine = rng.uniform(0.9001, 0.95, 600)[:, None]
    vectors = np.concatenate([base, cosine * base[:600] + np.sqrt(1 - cosine**2) * aside])
    assert vector_neighbours.cell_plan(len(vectors), 0.9)[0] >= 3
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vector_neighbours.near_vectors(rows).collect()}
    links = vectors @ vectors.T >= 0.9
    np.fill_diagonal(links, False)
    assert len(found) == len(vectors)
    assert all(found[i]["n_links"] <= n for i, n in enumerate(links.sum(1)))
    assert sum(r["n_links"] for r in found.values()) >= 0.97 * links.sum()
    for i in range(600):
        if found[i]["n_links"] == found[3000 + i]["n_links"] == links[i].sum() == links[3000 + i].sum() == 1:
            assert found[i]["component_id"] == found[3000 + i]["component_id"] == i
            assert found[i]["kept"] and not found[3000 + i]["kept"]
