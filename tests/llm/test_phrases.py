"""Collocated phrases compared with plain counting in Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from gwasforge.llm import phrases

SCHEMA = "doc_id long, text string, lang string, count string"


def expected(rows, min_count, top):
    """Every phrase counted, scored and compared with all longer ones."""
    total, found = Counter(), defaultdict(Counter)
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in found.items():
        frequent = {p: n for p, n in counts.items() if len(p) > 1 and n >= min_count}
        ranked = []
        for phrase, a in frequent.items():
            covered = any(
                len(p) > len(phrase) and 100 * n >= 80 * a and any(p[i : i + len(phrase)] == phrase for i in range(len(p)))
                for p, n in frequent.items()
            )
            if not covered:
                cuts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("top", [5, 2000])
def test_phrases_match_plain_counts(spark, monkeypatch, top):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", 900)
    monkeypatch.setattr(phrases, "HOT_SHARE", 1 / 20)
    chance = random.Random(3)
    words = ["Été", "new", "York", "city", "of", "the", "a b", "x\x1cy", "\U0001f600", "rare", "z|"]
    rows = [(None, None, None, "x"), (1, "", "en", None), (1, "", "en", None), (2, " \t.,\n;", "fr", None), (3, "one", "de", None)]
    for n in range(300):
        text = "".join(chance.choice(words) + chance.choice([" ", " ", " ", "  \t", ". ", ",", "\r\n", "\x0b"]) for _ in range(40))
        rows.append((n, text + " In New York City of the End", chance.choice(["en", "en", None, "und", "fr"]), "c"))
    rows.append((999, "over and over " * 3000, "en", None))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = phrases.collocations(docs, min_count=12, top=top)
    assert sorted(tuple(row) for row in found.collect()) == expected(rows, 12, top)


def test_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, "only a few words", None, None)], SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [("en", "a", 1, 4 * 10**18), ("en", "b", 1, 4 * 10**18 + 1), ("en", "a b", 2, 4 * 10**18)]
    scored = phrases.with_scores(spark.createDataFrame(rows, "lang string, phrase string, size int, count long"))
    assert scored.select("score").first()[0] == 2000000 * 4 * 10**18 // (8 * 10**18 + 1)
