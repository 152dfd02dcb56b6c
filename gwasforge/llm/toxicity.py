"""Score documents for toxicity with a classifier trained by weak supervision.

Voters are words (a lexicon) and word beginnings (patterns) that occur mostly in
texts marked toxic. A generative label model estimates from their votes how
accurate each voter is and how much voters repeat each other, treating the
given marks as one more voter that may err. Its posterior labels train a linear
classifier, which scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gwasforge.llm.storage import stored

# Labelled texts that the classifier is fitted on, at the most.
MAX_TRAINING_ROWS = 10_000
# Voters of a model, the best ones first. Far more of them change next to no prediction.
MAX_VOTERS = 200
# Partitions of the training texts.
SAMPLE_PARTS = 24
# Marks are taken to miss no more toxic texts, and to accuse no more clean ones, than these shares.
MISSED_MARKS = 0.2
FALSE_MARKS = 0.02
# Toxic training texts that a voter has to occur in.
MIN_SUPPORT = 4
# Share of a voter's hits that has to fall into texts marked toxic.
MIN_PRECISION = 0.5
# Lengths of the word beginnings that serve as patterns; a pattern needs a longer word.
STEM_LENGTHS = range(4, 10)
HEAD = min(STEM_LENGTHS)
# More hits of a voter in one text than this count as this many.
MAX_HITS = 4
FOLDS = 5

_WORD = re.compile(r"\w+")


def held_out(doc_id: Column) -> Column:
    """Whether labels of this document are kept from training; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def voter_hits(text: str | None, voters: Container[str] | None = None, heads: Container[str] | None = None) -> Counter:
    """How often each voter hits a text: words as they are, beginnings with a ``+``.

    With ``voters`` only those count; else every word and beginning is one.
    ``heads`` are the first letters of all voters; other words are passed over.
    """
    words = _WORD.findall((text or "").lower())
    if heads is not None:
        words = [word for word in words if word[:HEAD] in heads]
    hits: Counter = Counter()
    for word, count in Counter(words).items():
        for name in (word, *(word[:n] + "+" for n in STEM_LENGTHS if n < len(word))):
            if voters is None or name in voters:
                hits[name] += count
    return hits


def hit_matrix(texts: list, voters: dict[str, int], max_hits: int) -> np.ndarray:
    """Hits of all voters in all texts, at most ``max_hits`` each."""
    hits = np.zeros((len(texts), len(voters)))
    heads = {name.removesuffix("+")[:HEAD] for name in voters}
    for row, text in enumerate(texts):
        for name, count in voter_hits(text, voters, heads).items():
            hits[row, voters[name]] = min(count, max_hits)
    return hits


def find_voters(sample: DataFrame, max_voters: int, max_hits: int) -> list[str]:
    """Words and beginnings whose hits go best with the toxic mark in ``sample`` (text, toxic)."""

    def count(rows: Iterator[pd.DataFrame], known: set[str] | None) -> Iterator[pd.DataFrame]:
        sums: dict[str, list[int]] = {}
        for batch in rows:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                for name, hits in voter_hits(text, known).items():
                    hits = min(hits, max_hits)
                    row = sums.get(name)
                    if row is None:
                        row = sums[name] = [0, 0, 0, 0]
                    row[0] += toxic
                    row[1] += hits
                    row[2] += hits * hits
                    row[3] += hits * toxic
        yield pd.DataFrame([(name, *row) for name, row in sums.items()], columns=["name", "n", "x", "xx", "xy"])

    schema = "name string, n double, x double, xx double, xy double"
    toxic = sample.where("toxic = 1").mapInPandas(lambda rows: count(rows, None), schema)
    frequent = toxic.groupBy("name").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_SUPPORT)
    # Bounded by the words of the training sample.
    known = {row["name"] for row in frequent.select("name").collect()}
    rows, marked = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not known or marked in (0, rows):
        return []
    sums = sample.mapInPandas(lambda part: count(part, known), schema).groupBy("name")
    sums = sums.agg(*(F.sum(c).alias(c) for c in ("x", "xx", "xy")))
    spread = F.sqrt(F.greatest(rows * F.col("xx") - F.col("x") ** 2, F.lit(1e-9)) * float(marked * (rows - marked)))
    fit = (rows * F.col("xy") - F.col("x") * float(marked)) / spread
    # Of names with the same hits, the longest says most precisely what was hit.
    named = sums.withColumn("fit", fit).groupBy("x", "xx", "xy", "fit").agg(F.max_by("name", F.struct(F.length("name"), "name")).alias("name"))
    best = named.where((F.col("fit") > 3 / np.sqrt(rows)) & (F.col("xy") >= MIN_PRECISION * F.col("x"))).orderBy(F.desc("fit"), "name")
    return [row["name"] for row in best.limit(max_voters).collect()]


def posterior_labels(votes: np.ndarray, marks: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability that each text is toxic, from votes (texts x voters, 0 or 1) and noisy marks.

    Expectation maximisation over a hidden label. A voter that does not hit a
    text abstains. Voters that still agree within a class count for less, in
    proportion to how much they repeat each other.
    """
    votes = np.column_stack([marks, votes]).astype(float)
    chance = np.clip(marks.astype(float), 0.02, 0.98)
    prior = np.clip(marks.mean(), 1e-3, 1 - 1e-3)
    weight = np.ones(votes.shape[1])
    for turn in range(rounds):
        rates = []
        for side in (chance, 1 - chance):
            rates.append(np.clip((side @ votes + 0.5) / (side.sum() + 1), 1e-4, 1 - 1e-4))
        toxic, clean = rates
        toxic[0], clean[0] = max(toxic[0], 1 - MISSED_MARKS), min(clean[0], FALSE_MARKS)
        if turn % 5 == 0:
            rest = votes - np.outer(chance, toxic) - np.outer(1 - chance, clean)
            rest /= np.sqrt((rest**2).mean(axis=0)) + 1e-9
            repeated = np.clip(rest.T @ rest / len(rest), 0, 1)
            repeated[repeated < 0.1] = 0
            np.fill_diagonal(repeated, 1)
            weight = 1 / repeated.sum(axis=1)
        odds = np.log(prior / (1 - prior)) + votes @ (weight * np.log(toxic / clean))
        # Only the marks also speak for a clean text.
        odds += (1 - votes[:, 0]) * np.log((1 - toxic[0]) / (1 - clean[0]))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def fit_linear(features: np.ndarray, labels: np.ndarray, penalty: float = 0.5, rounds: int = 25) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression on soft labels, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - chance) - ridge * weights
        curve = (x * (chance * (1 - chance) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 3 / (np.abs(step).max() + 1e-9))
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Voters with their weights, the bias, and the hits of a voter that count in one text."""

    weights: dict[str, float]
    bias: float
    max_hits: int = MAX_HITS

    def score(self, texts: list) -> np.ndarray:
        voters = {name: i for i, name in enumerate(self.weights)}
        odds = hit_matrix(texts, voters, self.max_hits) @ np.array(list(self.weights.values())) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, max_voters: int = MAX_VOTERS,
          max_hits: int = MAX_HITS) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` labelled documents that are not held out.

    It has at most ``max_voters`` voters; more than ``max_hits`` hits of one in a text count as that many.

    Rows without a mark are left out. Without any toxic or any clean text, every
    text gets the share of toxic marks (one half if there are none) as its score.
    """
    marks = labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    marks = marks.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id")
    texts = docs.select("doc_id", "text").join(F.broadcast(marks.limit(max_rows)), "doc_id")
    texts = texts.select("text", F.col("toxic").cast("int").alias("toxic")).repartition(SAMPLE_PARTS)
    sample = stored(texts, "toxicity-sample")
    names = find_voters(sample, max_voters, max_hits)
    voters = {name: i for i, name in enumerate(names)}

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "hits": list(hit_matrix(batch["text"].tolist(), voters, max_hits))})

    # One small row per training text.
    rows = sample.mapInPandas(vote, "toxic int, hits array<double>").toPandas()
    toxic = rows["toxic"].to_numpy(float)
    if not names:
        share = np.clip(toxic.mean() if len(toxic) else 0.5, 0.01, 0.99)
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    hits = np.array(rows["hits"].tolist())
    weights = fit_linear(hits, posterior_labels(hits >= 1, toxic))
    return ToxicityModel(dict(zip(names, weights[:-1].tolist())), float(weights[-1]), max_hits)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with ``score``, the chance that the whole text is toxic; NULL texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return docs.withColumn("score", score("text"))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    scored = score_documents(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
