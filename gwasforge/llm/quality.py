"""Score the quality of documents with learned vectors of words and parts of words.

Every word, every run of a few letters inside a word and every pair of
neighbouring words has a vector in a hashed table. A document is the average of
all its vectors, and a softmax layer turns the average into the chance of each
label. Table and layer are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwasforge.llm.storage import stored
from gwasforge.llm.text_shingles import mixed, stretch_hashes
from gwasforge.llm.toxicity import held_out

# Labelled texts that the model is fitted on, at the most. Their hashed counts come to the driver.
MAX_TRAINING_ROWS = 4_000
SAMPLE_PARTS = 24
BUCKETS = 1 << 15
DIMENSIONS = 16
# Lengths in bytes of the runs inside a word; the spaces around it count as letters.
RUN_LENGTHS = (3, 4, 5)
BATCH_ROWS = 32
STEPS = 1_000
RATE = 5.0
# Longest step of the vectors or the output layer, which keeps few and frequent words from swinging the model.
MAX_STEP = 0.5
# A document is predicted to be good from this chance on.
GOOD = 0.3
# Bytes of text worked on at a time; a longer text is taken in pieces.
PIECE_BYTES = 1 << 20

_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5)


def buckets(text: bytes) -> np.ndarray:
    """Buckets of all words, letter runs and word pairs of a stretch of text, repeats included.

    Capitals and punctuation count. Pairs are hashed by the difference of their
    words, so all words that follow themselves share one bucket.
    """
    data = np.frombuffer(b" " + text.translate(_SPACES) + b" ", np.uint8)
    space = data == 32
    begins = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    words = stretch_hashes(data, begins, ends)
    found = [words, mixed(words[1:] - words[:-1])]
    code = data.astype(np.uint64)
    before = np.cumsum(space)
    for size in range(2, max(RUN_LENGTHS) + 1):
        code = code[:-1] * np.uint64(257) + data[size - 1 :]
        if size in RUN_LENGTHS:
            # No space between the first and the last byte.
            whole = before[size - 2 : len(data) - 1] == before[: len(data) - size + 1]
            found.append(mixed(code[whole] + np.uint64(size << 48)))
    return (np.concatenate(found) >> np.uint64(20)).astype(np.int64) & (BUCKETS - 1)


def pieces(text: str | None) -> Iterator[bytes]:
    """A text in stretches of bounded length, cut anywhere."""
    data = (text or "").encode()
    return (data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES))


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a whole text and the share of each."""
    total = sum((np.bincount(buckets(piece), minlength=BUCKETS) for piece in pieces(text)), np.zeros(BUCKETS))
    held = np.flatnonzero(total)
    return held.astype(np.int32), (total[held] / max(total.sum(), 1)).astype(np.float32)


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def bounded(step: np.ndarray) -> np.ndarray:
    """A step shortened to ``MAX_STEP`` if it is longer."""
    return step / max(1.0, float(np.linalg.norm(step)) / MAX_STEP)


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of all buckets, and weights and bias of the output layer, from bags with labels 0 and 1."""
    chance = np.random.default_rng(11)
    vectors = chance.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    # The last row is the bias.
    layer = np.zeros((DIMENSIONS + 1, 2), np.float32)
    for step in range(steps):
        rows = chance.integers(0, len(bags), BATCH_ROWS)
        places = np.concatenate([bags[i][0] for i in rows])
        used, column = np.unique(places, return_inverse=True)
        shares = np.zeros((BATCH_ROWS, len(used)), np.float32)
        shares[np.repeat(np.arange(BATCH_ROWS), [len(bags[i][0]) for i in rows]), column] = np.concatenate([bags[i][1] for i in rows])
        hidden = np.column_stack([shares @ vectors[used], np.ones(BATCH_ROWS, np.float32)])
        error = softmax(hidden @ layer)
        error[np.arange(BATCH_ROWS), labels[rows]] -= 1
        rate = RATE * (1 - step / steps)
        back = shares.T @ (error @ layer[:-1].T)
        layer -= bounded(rate / BATCH_ROWS * hidden.T @ error)
        vectors[used] -= bounded(rate * back)
    return vectors, layer[:-1], layer[-1]


@dataclass(frozen=True)
class QualityModel:
    """What each bucket adds to the odds of a good text, and the bias."""

    odds: np.ndarray
    bias: float

    def score(self, texts: list) -> np.ndarray:
        """Chance that each whole text is good. Averaging and the output layer are linear, so their order does not matter."""
        scores = np.full(len(texts), self.bias)
        for row, text in enumerate(texts):
            total = count = 0
            for piece in pieces(text):
                found = buckets(piece)
                total, count = total + self.odds[found].sum(), count + len(found)
            scores[row] += total / max(count, 1)
        return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit the model on at most ``max_rows`` labelled documents that are not held out.

    Rows without a mark or an id are left out; of repeated ids the better mark
    counts. Without labelled texts every document scores one half; with labels of
    one kind only, all scores lean to that label.
    """
    marks = labels.where("quality is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    marks = marks.groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id")
    # Bounded by max_rows.
    texts = docs.select("doc_id", "text").join(F.broadcast(marks.limit(max_rows)), "doc_id")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bags = [bag(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "quality": batch["quality"],
                "places": [places.tobytes() for places, _ in bags], "shares": [shares.tobytes() for _, shares in bags],
            })

    described = texts.repartition(SAMPLE_PARTS, "doc_id").mapInPandas(describe, "doc_id long, quality int, places binary, shares binary")
    # The order decides which texts a step draws, so it must not depend on how tasks finish.
    rows: pa.Table = stored(described, "quality-sample").orderBy("doc_id", "places", "shares").limit(max_rows).toArrow()
    if not rows.num_rows:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    bags = [
        (np.frombuffer(places, np.int32), np.frombuffer(shares, np.float32))
        for places, shares in zip(rows["places"].to_pylist(), rows["shares"].to_pylist())
    ]
    vectors, weights, bias = fit(bags, rows["quality"].to_numpy())
    return QualityModel((vectors @ (weights[:, 1] - weights[:, 0])).astype(float), float(bias[1] - bias[0]))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Only ``doc_id`` and ``text`` are read, so other columns may have any name.
    NULL and empty texts get the score of a text without words; repeated rows
    get equal scores. Rows without a doc_id are scored like all others.
    """
    model = train(docs, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
