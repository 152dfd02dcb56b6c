"""Score documents by an n-gram language model with stupid backoff.

The model is the counts of all n-grams, up to ``order`` words, in the whole
corpus. A word scores the share that its longest n-gram found in other texts has
among the occurrences of the words before it, discounted once for each word
that the n-gram is short of ``order``. What only the scored text itself says is no
evidence for it, but for single words.

Texts are put into blocks. Each block asks for the count of each of its
distinct n-grams once: the n-grams of all blocks are partitioned by hash and
counted there, and the counts are joined back to the blocks. This moves a few
bytes per n-gram, where a row per document and n-gram takes many times the size
of the texts.

A block sends ``2**PART_BITS`` rows, whatever the size of the corpus. Where that
few parts would be too large to count, the same part of as many blocks is merged
into one list, which is split by the next bits of the hash, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from gwasforge.llm.storage import stored
from gwasforge.llm.text_shingles import mixed, plain_words, stretch_hashes

BACKOFF = 0.4
# Words of the longest n-grams.
ORDER = 3
# Text of a block; a longer document has a block of its own.
BLOCK_BYTES = 2_000_000
# Text whose n-grams one task counts, at the most.
PART_BYTES = 4_000_000
# Bits of an n-gram's hash. Of a hundred million million n-grams, about one in 700 shares its hash with another.
HASH_BITS = 56
# Bits of the hash by which a list of n-grams is split at a time.
PART_BITS = 8
# Texts are stored and moved once each, so a few CPU seconds more a gigabyte pay for a sixth less of both.
ZSTD_LEVEL = 9
PIECE = "list long, part long, size long, gaps binary, n binary"


def squeezed(data: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=ZSTD_LEVEL).compress(data, asbytes=True)


def packed(values: np.ndarray) -> bytes:
    """64-bit integers as compressed bytes; those of equal weight stand together.

    The lower halves are compressed apart from the upper ones: the hashes' are random, and would hide
    the few values that the upper ones have.
    """
    planes = values.view(np.uint8).reshape(-1, 8).T
    return squeezed(planes[:4].tobytes()) + squeezed(planes[4:].tobytes())


def unpacked(data: bytes, length: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * length, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel()


def text_blocks(docs: DataFrame) -> DataFrame:
    """``block, doc_ids, bytes, n_words, words``: consecutive documents, with the words of each on a line of ``words``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, lines, size = TaskContext.get().partitionId() << 32, [], [], 0

        def row() -> pa.RecordBatch:
            data = ("\n".join(lines) + "\n").encode("utf-8", "surrogatepass")
            n_words = sum(line.count(" ") + 1 for line in lines if line)
            words = squeezed(data)
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, (block, ids, len(data), n_words, words)))], schema)

        schema = None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(id_type)), ("bytes", pa.int64()), ("n_words", pa.int64()), ("words", pa.binary())])
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                line = plain_words(text.as_py())
                if ids and size + len(line) > BLOCK_BYTES:
                    yield row()
                    block, ids, lines, size = block + 1, [], [], 0
                ids.append(doc_id.as_py())
                lines.append(line)
                size += len(line) + 1
        if ids:
            yield row()

    fields = [("block", LongType()), ("doc_ids", ArrayType(docs.schema["doc_id"].dataType)), ("bytes", LongType()), ("n_words", LongType()), ("words", BinaryType())]
    return docs.select("doc_id", "text").mapInArrow(pack, StructType([StructField(*field) for field in fields]))


class BlockGrams:
    """The n-grams of a block: ``grams`` are their distinct hashes in order, ``n`` how often each occurs.

    ``doc`` has the number of the document of each word. ``ends[k]`` are the
    words that end an n-gram of k + 1 words, ``places[k]`` its place in ``grams``.
    """

    def __init__(self, words: bytes, size: int, order: int):
        data = np.frombuffer(pa.decompress(words, size, "zstd", asbytes=True), np.uint8)
        stops = np.flatnonzero((data == 32) | (data == 10))
        starts = np.concatenate([[0], stops[:-1] + 1])
        line_ends = data[stops] == 10
        doc, full = np.cumsum(line_ends) - line_ends, stops > starts
        self.doc = doc[full]
        single = gram = stretch_hashes(data, starts[full], stops[full])
        in_doc = np.arange(len(single)) - np.searchsorted(self.doc, self.doc)
        self.ends, hashes = [np.arange(len(single))], [single]
        for before in range(1, order):
            # The n-gram that ends one word earlier, and this word.
            gram = np.concatenate([single[:1], mixed(gram[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:])])
            self.ends.append(np.flatnonzero(in_doc >= before))
            hashes.append(gram[self.ends[-1]])
        hashes_kept = np.concatenate(hashes) >> np.uint64(64 - HASH_BITS)
        self.grams, places, self.n = np.unique(hashes_kept, return_inverse=True, return_counts=True)
        self.places = np.split(places, np.cumsum([len(h) for h in hashes])[:-1])


def pieces(owner: int, path: int, level: int, bits: int, grams: np.ndarray, n: np.ndarray) -> pd.DataFrame:
    """A list of n-grams with equal leading bits, ``path``, split by the next bits of the hash."""
    part = (grams >> np.uint64(HASH_BITS - bits * (level + 1))) & np.uint64(2**bits - 1)
    cuts = np.searchsorted(part, np.arange(2**bits + 1, dtype=np.uint64))
    rows = [
        (owner, (path << bits) + i, end - begin, packed(np.diff(grams[begin:end], prepend=np.uint64(0))), packed(n[begin:end]))
        for i, (begin, end) in enumerate(zip(cuts, cuts[1:]))
        if end > begin
    ]
    return pd.DataFrame(rows, columns=["list", "part", "size", "gaps", "n"])


def merged(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of several pieces, how often each occurs, and the place of each n-gram of the pieces among them."""
    grams = np.concatenate([unpacked(gaps, size).view(np.uint64).cumsum(dtype=np.uint64) for gaps, size in zip(rows["gaps"], rows["size"])])
    n = np.concatenate([unpacked(own, size) for own, size in zip(rows["n"], rows["size"])])
    distinct, places = np.unique(grams, return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, places, n)
    return distinct, totals, places


def told(rows: pd.DataFrame, totals: np.ndarray, places: np.ndarray) -> pd.DataFrame:
    """``list, part, size, counts``: for each piece the total of each of its n-grams."""
    counts = np.split(totals[places], np.cumsum(rows["size"])[:-1])
    return rows[["list", "part", "size"]].assign(counts=[packed(c) for c in counts])


def block_pieces(blocks: DataFrame, order: int, bits: int) -> DataFrame:
    """The n-grams of each block in at most ``2**bits`` pieces; ``list`` is the block."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, words, size in zip(batch["block"], batch["words"], batch["bytes"]):
                own = BlockGrams(words, size, order)
                yield pieces(block, 0, 0, bits, own.grams, own.n)

    return blocks.select("block", "words", "bytes").mapInPandas(ask, PIECE)


def merged_pieces(grouped: DataFrame, level: int, bits: int) -> DataFrame:
    """Pieces of the same part and ``team`` as one list, named after the team and split again."""

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        distinct, totals, _ = merged(rows)
        return pieces(key[0], key[1], level, bits, distinct, totals)

    return grouped.groupBy("team", "part").applyInPandas(merge, PIECE)


def gram_counts(asked: DataFrame, lists: int, levels: int, bits: int, level: int = 1) -> DataFrame:
    """``list, part, size, counts``: how often the corpus has the n-grams of each piece, in the order of their hashes.

    ``lists`` is the number of lists that the pieces of a part come from. After
    ``levels`` splits a part is small enough to be counted by one task.
    """
    schema = "list long, part long, size long, counts binary"
    if level == levels:

        def count(rows: pd.DataFrame) -> pd.DataFrame:
            _, totals, places = merged(rows)
            return told(rows, totals, places)

        return asked.groupBy("part").applyInPandas(count, schema)

    teams = -(-lists >> bits)
    grouped = stored(asked.withColumn("team", F.pmod(F.xxhash64("list"), F.lit(teams))), "gram-pieces")
    counts = gram_counts(merged_pieces(grouped, level, bits), teams, levels, bits, level + 1)
    answers = counts.withColumns({"team": F.col("list"), "whole": F.shiftright("part", bits)})

    def tell(rows: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        answer = answer.sort_values("part")
        totals = np.concatenate([unpacked(c, size) for c, size in zip(answer["counts"], answer["size"])])
        return told(rows, totals, merged(rows)[2])

    return grouped.groupBy("team", "part").cogroup(answers.groupBy("team", "whole")).applyInPandas(tell, schema)


def score_documents(docs: DataFrame, backoff: float = BACKOFF, order: int = ORDER) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score`` for every row of ``docs``.

    ``log_score`` adds up the natural logarithms of the scores of all words.
    Texts without words, and NULL ones, have 0 words and no score. Repeated
    rows are texts of their own, so each is evidence for the others.
    """
    blocks = stored(text_blocks(docs), "text-blocks")
    size, total, n_blocks = blocks.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.sum("n_words"), F.count(F.lit(1))).first()
    levels = 1
    while size > PART_BYTES << (PART_BITS * levels):
        levels += 1
    counts = gram_counts(block_pieces(blocks, order, PART_BITS), n_blocks, levels, PART_BITS)
    answers = counts.groupBy(F.col("list").alias("block")).agg(F.sort_array(F.collect_list(F.struct("part", "size", "counts"))).alias("told"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch["doc_ids"][row].values
                own = BlockGrams(batch["words"][row].as_py(), batch["bytes"][row].as_py(), order)
                parts = batch["told"][row].as_py() or []
                in_corpus = np.concatenate([np.empty(0, np.int64), *(unpacked(p["counts"], p["size"]) for p in parts)])
                # Occurrences of the n-gram that ends at each word, of one word first.
                found = in_corpus[own.places[0]]
                scores = np.log(backoff ** (order - 1) * found / (total or 1))
                for length in range(2, order + 1):
                    ends, places = own.ends[length - 1], own.places[length - 1]
                    # Occurrences outside the text that the n-gram stands in.
                    _, same, n = np.unique(own.doc[ends] * len(own.grams) + places, return_inverse=True, return_counts=True)
                    elsewhere = in_corpus[places] - n[same]
                    said = elsewhere > 0
                    at = ends[said]
                    scores[at] = np.log(backoff ** (order - length) * elsewhere[said] / found[at - 1])
                    found = np.zeros_like(found)
                    found[ends] = in_corpus[places]
                n_words = np.bincount(own.doc, minlength=len(ids))
                sums = np.bincount(own.doc, scores, len(ids))
                none = n_words == 0
                columns = [ids, pa.array(n_words), pa.array(sums, mask=none), pa.array(sums / np.maximum(n_words, 1), mask=none)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "log_score", "mean_log_score"])

    id_field = StructField("doc_id", docs.schema["doc_id"].dataType)
    result = StructType([id_field]).add("n_words", "long").add("log_score", "double").add("mean_log_score", "double")
    return blocks.join(answers, "block", "left").mapInArrow(score, result)
