"""Find phrases whose words occur together far more often than apart.

The counts come from stripes: each prefix keys a counter of the words that
follow it. Stripes of equal prefixes are merged entry by entry. The merged
stripes hold everything that scoring needs: an entry counts an extended phrase,
the entry of a phrase in the stripe one word shorter is its total as a prefix,
and the largest entry that extends a phrase on either side decides whether a
longer phrase makes it redundant.

Prefixes grow by one word per pass over the texts. A phrase can only be frequent
if its first and its last words are, so each pass skips phrases that the pass
before ruled out. It looks them up in a bit table of fixed size; a phrase that
slips through by a shared bit costs room in the shuffle, never a wrong count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gwasforge.llm.storage import stored

MIN_COUNT = 30
MAX_WORDS = 4
TOP_PHRASES = 2000
# A phrase is redundant if a longer one holds this percentage of its occurrences.
COVERED_PERCENT = 80
# The language of rows without one.
NO_LANGUAGE = "und"

# Words counted together before their stripes are sent on; bounds a task's memory.
CHUNK_WORDS = 2_000_000
# Bits of the table of frequent phrases (8 MB); a full table lets every phrase pass.
FILTER_BITS = 1 << 26
# A prefix with more than this share of all words has its stripe cut into slices by the next word.
HOT_SHARE = 1 / 1000
SLICES = 64
# Copies of a single word's count that phrases holding the word are joined to.
COPIES = 16

_BREAK = b"\xff"
_PLAIN = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _BREAK * 10)

STRIPE = "lang string, prefix string, slice int, words array<string>, counts array<long>"


def split_words(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, and a marker wherever one of ``.,;:!?`` or a line break ends a piece."""
    return (text or "").encode().lower().translate(_PLAIN).replace(_BREAK, b" \xff ").split()


def phrase_hash(phrase: Column) -> Column:
    """Hash that a phrase is looked up by, built word by word."""
    return F.aggregate(
        F.split(phrase, " "), F.lit(0).cast("long"), lambda so_far, word: F.shiftrightunsigned(so_far, 1).bitwiseXOR(F.xxhash64(word))
    )


def filter_bits(phrases: DataFrame) -> np.ndarray:
    """Bit table of the given phrases; at most ``FILTER_BITS`` bits reach the driver."""
    bit = phrases.select(phrase_hash(F.col("phrase")).bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit"))
    words = bit.groupBy(F.shiftright("bit", 6).alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")
    )
    found = words.toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[found["place"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint8)


def chunk_stripes(
    lang: str, ids: np.ndarray, words: list[bytes], size: int, known: np.ndarray | None, hot: dict[str, int]
) -> pa.RecordBatch:
    """Stripes of all prefixes of ``size`` words in a list of word numbers; number 0 is a break."""
    hashes = np.array([0, *(xxhash.xxh64_intdigest(word, 42) for word in words[1:])], np.uint64)
    ids = np.concatenate([ids, np.zeros(size, np.int64)])
    last = len(ids) - size
    start = np.flatnonzero(np.logical_and.reduce([ids[i : last + i] != 0 for i in range(size + 1)]))
    if size:
        sums = np.zeros(last + 1, np.uint64)
        for i in range(size):
            sums = (sums >> np.uint64(1)) ^ hashes[ids[i : last + 1 + i]]
        bit = (sums & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        frequent = (known[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
        start = start[frequent[start] & frequent[start + 1]]
    group, first = np.zeros(len(start), np.int64), start[:1]
    for i in range(size):
        _, at, group = np.unique(group * len(words) + ids[start + i], return_index=True, return_inverse=True)
        first = start[at]
    pairs, counts = np.unique(group * len(words) + ids[start + size], return_counts=True)
    group, following = np.divmod(pairs, len(words))
    prefixes = [b" ".join(words[n] for n in ids[at : at + size]).decode() for at in first]
    slices = np.array([hot.get(prefix, 1) for prefix in prefixes], np.uint64)
    part = (hashes[following] >> np.uint64(32)) % (slices[group] if len(group) else np.uint64(1))
    order = np.lexsort((part, group))
    group, part, following, counts = group[order], part[order], following[order], counts[order]
    begins = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(part.astype(np.int64), prepend=-1) != 0))
    offsets = pa.array([*begins, len(group)], pa.int32())
    names = pa.array(words, pa.binary()).take(pa.array(following)).cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [
            pa.array([lang] * len(begins), pa.string()),
            pa.array([prefixes[g] for g in group[begins]], pa.string()),
            pa.array(part[begins].astype(np.int32)),
            pa.ListArray.from_arrays(offsets, names),
            pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64))),
        ],
        names=["lang", "prefix", "slice", "words", "counts"],
    )


def stripes(docs: DataFrame, size: int, known: np.ndarray | None, hot: dict[str, int]) -> DataFrame:
    """Partial stripes of all prefixes of ``size`` words, one set for each chunk of text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, numbers = 0, None
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                if numbers is None:
                    numbers = defaultdict(lambda: len(numbers), {_BREAK: 0})
                    ids: dict[str, list[np.ndarray]] = defaultdict(list)
                words = split_words(text.as_py())
                ids[lang].append(np.fromiter(map(numbers.__getitem__, [*words, _BREAK]), np.int64, len(words) + 1))
                held += len(words) + 1
                if held >= CHUNK_WORDS:
                    yield from (chunk_stripes(k, np.concatenate(v), list(numbers), size, known, hot) for k, v in ids.items())
                    held, numbers = 0, None
        if numbers is not None:
            yield from (chunk_stripes(k, np.concatenate(v), list(numbers), size, known, hot) for k, v in ids.items())

    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").mapInArrow(count, STRIPE)


def merged_stripes(parts: DataFrame) -> DataFrame:
    """``lang, phrase, count``: stripes of equal prefixes added up entry by entry.

    Only whole stripes are shuffled; their entries are added up where they meet.
    """
    entries = parts.repartition("lang", "prefix", "slice").select(
        "lang", "prefix", "slice", F.explode(F.arrays_zip("words", "counts")).alias("entry")
    )
    merged = entries.groupBy("lang", "prefix", "slice", F.col("entry.words").alias("word")).agg(F.sum("entry.counts").alias("count"))
    phrase = F.when(F.col("prefix") == "", F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word"))
    return merged.select("lang", phrase.alias("phrase"), "count")


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int) -> tuple[DataFrame, DataFrame]:
    """All phrases that occur ``min_count`` times (``lang, phrase, size, count``), and the words of each language."""
    # The empty prefix precedes every word, so its stripe is always cut.
    level = stored(merged_stripes(stripes(docs, 0, None, {"": SLICES})), "phrase-words")
    totals = stored(level.groupBy("lang").agg(F.sum("count").alias("n")), "phrase-totals")
    everything = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    level, found = level.where(F.col("count") >= min_count), None
    for size in range(1, max_words + 1):
        counted = level.withColumn("size", F.lit(size))
        found = counted if found is None else found.unionByName(counted)
        if size < max_words:
            # No more than 1 / HOT_SHARE phrases of one length can have that share.
            hot = {row["phrase"]: SLICES for row in level.where(F.col("count") > everything * HOT_SHARE).collect()}
            longer = merged_stripes(stripes(docs, size, filter_bits(level), hot)).where(F.col("count") >= min_count)
            level = stored(longer, "phrase-level")
    return found, totals


def with_scores(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with ``a, l, r, score`` of their lowest-scoring cut."""
    words = F.split("phrase", " ")
    cuts = phrases.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"), words.alias("words"),
                                            F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "size", "a", "k",
        F.concat_ws(" ", F.slice("words", F.lit(1), F.col("k"))).alias("first"),
        F.concat_ws(" ", F.slice("words", F.col("k") + 1, F.col("size") - F.col("k"))).alias("rest"),
    )
    # Common words occur in very many phrases, so their counts have several copies.
    copy = F.pmod(F.xxhash64("phrase"), F.lit(COPIES))
    last = F.when(F.col("size") == 1, COPIES - 1).otherwise(0)
    counts = phrases.select("lang", "phrase", "count", F.explode(F.sequence(F.lit(0), last)).alias("copy"))
    for part, total in (("first", "l"), ("rest", "r")):
        single = ~F.contains(F.col(part), F.lit(" "))
        cuts = cuts.withColumn("copy", F.when(single, copy).otherwise(0)).join(
            counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(total), "copy"), ["lang", part, "copy"]
        ).drop("copy")
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def covering_counts(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, longest``: the largest count of a phrase with one more word at either end.

    Phrases with still more words occur no more often than these.
    """
    longer = phrases.where("size > 2").withColumn("words", F.split("phrase", " "))
    inner = F.array(*(F.concat_ws(" ", F.slice("words", F.lit(begin), F.col("size") - 1)) for begin in (1, 2)))
    inside = longer.select("lang", "count", F.explode(inner).alias("phrase"))
    return inside.groupBy("lang", "phrase").agg(F.max("count").alias("longest"))


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP_PHRASES
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    ``docs`` has ``text`` and ``lang``; other columns are not read. Words are runs
    without spaces or tabs; phrases do not reach over one of ``.,;:!?`` or a line
    break. ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest
    cut, ``n`` all words of the language. A phrase that a longer one covers is
    left out. A NULL text counts as empty, a NULL language as ``und``; repeated
    rows count each time. Equal scores are ranked by count and then by phrase.
    Without frequent phrases the result is empty.
    """
    found, totals = frequent_phrases(docs, min_count, max_words)
    scored = with_scores(found).join(covering_counts(found), ["lang", "phrase"], "left")
    own = scored.where(F.expr(f"longest is null or cast(longest as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {COVERED_PERCENT}"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part first, so that no task ranks all phrases of a language.
    own = own.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(SLICES)))
    best = own.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
