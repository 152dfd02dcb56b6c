"""Find benchmark items inside documents of any length.

Items are partitioned by size. The size says how many of an item's smallest
shingle hashes form its MinHash signature: so many that a document holding the
wanted share of the item must hold at least one of them. No document sketch is
needed, so a short item is found in a very long text as surely as in a short
one. Candidates are verified by the exact share of the item's shingles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gwasforge.llm.records import record, record_columns
from gwasforge.llm.storage import key_side, stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# What stands between words.
SEPARATORS = r"[\s\p{Punct}]+"


def words_of(text: str) -> Column:
    """Lower-case words; the first or last may be empty."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS)


def shingle_at(words: str, position: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hash of the shingle that begins with the word at ``position``, counted from 0; words past the end add nothing."""
    return F.xxhash64(*(F.get(words, position + i) for i in range(size)))


def shingles_of(words: str, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of all shingles of ``size`` words; none if there are fewer words."""
    positions = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
    return F.when(F.size(words) >= size, F.transform(positions, lambda i: shingle_at(words, i, size))).otherwise(F.array().cast("array<long>"))


def item_shingles(benchmark: DataFrame) -> DataFrame:
    """``item_id, length, shingles``: the distinct shingles of each item and their length in words, smallest hash first.

    An item under ``SHINGLE_WORDS`` words is one shingle of all its words.
    """
    words = benchmark.select("item_id", F.array_remove(words_of("text"), "").alias("words")).where(F.size("words") > 0)
    short = F.size("words") < SHINGLE_WORDS
    hashes = F.when(short, F.array(shingle_at("words", F.lit(0)))).otherwise(shingles_of("words"))
    return words.select("item_id", F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("length"), F.array_sort(F.array_distinct(hashes)).alias("shingles"))


def signatures(items: DataFrame, min_containment: float) -> DataFrame:
    """``shingle, item``: the signature of each item, its length set by the item's size partition."""
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("shingles"))))
    length = F.least(F.size("shingles"), (F.floor(largest * (1 - min_containment) + 1e-9) + 1).cast("int"))
    return items.select(F.explode(F.slice("shingles", F.lit(1), length)).alias("shingle"), "item")


def contaminated(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc_id, key, item_id, containment``: documents that hold at least this share of an item's shingles.

    One row per document and item; items with equal shingles all appear. NULL
    and empty texts hold nothing, and items without words are held by nothing. An
    item under five words has to occur whole.
    ``key`` hashes doc_id and text; rows that repeat both have one row.
    """
    # Structs, so that items without an item_id are kept.
    named = item_shingles(benchmark).withColumn("item", F.xxhash64("shingles"))
    items = stored(named.groupBy("item").agg(F.first("shingles").alias("shingles"), F.first("length").alias("length"), F.collect_set(F.struct("item_id")).alias("named")), "benchmark-items")
    sought = stored(signatures(items, min_containment), "benchmark-signatures")

    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    # No more than SHINGLE_WORDS lengths.
    lengths = sorted(row["length"] for row in items.select("length").distinct().collect()) or [SHINGLE_WORDS]
    met = []
    for size in lengths:
        words = texts.select("key", words_of("text").alias("words")).where(F.size("words") >= size)
        # One row per shingle, hashed where it is compared and not kept.
        each = words.select("key", "words", F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("at"))
        met.append(each.select("key", shingle_at("words", F.col("at"), size).alias("shingle")).join(sought, "shingle").select("key", "item"))
    candidates = stored(reduce(DataFrame.unionByName, met).distinct(), "benchmark-candidates")

    # Only the texts of candidates are read again; the rest is not moved.
    keys = stored(candidates.select("key").distinct(), "benchmark-keys")
    found = texts.join(key_side(keys), "key", "left_semi").dropDuplicates(["key"])
    found = found.select("doc_id", "key", words_of("text").alias("words"))
    held = found.select("doc_id", "key", F.array_distinct(F.concat(*(shingles_of("words", size) for size in lengths))).alias("held"))
    checked = held.join(candidates, "key").join(items, "item").select(
        "doc_id", "key", "named",
        (F.size(F.array_intersect("shingles", "held")) / F.size("shingles")).alias("containment"),
    )
    return checked.where(F.col("containment") >= min_containment).select(
        "doc_id", "key", F.inline("named"), "containment"
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The documents without benchmark items, with the columns of ``docs``, whatever their names."""
    leaks = contaminated(docs, benchmark, min_containment).select("key").distinct()
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), record(docs))
    return keyed.join(key_side(stored(leaks, "benchmark-leaks")), "key", "left_anti").select(*record_columns(docs))
