"""Mix documents of several sources to target weights.

Every source gets a number of words from its weight; a source that is too
small is repeated, at most ``max_repeats`` times. The mix is a sequence of
slots. Golden-ratio points, mapped through the cumulative targets, say which
source fills each slot, so any stretch of the mix is close to the target
proportions. The documents of a source are shuffled, cut into blocks of equal
word count, one per slot of that source, and joined to the slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gwasforge.llm.offsets import with_offsets
from gwasforge.llm.records import record, record_columns
from gwasforge.llm.storage import stored

# Weights of the sources in code point order, repeating; sources without a name come last.
WEIGHTS = (5.0, 2.0, 1.0)
# No source supplies more than this many times its own words.
MAX_REPEATS = 3
# Mean number of documents behind one slot of the mix.
DOCUMENTS_PER_SLOT = 16
# Rows that one task sorts at a time.
ROWS_PER_PIECE = 50_000
# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
GOLDEN_RATIO = 0.6180339887498949
# Bins of the unit interval on which points meet the shares of the sources.
SHARE_BINS = 4096


def source_targets(
    units: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """One row per source: its words, weight and target, and its share of the mix as [low, high).

    Targets add up to the words of all sources and follow the weights; what a
    source cannot supply within ``max_repeats`` goes to the others by weight.
    """
    sources = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rank = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("source_no"), F.lit(len(weights))) + 1)
    limit = F.col("source_size") * max_repeats
    # Sources in the order in which a rising level of words per weight exhausts them.
    by_level = Window.orderBy(limit / F.col("weight"), "source_no")
    before, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(onward)
    fits = F.when(F.col("level") <= limit / F.col("weight"), F.struct(limit / F.col("weight"), "source_no", "level"))
    target = F.least(limit.cast("double"), F.min(fits).over(everything)["level"] * F.col("weight"))
    total = F.greatest(F.sum("target").over(everything), F.lit(1.0))
    high = F.sum("target").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0))
    return (
        sources.withColumn("source_no", rank)
        .withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("target", F.coalesce(target, F.lit(0.0)))
        .select(
            "source", "source_no", "source_size", "weight", "target",
            ((high - F.col("target")) / total).alias("low"), (high / total).alias("high"),
        )
    )


def slot_schedule(targets: DataFrame, n_slots: int) -> DataFrame:
    """``slot, source_no, turn``: the source of every slot, and how many slots it had before.

    Point i of the golden-ratio sequence falls into the share of one source.
    Points and shares meet on equal bins of the unit interval, so no slot is
    compared with every source. Each source with a target also gets one slot
    at the end, as a very small one may meet no point.
    """
    shares = targets.where("target > 0").select(
        "source_no", "low", "high",
        F.explode(F.sequence(F.floor(F.col("low") * SHARE_BINS), F.floor(F.col("high") * SHARE_BINS))).alias("bin"),
    )
    points = targets.sparkSession.range(n_slots).select(
        F.col("id").alias("slot"), F.pmod((F.col("id") + 1) * GOLDEN_RATIO, F.lit(1.0)).alias("point")
    )
    drawn = points.withColumn("bin", F.floor(F.col("point") * SHARE_BINS)).join(shares, "bin")
    drawn = drawn.where("point >= low and point < high").select("slot", "source_no")
    last = targets.where("target > 0").select((F.col("source_no") + n_slots).cast("long").alias("slot"), "source_no")
    slots = drawn.unionByName(last).withColumn("piece", F.floor(F.col("slot") / ROWS_PER_PIECE))
    return with_offsets(stored(slots, "mix-slots"), ["source_no"], "piece", ["slot"], {"turn": F.lit(1)}).drop("piece")


def document_units(docs: DataFrame) -> DataFrame:
    """Equal rows as one unit: ``doc_id, source, size, shuffle_key, rows``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    units = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text", "source").alias("shuffle_key"))
    return units.groupBy("doc_id", "source", "size", "shuffle_key").agg(F.count(F.lit(1)).alias("rows"))


def mix(units: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix: one row per unit and pass over its source, with its slot and the words taken.

    Read in the order of ``slot`` and ``position``, the mix changes between sources as scheduled.
    ``position`` counts the words that the mix takes of the source before the unit.

    ``units`` is a stored table of ``document_units``. Units without words, and
    those that the mix does not reach, have one row with a NULL slot and no
    words. The last document of a source may be taken in part, so each source
    gives its target to the word. The same rows always give the same mix.
    """
    n_units = units.count()
    targets = stored(source_targets(units, weights, max_repeats), "mix-targets")
    slots = stored(slot_schedule(targets, 1 + n_units // DOCUMENTS_PER_SLOT), "mix-schedule")
    turns = slots.groupBy("source_no").agg(F.count(F.lit(1)).alias("turns"))
    sources = targets.join(turns, "source_no", "left").drop("low", "high", "weight")
    pieces = 1 + n_units // ROWS_PER_PIECE
    placed = units.withColumnRenamed("source", "_source").join(
        sources, F.col("_source").eqNullSafe(F.col("source")), "inner"
    ).drop("_source").withColumn("piece", F.pmod(F.col("shuffle_key"), F.lit(pieces)))
    placed = with_offsets(
        stored(placed, "mix-placed"), ["source_no"], "piece", ["shuffle_key", "doc_id", "size"],
        {"start": F.col("size") * F.col("rows")},
    ).drop("piece")
    # The stream of a source starts again at its end, until its target is reached.
    quota = F.round("target").cast("long")
    passes = placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))).withColumn(
        "position", F.col("start") + F.col("pass") * F.col("source_size")
    )
    words = F.greatest(F.lit(0), F.least(F.col("size") * F.col("rows"), quota - F.col("position")))
    passes = passes.withColumn("words", words).where("words > 0 or pass = 0")
    turn = F.when(F.col("words") > 0, F.floor(F.col("position") * F.col("turns") / F.greatest(quota, F.lit(1))))
    return passes.withColumn("turn", turn).join(slots, ["source_no", "turn"], "left").select(
        "doc_id", "source", "shuffle_key", "size", "rows", "source_size", "target", "pass", "slot", "position", "words"
    )


def words_taken(docs: DataFrame) -> DataFrame:
    """One row per document: its words, those of its source, the source's target and the words the mix takes of it.

    ``places`` has the slot and position of each time that the document comes in
    the mix, in order. NULL and empty texts have no words. Equal rows share what is taken of them evenly.
    """
    taken = (
        mix(stored(document_units(docs), "mix-units"))
        .groupBy("doc_id", "source", "shuffle_key", "size", "rows", "source_size", "target")
        .agg(
            F.sum("words").alias("words"),
            F.array_sort(F.collect_list(F.when(F.col("words") > 0, F.struct("slot", "position")))).alias("places"),
        )
    )
    row = F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")
    return taken.select("*", row).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.floor(F.col("words") / F.col("rows")) + (F.col("row") <= F.col("words") % F.col("rows")).cast("long")).alias("taken"),
        "places",
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, whole: each as often as a pass over its source reaches its first half.

    Columns are those of ``docs``, with ``mix_slot`` and ``mix_position``, whose order is
    that of the mix. A column of ``docs`` with one of these two names gets an underscore at
    its end. Documents without words are not part of a mix.
    """
    places = (
        mix(stored(document_units(docs), "mix-units"))
        .where(F.col("words") * 2 > F.col("size") * F.col("rows"))
        .groupBy(F.col("shuffle_key").alias("key"))
        .agg(F.collect_list(F.struct(F.col("slot").alias("mix_slot"), F.col("position").alias("mix_position"))).alias("places"))
    )
    keyed = docs.select(F.xxhash64("doc_id", "text", "source").alias("key"), record(docs))
    joined = keyed.join(stored(places, "mix-places"), "key").withColumn("place", F.explode("places"))
    return joined.select(*record_columns(docs, ("mix_slot", "mix_position")), "place.*")
