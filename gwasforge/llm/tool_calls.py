"""Turn tool calls and their results into training records.

Calls and results are linked by identifier, put into an order in which every
call follows the calls whose results it uses, checked against the schemas of
the tools, and written as canonical JSON. Plain messages stand beside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gwasforge.llm.storage import stored

# An argument that is a string of this form stands for the result of another call.
REFERENCE = r'"\$([^"]+)"'
# Names of JSON types in schemas, and how Spark names the types of their values.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def chain_starts(links: DataFrame) -> DataFrame:
    """``conv_id, call_id, start, distance``: where the chain of each call begins, and how many calls later this one comes.

    ``links`` has ``conv_id, call_id, used`` for calls that use exactly one other.
    A start is a call without a link. Each round doubles the distance covered.
    Calls that lead into a circle have no row.
    """
    chains = stored(links.withColumnRenamed("used", "start").withColumn("distance", F.lit(1)), "call-chains")
    unsettled = None
    while True:
        linked = chains.select("conv_id", F.col("call_id").alias("start"))
        left = chains.join(linked, ["conv_id", "start"], "left_semi").count()
        # Each round settles further calls, unless all that are left lead into circles.
        if left in (0, unsettled):
            return chains.join(linked, ["conv_id", "start"], "left_anti") if left else chains
        unsettled = left
        ahead = chains.select("conv_id", F.col("call_id").alias("start"), F.col("start").alias("next"), F.col("distance").alias("more"))
        jumped = chains.join(ahead, ["conv_id", "start"], "left")
        distance = F.col("distance") + F.coalesce("more", F.lit(0))
        chains = stored(jumped.select("conv_id", "call_id", F.coalesce("next", "start").alias("start"), distance.alias("distance")), "call-chains")


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, step, used``: 0 for calls that use no other call, else one more than the last call used.

    ``used`` lists the calls used. References to calls that do not exist are
    ignored. Calls that wait for each other in a circle, and those that use them,
    have a NULL step. Chains of calls that use one other each are settled in as
    many rounds as their length doubles; only calls that use several others take
    a round for each that builds on another, for all conversations at once.
    """
    ids = ["conv_id", "call_id"]
    uses = calls.select(*ids, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("used"))
    known_ids = calls.select("conv_id", F.col("call_id").alias("used"))
    found = uses.join(known_ids, ["conv_id", "used"], "left_semi").groupBy(*ids).agg(F.sort_array(F.collect_set("used")).alias("used"))
    found = stored(found, "call-uses")
    chains = stored(chain_starts(found.where("size(used) = 1").select(*ids, F.col("used")[0].alias("used"))), "call-chains")
    # A call that uses several others waits for the starts of their chains.
    several = found.where("size(used) > 1").select(*ids, F.explode("used").alias("used"))
    circular = found.where("size(used) = 1").join(chains, ids, "left_anti").select("conv_id", F.col("call_id").alias("used"), F.lit(True).alias("stuck"))
    behind = chains.select("conv_id", F.col("call_id").alias("used"), "start", "distance")
    waits = several.join(behind, ["conv_id", "used"], "left").join(circular, ["conv_id", "used"], "left")
    waits = stored(waits.select(*ids, F.coalesce("start", "used").alias("start"), F.coalesce("distance", F.lit(0)).alias("distance"), "stuck"), "call-waits")
    steps = stored(calls.select(*ids).join(found, ids, "left_anti").withColumn("step", F.lit(0)), "call-steps")
    settled = 0
    while waits.take(1):
        starts = steps.select("conv_id", F.col("call_id").alias("start"), "step")
        step = F.when(F.col("stuck").isNull(), F.col("step") + F.col("distance") + 1)
        ready = waits.join(starts, ["conv_id", "start"], "left").withColumn("step", step).groupBy(*ids)
        ready = stored(ready.agg(F.max("step").alias("step"), F.count_if(F.col("step").isNull()).alias("open")).where("open = 0").drop("open"), "call-steps")
        if (count := ready.count()) == settled:
            break
        settled = count
        steps = steps.where("step = 0").unionByName(ready)
    starts = steps.select("conv_id", F.col("call_id").alias("start"), "step")
    chained = chains.join(starts, ["conv_id", "start"]).select(*ids, (F.col("step") + F.col("distance")).alias("step"))
    return calls.select(*ids).join(steps.unionByName(chained), ids, "left").join(found, ids, "left")


def argument_errors(arguments: Column, types: Column, required: Column, used: Column) -> Column:
    """What is wrong with parsed arguments: ``missing``, ``unknown`` and ``type`` errors with the parameter's name.

    A reference to one of the calls ``used`` fits every type.
    """
    given = F.map_entries(F.try_variant_get(arguments, "$", "map<string,variant>"))
    names = F.transform(given, lambda e: e["key"])
    missing = F.transform(F.array_except(required, names), lambda name: F.concat(F.lit("missing "), name))
    unknown = F.transform(F.array_except(names, F.map_keys(types)), lambda name: F.concat(F.lit("unknown "), name))

    def mistyped(entry: Column) -> Column:
        wanted = F.element_at(types, entry["key"])
        fits = F.lit(False)
        for name, pattern in JSON_TYPES.items():
            fits = fits | ((wanted == name) & F.schema_of_variant(entry["value"]).rlike(f"^({pattern})$"))
        text = F.try_variant_get(entry["value"], "$", "string")
        refers = F.coalesce(text.startswith("$") & F.array_contains(used, F.substring(text, 2, 2**31 - 1)), F.lit(False))
        return wanted.isNotNull() & ~fits & ~refers

    wrong = F.transform(F.filter(given, mistyped), lambda e: F.concat(F.lit("type "), e["key"]))
    return F.when(given.isNull(), F.array(F.lit("not an object"))).otherwise(F.concat(missing, unknown, wrong))


def repeats(*order: str) -> Column:
    """Whether a row comes after another with the same identifier in its conversation."""
    return F.row_number().over(Window.partitionBy("conv_id", "call_id").orderBy(*order)) > 1


def tool_records(calls: DataFrame, results: DataFrame, schemas: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """``conv_id, step, turn, call_id, errors, record`` for every call, every result without a call and every message.

    ``calls`` has ``conv_id, turn, call_id, tool, arguments`` (JSON), ``results``
    has ``conv_id, turn, call_id, content``, ``schemas`` one row per parameter:
    ``tool, name, type, required``, and ``messages`` has ``conv_id, turn, role,
    content``. Of calls or results that repeat an identifier in a conversation,
    the first are linked. The others, those without identifier or conversation,
    and results of unknown calls have records of their own, with an error.
    ``record`` has sorted keys and no white space. Read in the order of ``step``,
    ``turn`` and ``call_id``, each linked call follows those it uses; ``step`` is
    NULL, with an error, for calls in a circle, and for all that is not linked.
    An argument ``"$id"`` of a linked call stands for the result of the call ``id``
    of its conversation, of any type; where there is no such call it is mere text.
    """
    ids = ["conv_id", "call_id"]
    known = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    calls = calls.select(*ids, "turn", "tool", "arguments", F.lit(True).alias("called"))
    results = results.select(*ids, F.struct("turn", "content").alias("answer"))
    named = stored(calls.where(known).withColumn("repeated", repeats("turn", "tool", "arguments")), "tool-calls")
    unique = named.where("not repeated")
    answers = results.where(known).withColumn("repeated", repeats("answer"))
    # Repeated results meet no call, as all calls here are the first of their identifier.
    linked = unique.join(call_steps(unique), ids, "left").join(answers, [*ids, "repeated"], "full_outer")
    rows = linked.unionByName(named.where("repeated"), allowMissingColumns=True)
    for unnamed in (calls.where(~known), results.where(~known)):
        rows = rows.unionByName(unnamed, allowMissingColumns=True)
    rows = rows.withColumns({"role": F.lit(None).cast("string"), "content": F.lit(None).cast("string"), "message": F.lit(False)})
    if messages is not None:
        said = messages.select("conv_id", "turn", "role", "content", F.lit(True).alias("message"))
        rows = rows.unionByName(said, allowMissingColumns=True)

    tools = schemas.groupBy("tool").agg(
        F.map_from_entries(F.collect_set(F.struct("name", "type"))).alias("types"),
        F.collect_set(F.when(F.col("required"), F.col("name"))).alias("needed"),
    )
    parsed = rows.join(stored(tools, "tool-schemas"), "tool", "left").withColumn("parsed", F.try_parse_json("arguments"))
    called, none = F.col("called").isNotNull(), F.array().cast("array<string>")
    in_arguments = F.when(F.col("types").isNull(), F.array(F.lit("unknown tool"))).otherwise(
        argument_errors(F.col("parsed"), F.col("types"), F.col("needed"), F.col("used"))
    )
    in_links = F.array_compact(F.array(
        F.when(F.col("repeated").isNull(), F.lit("no identifier")).when(F.col("repeated"), F.lit("repeated identifier"))
        .when(~called, F.lit("no call")).when(F.col("step").isNull(), F.lit("circular")),
        F.when(called & F.col("answer").isNull(), F.lit("no result")),
    ))
    errors = F.when(F.col("message"), none).otherwise(F.concat(F.when(called, in_arguments).otherwise(none), in_links))
    record = F.to_json(F.struct(
        F.col("parsed").alias("arguments"), "call_id", "content", F.col("answer")["content"].alias("result"), "role", "tool"
    ))
    turn = F.when(called | F.col("message"), F.col("turn")).otherwise(F.col("answer")["turn"])
    return parsed.select("conv_id", "step", turn.alias("turn"), "call_id", F.array_sort(errors).alias("errors"), record.alias("record"))
