"""Find credentials in documents by regular expressions, with a trigram index.

Every rule yields a Boolean query over trigrams that any match must hold. The
index holds the postings of the trigrams that the rules ask for. Intersecting
them gives the documents that a rule has to be run on; rules without a
mandatory trigram run on all documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gwasforge.llm.storage import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


# Rules in the order in which spans that start together are listed.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
)
# Credentials with a fixed form that the base rules do not describe.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}", 40),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}", 15),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 20),
)
RULES = BASE_RULES + MORE_RULES

# More alternatives than this are not told apart; the rule then asks for less.
MAX_ALTERNATIVES = 64


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Alternatives of trigrams in lower case; a match holds all trigrams of one of them.

    An alternative without trigrams means that the rule has no mandatory ones.
    """
    return {
        frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2))
        for runs in _literal_runs(regex_parser.parse(pattern))
    }


def _literal_runs(parsed) -> set[tuple[str, ...]]:
    """Ways to match, each as the runs of literal text that it must contain.

    The first and last run may go on in what stands before or after.
    """
    ways = {("",)}
    for op, value in parsed:
        if op is ops.LITERAL:
            part = {(chr(value).lower(),)}
        elif op is ops.IN and len(value) <= 4 and all(kind is ops.LITERAL for kind, _ in value):
            part = {(chr(char).lower(),) for _, char in value}
        elif op is ops.SUBPATTERN:
            part = _literal_runs(value[3])
        elif op is ops.BRANCH:
            part = set().union(*map(_literal_runs, value[1]))
        elif op is ops.MAX_REPEAT and value[0] > 0:
            # One pass is certain; what follows it is not.
            part = {(*runs, "") for runs in _literal_runs(value[2])}
        elif op is ops.AT:
            part = {("",)}
        else:
            part = {("", "")}
        joined = {(*left[:-1], left[-1] + right[0], *right[1:]) for left in ways for right in part}
        ways = joined if len(joined) <= MAX_ALTERNATIVES else {(*left, "") for left in ways}
    return ways


def postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """``trigram, key``: the texts that hold each of the given trigrams, in any case."""
    # One projection tests all trigrams on one folded copy of the text. The outer
    # form keeps the planner from testing them a second time to skip empty arrays.
    folded = F.lower("text")
    tested = texts.select("key", F.array(*(F.contains(folded, F.lit(trigram)) for trigram in trigrams)).alias("tested"))
    held = tested.select("key", F.posexplode_outer("tested").alias("no", "held")).where("held")
    return held.select("key", F.get(F.array(*map(F.lit, trigrams)), F.col("no")).alias("trigram"))


def candidates(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``key, kinds``: texts that hold the mandatory trigrams of a rule, with the kinds of those rules."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    asked = {kind: ways for kind, ways in queries.items() if all(ways)}
    trigrams = sorted(set().union(*(way for ways in asked.values() for way in ways)))
    held = postings(texts, trigrams).groupBy("key").agg(F.collect_set("trigram").alias("held"))

    def matches(ways: set[frozenset[str]]) -> Column:
        every = [F.size(F.array_except(F.array(*map(F.lit, sorted(way))), "held")) == 0 for way in sorted(ways, key=sorted)]
        return F.array_max(F.array(*every))

    kinds = F.array_compact(F.array(*(F.when(matches(ways), F.lit(kind)) for kind, ways in asked.items())))
    return held.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def matches_of(text: Column, rule: Rule) -> Column:
    """Matches of a rule from left to right: how far each ends behind the one before, its length, and whether it is long enough.

    Lengths count code points. NULL if the rule matches nothing.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("between"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def measured(part: Column) -> Column:
        length = F.coalesce(F.length(part["match"]), F.lit(0))
        long_enough = F.coalesce(F.length(part["value"]), F.lit(0)) >= rule.min_length
        return F.struct((F.length(part["between"]) + length).alias("step"), length.alias("length"), long_enough.alias("kept"))

    return F.when(F.rlike(text, pattern), F.transform(found, measured))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, secrets``: the spans of all rules in each document, by start and then by rule.

    Documents without secrets have an empty list, as have NULL texts. Each kind
    is matched from left to right without overlaps; kinds may overlap. Places
    are running sums over the matches, so the work grows with the text.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    found = stored(candidates(texts, rules), "secret-candidates")
    marked = texts.join(found, "key", "left")
    everywhere = [rule for rule in rules if not all(trigram_query(rule.pattern))]
    scans = []
    for rule in rules:
        no = RULES.index(rule) if rule in RULES else len(RULES)
        matches = matches_of(F.col("text"), rule)
        asked = matches if rule in everywhere else F.when(F.array_contains("kinds", rule.kind), matches)
        scans.append(F.struct(F.lit(no).alias("no"), F.lit(rule.kind).alias("kind"), asked.alias("matches")))
    # The outer forms keep the planner from matching a second time to skip empty arrays.
    scanned = marked.select("key", F.explode_outer(F.array(*scans)).alias("scan")).select("key", "scan.*")
    # Rows that repeat id and text have the same matches.
    scanned = scanned.where("matches is not null").dropDuplicates(["key", "no", "kind"])
    each = scanned.select("key", "no", "kind", F.posexplode_outer("matches").alias("at", "match"))
    end = F.sum("match.step").over(Window.partitionBy("key", "no", "kind").orderBy("at")).cast("int")
    placed = each.withColumn("end", end).where("match.kept")
    span = F.struct((F.col("end") - F.col("match.length")).alias("start"), "end", "no", "kind")
    secrets = stored(placed.groupBy("key").agg(F.array_sort(F.collect_list(span)).alias("secrets")), "secret-spans")
    nothing = F.array().cast("array<struct<start:int,end:int,no:int,kind:string>>")
    return texts.select("doc_id", "key").join(secrets, "key", "left").select("doc_id", F.coalesce("secrets", nothing).alias("secrets"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each base kind it holds, where, and a digest of the base spans."""
    found = find_secrets(docs)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["no"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *(count(rule.kind) for rule in BASE_RULES),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
