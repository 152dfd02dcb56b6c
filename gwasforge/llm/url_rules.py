"""Allow or block URLs by glob rules, all matched at once by a bit-parallel automaton.

A canonical URL is its host, with a dot before it, and its path. The rules are
globs over it. Their characters are packed into 64-bit words, one bit each, and
a Shift-And automaton moves all rules forward with every character. It runs
over whole columns of URLs at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` the URLs under ``host/path``: the host, its subdomains, and paths that start so.

    ``*`` in a path stands for any characters.
    """

    verdict: str
    place: str


RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)
# Verdict on URLs that no rule names.
DEFAULT_VERDICT = "allow"


class GlobAutomaton:
    """All rules as one automaton whose state is a few 64-bit words.

    Bit i of the state is set when the text so far matches the pattern up to
    its character i. Patterns lie one after another, each behind a start bit.
    """

    def __init__(self, places: list[str]):
        cells: list[tuple[int | None, np.ndarray]] = []
        self.finals = []
        anything = np.ones(256, bool)
        in_host = anything.copy()
        in_host[ord("/")] = False
        for place in places:
            # The start bit stays set within the host, so that subdomains match.
            cells.append((None, in_host))
            never = np.zeros(256, bool)
            for byte in f".{place}".encode():
                if byte == ord("*"):
                    cells[-1] = (cells[-1][0], anything)
                else:
                    cells.append((byte, never))
            self.finals.append(len(cells) - 1)
            # What follows a matched rule does not matter.
            cells[-1] = (cells[-1][0], anything)
        self.words = -(-len(cells) // 64)
        self.start = np.zeros(self.words, np.uint64)
        self.enter = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        for i, (byte, loops) in enumerate(cells):
            word, bit = i // 64, np.uint64(1 << i % 64)
            if byte is None:
                self.start[word] |= bit
            else:
                self.enter[byte, word] |= bit
            self.stay[loops, word] |= bit

    def run(self, texts: list[bytes]) -> np.ndarray:
        """For every text, the rules that match it (texts x rules)."""
        lengths = np.array([len(text) for text in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(texts), 1))
        # Longest first: the texts that have a character at this position are at the front.
        live = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for position, count in enumerate(live):
            letter, now = data[begins[:count] + position], state[:count]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:count] = (moved & self.enter[letter]) | (now & self.stay[letter])
        out = np.empty((len(texts), len(self.finals)), bool)
        for rule, final in enumerate(self.finals):
            out[order, rule] = (state[:, final // 64] >> np.uint64(final % 64)) & np.uint64(1)
        return out


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page; the longest rule that fits decides.

    A URL without ``://``, or a NULL one, has an empty host and path, fits no
    rule and gets the default verdict. ASCII letters of the host are lower-cased.
    """
    ranked = sorted(rules, key=lambda rule: (-len(rule.place), rule.place))
    places, verdicts = [rule.place for rule in ranked], np.array([rule.verdict for rule in ranked] + [default], object)
    names = np.array([*places, None], object)

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = GlobAutomaton(places)
        for batch in batches:
            fits = automaton.run([f".{h}{p}".encode("utf-8", "replace") for h, p in zip(batch["host"], batch["path"])])
            first = np.where(fits.any(axis=1), fits.argmax(axis=1), len(places)) if len(batch) else np.empty(0, int)
            yield batch.assign(rule=names[first], verdict=verdicts[first])

    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = pages.select(
        F.col("page_id").cast("string").alias("page_id"),
        F.coalesce(F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"),
    )
    judged = parts.mapInPandas(decide, "page_id string, host string, path string, rule string, verdict string")
    return judged.withColumn("page_id", F.col("page_id").cast(pages.schema["page_id"].dataType))
