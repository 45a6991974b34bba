"""Allowing and blocking URLs by many wildcard rules at once.

All rules are packed side by side into the bits of a few machine words. Reading one character of a URL moves
every rule on together: shift the bits of the rules that have matched so far, and keep those whose next
character fits. A wildcard is a bit that may stay where it is. A batch of URLs is read in step,
one character position at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointclust.llm.word_hashes import text_runs

#: Words of hosts that are blocked unless a listed rule decides. Give your own list where these don't fit.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "viagra")
#: Rules that are followed at the same time. With more, URLs are read again for each further group.
GROUP_RULES = 2000


@dataclass(frozen=True)
class Rule:
    """A wildcard pattern over host and path: ``*`` is any run of characters without ``/``, ``**`` any run.
    ``rank`` orders the rules that match one URL; the highest decides."""

    pattern: str
    verdict: str
    rank: int
    name: str | None = None


def domain_rules(listed: Sequence[tuple[str, str, str]]) -> list[Rule]:
    """Rules for (verdict, domain, path start): the domain and all its subdomains, longer rules first."""
    return [Rule(f"{front}{domain}{path}**", verdict, 1 + len(domain + path), domain + path)
            for verdict, domain, path in listed for front in ("", "*.")]


def word_rules(words: Sequence[str] = BLOCKED_WORDS, verdict: str = "block") -> list[Rule]:
    """Rules for hosts that have one of the words between dots, hyphens or their ends, not inside a longer word."""
    return [Rule(f"{front}{word}{back}/**", verdict, 0) for word in words for front in ("", "*.", "*-") for back in ("", ".*", "-*")]


def rules_of_table(rules: DataFrame) -> list[Rule]:
    """Rules kept in a table of (pattern, verdict, rank, name). Every task holds all of them, with about 64 bytes for each
    character of their patterns."""
    return [Rule(*r) for r in rules.select("pattern", "verdict", "rank", "name").orderBy(F.desc("rank"), "pattern").toLocalIterator()]


class RuleAutomaton:
    """The rules' states as bits: rule r has one start bit and one bit per literal character."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = sorted(rules, key=lambda r: -r.rank)
        steps: list[tuple[int | None, int]] = []  # per bit: the byte that leads to it, and its wildcard (0, 1 or 2 stars)
        self.finals = []
        for rule in self.rules:
            steps.append((None, 0))
            for byte in rule.pattern.encode():
                if byte == ord("*"):
                    steps[-1] = (steps[-1][0], min(2, steps[-1][1] + 1))
                else:
                    steps.append((byte, 0))
            self.finals.append(len(steps) - 1)
        words = len(steps) // 64 + 1
        self.moves, self.stays = np.zeros((256, words), dtype=np.uint64), np.zeros((256, words), dtype=np.uint64)
        self.start = np.zeros(words, dtype=np.uint64)
        for i, (byte, stars) in enumerate(steps):
            bit = np.uint64(1 << (i % 64))
            if byte is None:
                self.start[i // 64] |= bit
            else:
                self.moves[byte, i // 64] |= bit
            if stars:
                self.stays[:, i // 64] |= bit
            if stars == 1:
                self.stays[ord("/"), i // 64] &= ~bit

    def match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Index of the deciding rule for each text of a run, or -1."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        state = np.tile(self.start, (len(lengths), 1))
        open_at = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for i, n in enumerate(open_at):  # the n longest texts have a character at i
            now, byte = state[:n], data[offsets[order[:n]] + i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.moves[byte]) | (now & self.stays[byte])
        found = np.full(len(lengths), -1)
        for r in range(len(self.rules) - 1, -1, -1):
            word, bit = divmod(self.finals[r], 64)
            found[order[(state[:, word] >> np.uint64(bit)) & np.uint64(1) == 1]] = r
        return found


def url_host(url: Column) -> Column:
    """Host of a URL with A to Z in lower case; empty if there is no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*+)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*+([^?#]*+)", 1)


def canonical(host: Column, path: Column) -> Column:
    """Host and path as servers understand them: without user name, port and final dot, escapes of ordinary characters
    resolved, and ``.`` and ``..`` segments followed."""
    plain = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), r"\.?(:[0-9]*)?$", "")
    read = lambda c: F.when(c.contains("%"), F.coalesce(F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), c)).otherwise(c)

    def follow(done: Column, part: Column) -> Column:
        return (F.when(part == ".", done).when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
                .otherwise(F.concat(done, F.array(part))))

    parts = F.split(read(path), "/", -1)
    followed = F.array_join(F.aggregate(F.slice(parts, 2, 1 << 30), F.slice(parts, 1, 1), follow), "/")
    return F.concat(F.lower(read(plain)), F.when(path.rlike(r"/(\.|%2[Ee]){1,6}(/|$)"), followed).otherwise(read(path)))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add host, path, rule, pattern and verdict to each row.

    ``rule`` is the deciding rule's name, ``pattern`` its wildcard pattern; both are NULL where no rule matches,
    and such URLs are allowed, NULL and malformed ones too. Of several matching rules the highest rank
    decides, then the one listed first. A URL that no rule fits as it is written is tried again in its canonical form. Repeated
    rows get equal verdicts, and columns of these names are replaced.
    """
    ranked = sorted(rules, key=lambda r: -r.rank)
    automata = [(at, RuleAutomaton(ranked[at:at + GROUP_RULES])) for at in range(0, len(ranked), GROUP_RULES)]

    def first_match(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        found = np.full(len(offsets) - 1, -1)
        for at, automaton in automata:
            own = automaton.match(data, offsets)
            found = np.where((found < 0) & (own >= 0), at + own, found)
        return found

    def decide(urls: pa.Array) -> pa.Array:
        found = [first_match(data, offsets) for _, data, offsets in text_runs(urls, 1 << 20)]
        return pa.array(np.concatenate(found) if found else np.zeros(0, dtype=np.int64), pa.int32())

    made = ["host", "path", "rule", "pattern", "verdict"]
    row = F.struct(*[pages[c] for c in pages.columns if c not in made]).alias("row")
    parts = pages.select(row, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    number = F.arrow_udf(decide, "int")
    written, plain = number(F.concat("host", "path")), number(canonical(F.col("host"), F.col("path")))
    numbered = parts.withColumn("number", F.when(written >= 0, written).otherwise(plain))
    pick = lambda values: F.get(F.array(*[F.lit(v).cast("string") for v in values]), F.when(F.col("number") >= 0, F.col("number")))
    return numbered.select("row.*", "host", "path", pick([r.name for r in ranked]).alias("rule"),
                           pick([r.pattern for r in ranked]).alias("pattern"),
                           F.coalesce(pick([r.verdict for r in ranked]), F.lit("allow")).alias("verdict"))
