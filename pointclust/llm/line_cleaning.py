"""Cleaning documents line by line, with column expressions only.

Every line is judged: boilerplate phrases, navigation and odd punctuation fail it, and so does standing among other entries of a menu. Failed lines
are removed, and a document that loses too much of its text that way is rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointclust.llm.tables import GAP_CHARACTERS, WORD_GAP

#: Phrases of notices and page furniture, in any case.
BOILERPLATE = ("all rights reserved", "licensed under", "terms of use", "terms of service", "privacy policy", "cookie",
               "javascript", "click here", "sign up", "subscribe", "lorem ipsum")
#: Separators as between the entries of a menu.
SEPARATOR = "[|»•›]"
#: Runs of signs that prose does not have.
ODD_SIGNS = r"[#*$%&|<>!?=_~^]{2,}"
#: Bold words in Markdown, whose signs are in order.
BOLD = r"(\*\*|__)(?=\S)([^*_]+)(?<=\S)\1"
#: Entries of a menu that has one on each line: so many characters at most, no closing sign, and neighbours like that.
ENTRY_CHARACTERS, ENTRY_RUN = 30, 4
#: A line fails by phrases, separators or runs of signs if it has one in at most so many characters.
PHRASE_EVERY, SEPARATOR_EVERY, SIGNS_EVERY = 200, 50, 50


def _has_notice(text: Column) -> Column:
    small = F.lower(text)
    return reduce(or_, [small.contains(phrase) for phrase in BOILERPLATE])


def _line_fails(line: Column) -> Column:
    """Boilerplate, navigation, three or more runs of signs, or over 200 characters without a punctuation mark.

    The first three are measured against the line's length, as a paragraph or a whole article may be one line.
    The columns notice and signs tell whether the whole text has any of these, so most lines need no search.
    """
    least = lambda every: F.greatest(F.lit(3), F.length(line) / every)
    odd = (F.regexp_count(line, F.lit(ODD_SIGNS)) >= least(SIGNS_EVERY)) & (
        F.regexp_count(F.regexp_replace(line, BOLD, "$2"), F.lit(ODD_SIGNS)) >= least(SIGNS_EVERY))
    signs = F.col("signs") & (odd | (F.regexp_count(line, F.lit(SEPARATOR)) >= least(SEPARATOR_EVERY)))
    phrases = F.regexp_count(F.lower(line), F.lit("|".join(BOILERPLATE)))
    notice = F.col("notice") & _has_notice(line) & ((F.length(line) <= PHRASE_EVERY) | (phrases * PHRASE_EVERY >= F.length(line)))
    return notice | signs | ((F.length(line) > 200) & ~line.rlike("[.,;:!?。，]"))


def clean_lines(docs: DataFrame, text: str = "text", into: str = "clean_text", least_share: float = 0.5) -> DataFrame:
    """Add the text without its failed lines, and ``enough_left``: whether at least ``least_share`` of its characters stay.

    NULL and empty texts clean to an empty text and have enough left. Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    row = F.struct(*[docs[c] for c in docs.columns if c not in (into, "enough_left")]).alias("row")
    known = docs.select(row, whole.alias("whole"), _has_notice(whole).alias("notice"), whole.rlike(f"{ODD_SIGNS}|{SEPARATOR}").alias("signs"))
    lines = known.select("row", "whole", "notice", "signs", F.split("whole", "\n", -1).alias("lines"))
    entry = lambda line: (F.length(line) <= ENTRY_CHARACTERS) & line.rlike(r"[^\x20\x09-\x0D]") & ~line.rlike(r"[.,;:!?。，…)\]\"'][\x20\x09-\x0D]*$")
    short = F.when(F.size("lines") >= ENTRY_RUN, F.transform("lines", entry)).otherwise(F.array().cast("array<boolean>"))
    lines = lines.withColumn("entries", short)
    # A line is in a menu if it and the lines around it make a run of entries.
    run = lambda i, first: reduce(and_, [F.coalesce(F.get("entries", i + first + k), F.lit(False)) for k in range(ENTRY_RUN)])
    in_menu = lambda i: F.coalesce(F.get("entries", i), F.lit(False)) & reduce(or_, [run(i, first) for first in range(1 - ENTRY_RUN, 1)])
    kept = F.array_join(F.filter("lines", lambda line, i: ~_line_fails(line) & ~in_menu(i)), "\n")
    cleaned = lines.select("row", F.length("whole").alias("before"), kept.alias(into))
    return cleaned.select("row.*", into, (F.length(into) >= F.col("before") * least_share).alias("enough_left"))


def _repeated_words(starts: Column) -> Column:
    """Words covered by three-word windows that start at the given positions, in ascending order."""
    return F.aggregate(starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("covered")),
                       lambda s, at: F.struct(at.alias("last"), (s["covered"] + F.least(F.lit(3), at - s["last"])).alias("covered")),
                       lambda s: s["covered"])


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text.

    Words are runs of characters other than white space. A repeated word lies in a three-word window that the
    text has at least twice. Windows are hashed with their positions and sorted, so equal ones are
    neighbours; neighbours count as equal only if their words are. NULL counts as empty.
    Columns of the new names are replaced.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    row = F.struct(*[docs[c] for c in docs.columns if c not in made]).alias("row")
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(GAP_CHARACTERS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAP, -1))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    first = docs.select(row, words.alias("words"), lines.alias("lines"),
                        (F.length(whole) - F.length(F.regexp_replace(whole, "[#*$%&|<>]+", ""))).alias("n_symbols"))
    place = (1 << 24) - 1
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(3)]).bitwiseAND(F.lit(~place)).bitwiseOR(i.cast("long").bitwiseAND(F.lit(place)))
    windows = F.when(F.size("words") > 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), window)).otherwise(F.array().cast("array<bigint>"))
    second = first.select("row", "words", "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                          F.sort_array(windows).alias("windows"))
    at = lambda w: w.bitwiseAND(F.lit(place)).cast("int")

    def equal(w: Column, other: Column) -> Column:
        near = other.isNotNull() & (w.bitwiseXOR(other).bitwiseAND(F.lit(~place)) == 0)
        return F.when(near, F.forall(F.array(F.lit(0), F.lit(1), F.lit(2)), lambda k: F.get("words", at(w) + k) == F.get("words", at(other) + k))
                      ).otherwise(F.lit(False))

    twice = F.filter("windows", lambda w, i: equal(w, F.get("windows", i + 1)) | equal(w, F.get("windows", i - 1)))
    third = second.select("row", "words", "n_symbols", "n_dup_lines", F.sort_array(F.transform(twice, at)).alias("starts"))
    long = lambda c: c.cast("long")
    return third.select("row.*", long(F.size("words")).alias("n_words"), long(F.length(F.array_join("words", ""))).alias("word_chars"),
                        long(F.col("n_symbols")).alias("n_symbols"), long(F.col("n_dup_lines")).alias("n_dup_lines"),
                        long(_repeated_words(F.col("starts"))).alias("n_repeat_words"))


def judge_quality(docs: DataFrame, text: str = "text", least_words: int = 50) -> DataFrame:
    """Measures of each text, ``base_failed`` (too few words, or over half of them repeated) and ``kept``
    (not failed, and enough text left after line cleaning)."""
    judged = text_measures(clean_lines(docs, text), text)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("enough_left")).drop("enough_left")
