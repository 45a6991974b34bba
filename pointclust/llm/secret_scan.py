"""Finding credentials in texts, with column expressions only.

Three patterns find what is written like a credential: an assignment to a telling name, an access key
and a long hexadecimal string. Two character models find the rest: one knows which character
follows which in random strings, the other in ordinary words and identifiers. A long token is a secret
when the random model explains it much better, over all its characters and for each of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_STRING = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
#: Tokens too short to be judged.
SHORT_TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{2,19}(?![A-Za-z0-9+/_=-])"
KINDS = ("assign", "access", "hex", "random")

#: Stands for each character of a secret while a text is searched and masked; no text has this code point.
_FILL = "\ufdd0"

# Characters of tokens lie between "+" and "z".
_FIRST, _CODES = ord("+"), ord("z") - ord("+") + 1


@dataclass
class SecretModel:
    """Log-likelihood ratio, random over ordinary, of each pair of neighbouring characters."""

    ratios: list[float]
    #: What a pair of the random samples has on average.
    usual: float = 0.0
    #: Evidence in nats that a token needs as a whole, and for each pair as a share of what is usual.
    least: float = 12.0
    least_share: float = 0.65


def labelled_tokens(docs: DataFrame, text: str = "text", key: str = "doc_id", max_rows: int = 20_000) -> DataFrame:
    """(token, is_random) samples for training from about ``max_rows`` documents, those with the smallest key hashes.

    Random strings are digests of the keys written in the usual alphabets, so they are random by
    construction. Ordinary samples are all short tokens of the whole texts outside the written forms, and
    words joined as in identifiers and constants, dated file names and numbered paths, record ids, gene sequences and
    ruled lines, so that these are known even if the texts have none. Long tokens of the texts aren't used, as they may be the secrets in question.
    """
    share = min(1.0, max_rows / max(docs.count(), 1))
    drawn = docs.where(F.xxhash64(F.col(key)).bitwiseAND(F.lit((1 << 31) - 1)) < int(share * (1 << 31)))
    digest = F.sha2(F.concat(F.lit("sample "), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    random = F.array(digest, F.upper(digest), F.base64(F.unhex(digest)), F.translate(F.base64(F.unhex(digest)), "+/", "-_"))
    tokens = F.regexp_extract_all(F.regexp_replace(text, f"{ASSIGNMENT}|{ACCESS_KEY}|{HEX_STRING}", " "), F.lit(SHORT_TOKEN), F.lit(0))
    words = F.filter("tokens", lambda w: w.rlike("^[A-Za-z]{3,}$"))
    turn = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)).cast("int")
    day = F.date_format(F.date_add(F.lit("1990-01-01").cast("date"), F.col("turn") % 15_000), "yyyy-MM-dd")
    word = lambda i: F.get("words", F.lit(i))
    dated = F.array(F.concat_ws("-", word(0), word(1), day), F.concat_ws("_", word(2), F.translate(day, "-", ""), "turn"),
                    F.concat(F.lit("/"), F.concat_ws("/", F.translate(day, "-", "/"), word(3), F.concat_ws("-", word(4), "turn"))))
    rules = F.array(*[F.lit((a + b) * 10) for a in "+-/=_" for b in "+-/=_"])
    joined = F.array(*[F.array_join(F.slice("words", 1 + 3 * i, 3), sign) for i, sign in enumerate("_-/")],
                     F.array_join(F.transform(F.slice("words", 10, 3), F.initcap), ""), F.when(F.col("turn") % 4 == 0, F.upper(F.array_join(F.slice("words", 13, 4), "_"))))
    digits = F.md5(F.col("turn").cast("string"))
    coded = F.array(F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.translate(digits, "0123456789abcdef", "ACGT" * 4))
    ordinary = drawn.select(tokens.alias("tokens"), turn.alias("turn")).select("tokens", "turn", words.alias("words")).select(
        F.explode(F.concat(F.coalesce("tokens", F.array().cast("array<string>")), joined, dated, coded, F.array(F.get(rules, F.col("turn") % 25)))).alias("token"))
    return drawn.select(F.explode(random).alias("token")).withColumn("is_random", F.lit(True)).union(
        ordinary.withColumn("is_random", F.lit(False)))


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Count character pairs of the labelled tokens; at most 2 x 80 x 80 sums reach the driver.

    A pair's chance leans on how common its second character is, with the weight of 20 samples, so an unseen
    pair is unlikely, not impossible. Without samples every ratio is zero and no token is a secret.
    """
    codes = F.transform(F.split("token", ""), lambda c: F.ascii(c) - _FIRST)
    pairs = F.transform(F.arrays_zip(F.slice("codes", 1, F.size("codes") - 1).alias("a"), F.slice("codes", 2, F.size("codes")).alias("b")),
                        lambda p: p["a"] * _CODES + p["b"])
    counted = (samples.where(F.length("token") > 1).groupBy("is_random", "token").count().select("is_random", "count", codes.alias("codes"))
               .select("is_random", "count", F.explode(pairs).alias("pair")).groupBy("is_random", "pair").agg(F.sum("count").alias("count")).collect())
    counts = {label: [0] * (_CODES * _CODES) for label in (True, False)}
    for r in counted:
        if 0 <= r["pair"] < _CODES * _CODES:
            counts[r["is_random"]][r["pair"]] += r["count"]

    def chances(pairs: list[int]) -> list[float]:
        after = [sum(pairs[a * _CODES:(a + 1) * _CODES]) for a in range(_CODES)]
        alone = [(sum(pairs[b::_CODES]) + 0.5) / (sum(pairs) + 0.5 * _CODES) for b in range(_CODES)]
        return [(n + 20 * alone[i % _CODES]) / (after[i // _CODES] + 20) for i, n in enumerate(pairs)]

    ratios = [math.log(r / o) for r, o in zip(chances(counts[True]), chances(counts[False]))]
    return SecretModel(ratios, sum(n * x for n, x in zip(counts[True], ratios)) / max(1, sum(counts[True])))


def _evidence(token: Column, model: SecretModel) -> Column:
    """Sum of the ratios of a token's character pairs. A repeated character is no evidence: random strings have few."""
    ratios = F.split(F.lit(",".join(f"{r:.3f}" for r in model.ratios)), ",").cast("array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def step(state: Column, character: Column) -> Column:
        code = F.ascii(character) - _FIRST
        gain = F.when((state["last"] >= 0) & (state["last"] != code), F.get(ratios, state["last"] * _CODES + code)).otherwise(F.lit(0.0))
        return F.struct(code.alias("last"), (state["sum"] + gain).alias("sum"))

    return F.aggregate(F.split(token, ""), start, step, lambda state: state["sum"])


_SPANS = "array<struct<start:int,kind:int,end:int>>"
_PARTS = "array<struct<gap:string,match:string,wanted:boolean>>"


def _parts(text: Column, pattern: str, keep=None, group: int = 0) -> Column:
    """The text cut at a pattern's matches: (gap, match after it, whether it counts). Empty if nothing matches.

    ``keep`` judges a match by its text or a group of it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), judged.alias("judged"))
    part = lambda p: F.struct(p["gap"].alias("gap"), p["match"].alias("match"),
                              (p["match"].isNotNull() & (keep(p["judged"]) if keep else F.lit(True))).alias("wanted"))
    return F.when(text.rlike(pattern), F.transform(pieces, part)).otherwise(F.array().cast(_PARTS))


def _spans(parts: str, kind: int) -> Column:
    """Spans of the matches that count, in code points; gaps and matches add up to the positions."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["wanted"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, start, step, lambda s: s["spans"])


def _filled(text: str, parts: str) -> Column:
    """The text, as long as before, with every character of the matches that count replaced."""
    match = lambda p: F.when(p["wanted"], F.repeat(F.lit(_FILL), F.length(p["match"]))).otherwise(F.coalesce(p["match"], F.lit("")))
    return F.when(F.size(parts) > 0, F.array_join(F.transform(parts, lambda p: F.concat(p["gap"], match(p))), "")).otherwise(F.col(text))


def with_secrets(docs: DataFrame, model: SecretModel, text: str = "text", into: str = "secrets", masked: str | None = None,
                 mark: str = "<secret>") -> DataFrame:
    """Add the secrets of each whole text: an array of (start, kind, end), by start and kind.

    Offsets count code points and exclude the end; kind is the position in ``KINDS``. The
    patterns' spans may overlap each other. A token found by the models only is added where it
    overlaps none of them. With ``masked`` a column of that name gets the text with ``mark`` in place of
    each secret; texts without one stay as they are. NULL and empty texts have no secrets, and repeated rows
    are judged alike. Columns of the new names are replaced.
    """
    row = F.struct(*[docs[c] for c in docs.columns if c not in (into, masked)]).alias("row")
    known = F.concat_ws("|", F.lit(ACCESS_KEY), F.lit(HEX_STRING))
    random = lambda t: ~F.rlike(t, known) & (_evidence(t, model) >= F.greatest(F.lit(model.least), (F.length(t) - 1) * model.least_share * model.usual))
    whole = F.col("whole")
    cut = docs.select(row, F.coalesce(F.col(text), F.lit("")).alias("whole")).select(
        "row", "whole", _parts(whole, ASSIGNMENT, lambda value: F.length(value) >= 12, group=2).alias("assigned"),
        _parts(whole, ACCESS_KEY).alias("access"), _parts(whole, HEX_STRING).alias("hex"))
    patterns = F.concat(*[_spans(parts, kind) for kind, parts in enumerate(("assigned", "access", "hex"))])
    open_text = cut.select("row", patterns.alias("base"), _filled("whole", "assigned").alias("open"))
    judged = open_text.select("row", "base", "open", _parts(F.col("open"), TOKEN, random).alias("tokens"))
    found = F.array_sort(F.concat("base", _spans("tokens", 3)))
    if masked is None:
        return judged.select("row.*", found.alias(into))
    marked = F.regexp_replace(_filled("open", "tokens"), f"{_FILL}+|{ACCESS_KEY}|{HEX_STRING}", mark)
    return judged.select("row.*", found.alias(into), F.when(F.size(found) > 0, marked).otherwise(F.col(f"row.{text}")).alias(masked))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
