"""The language of a text by cross-parsing.

For each language a suffix automaton knows every substring of some labelled text. A new text is parsed with it
into the longest phrases that the labelled text contains. A text of the same language needs few, long
phrases; the language that needs the fewest per character wins.

The automata are one table of transitions, and a batch of texts is parsed in step: texts are cut into blocks of
``BLOCK`` bytes, each of which starts a new phrase, and all blocks advance by one byte at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointclust.llm.word_hashes import text_runs

BLOCK = 512

# Letters keep their byte; everything else in ASCII is a gap.
_SYMBOL = np.zeros(256, dtype=np.uint8)
_SYMBOL[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]
_SYMBOL[65:91] = range(97, 123)


@dataclass
class LanguageModel:
    """Languages in order, and for all of them one table: next state by state and symbol, negative where a new
    phrase begins. ``columns`` maps a byte to its symbol."""

    languages: list[str]
    roots: np.ndarray
    columns: np.ndarray
    table: np.ndarray


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes with case and punctuation removed and gaps of one byte."""
    plain = _SYMBOL[data]
    return plain[(plain != 0) | np.concatenate(([True], plain[:-1] != 0))] if len(plain) else plain


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of the sequence; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for s in symbols:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and s not in moves[p]:
            moves[p][s] = new
            p = link[p]
        if p >= 0:
            q = moves[p][s]
            if length[q] > length[p] + 1:
                copy = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and moves[p].get(s) == q:
                    moves[p][s] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    return moves


def train_languages(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                    letters: int = 24_000, texts: int = 200) -> LanguageModel:
    """Learn from the labelled texts of ``docs``.

    ``letters`` bounds the labelled text per language and ``texts`` the number of documents it is drawn from, those with
    the smallest key hashes; each gives an equal part. Rows without text or language teach nothing.
    """
    known = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    counts = {r[language]: r["n"] for r in known.groupBy(language).agg(F.count("*").alias("n")).collect()}
    chance = F.lit(0)
    for name, n in counts.items():
        chance = F.when(F.col(language) == name, F.lit(int(min(1.0, texts / n) * (1 << 31)))).otherwise(chance)
    drawn = known.where(F.xxhash64(F.col(key)).bitwiseAND(F.lit((1 << 31) - 1)) <= chance)
    part = F.lit(0)
    for r in drawn.groupBy(language).agg(F.count("*").alias("n")).collect():
        part = F.when(F.col(language) == r[language], F.lit(max(1, letters // r["n"]))).otherwise(part)
    plain = F.regexp_replace(text, r"[\x00-\x40\x5B-\x60\x7B-\x7F]+", " ")  # gaps are one letter each, so no part is cut short by them
    rows = drawn.select(F.col(language).alias("lang"), F.xxhash64(F.col(key)).alias("turn"), F.substring(plain, F.lit(1), part).alias("text")).collect()
    samples: dict[str, np.ndarray] = {}
    for name in sorted(counts):
        own = sorted((r["turn"], r["text"]) for r in rows if r["lang"] == name)
        share = max(1, letters // max(len(own), 1))
        pieces = [_letters(np.frombuffer(t.encode(), dtype=np.uint8))[:share] for _, t in own]
        samples[name] = np.concatenate([np.append(p, 0) for p in pieces]) if pieces else np.zeros(0, dtype=np.uint8)
    used = np.unique(np.concatenate([np.zeros(1, dtype=np.uint8), *samples.values()]))
    columns = np.full(256, len(used), dtype=np.int32)  # the last column is for unknown bytes
    columns[used] = np.arange(len(used))
    tables, roots, first = [], [], 1
    for sample in samples.values():
        moves = suffix_automaton(columns[sample].tolist())
        start = np.full(len(used) + 1, first, dtype=np.int32)
        start[list(moves[0])] = [first + t for t in moves[0].values()]
        table = np.tile(-start, (len(moves), 1))
        for state, to in enumerate(moves):
            table[state, list(to)] = [first + t for t in to.values()]
        tables.append(table)
        roots.append(first)
        first += len(moves)
    empty = np.zeros((1, len(used) + 1), dtype=np.int32)
    return LanguageModel(list(samples), np.array(roots, dtype=np.int32), columns, np.concatenate([empty, *tables]))


def phrase_rates(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Phrases per symbol of each text of a run, one column per language."""
    symbols = _SYMBOL[data]
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    ends = np.concatenate(([0], np.cumsum(keep)))[offsets]
    symbols = model.columns[symbols[keep]]
    lengths = np.diff(ends)
    blocks = -(-lengths // BLOCK)
    text_of = np.repeat(np.arange(len(lengths)), blocks)
    start = ends[text_of] + (np.arange(len(text_of)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
    size = np.minimum(BLOCK, ends[text_of + 1] - start)
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    width = model.table.shape[1]
    flat = model.table.ravel()
    state = np.repeat(model.roots[:, None], len(start), axis=1)
    phrases = np.ones(state.shape, dtype=np.int32)
    open_at = np.searchsorted(-size, -np.arange(size.max(initial=0)), side="left")
    for i, n in enumerate(open_at):
        to = flat[state[:, :n] * width + symbols[start[:n] + i]]
        phrases[:, :n] += to < 0
        state[:, :n] = np.abs(to)
    totals = np.stack([np.bincount(text_of[order], row, len(lengths)) for row in phrases], axis=1) if len(model.roots) else np.zeros((len(lengths), 0))
    return totals / np.maximum(lengths, 1)[:, None]


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """Struct (lang, score) for each whole text. The score is how much fewer phrases the best language needs than the
    second, 0 to 1. Texts without a letter, NULL included, are ``und`` with score 0, as is everything if no
    language was learnt; ties go to the first language by name."""

    def predict(texts: pa.Array) -> pa.Array:
        best, score = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
        for _, data, offsets in text_runs(texts, 1 << 20):
            rates = phrase_rates(model, data, offsets)
            least = np.sort(rates, axis=1)
            best.append(rates.argmin(axis=1))
            score.append(1 - least[:, 0] / np.maximum(least[:, 1], 1e-9) if rates.shape[1] > 1 else np.ones(len(rates)))
        names = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.clip(np.concatenate(score), 0, 1))], ["lang", "score"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), F.arrow_udf(predict, "struct<lang:string,score:double>")(text)).otherwise(unknown)
