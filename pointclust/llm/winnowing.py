"""Document fingerprints by winnowing, with column expressions only.

A text's pieces are its words, long ones cut every ``PIECE`` characters. Where no white space shows where words
begin, in scripts written without it and in strings of over ``LONGEST_WORD`` characters, every character is a piece,
so that a shared passage has the same pieces wherever it stands. Every run of ``GRAM`` pieces is hashed,
and in every window of ``WINDOW`` neighbouring hashes the smallest is selected, the rightmost if several
are. Any passage of ``GRAM + WINDOW - 1`` pieces that two texts share therefore gives both a common
hash, at a known position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE, GRAM, WINDOW = 8, 5, 8
LONGEST_WORD = 40
_LAST = (1 << 31) - 1
_GAP = r"\x20\x09-\x0D"
_UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan"))


def _pieces(text: Column) -> Column:
    cut = lambda t: F.regexp_extract_all(t, F.lit(rf"[^{_GAP}]{{1,{PIECE}}}"), F.lit(0))
    strings = F.regexp_extract_all(text, F.lit(f"[{_UNSPACED}]|[^{_GAP}{_UNSPACED}]+"), F.lit(0))
    each = F.transform(strings, lambda s: F.when(F.length(s) <= PIECE, F.array(s)).when(F.length(s) > LONGEST_WORD, F.split(s, "")).otherwise(cut(s)))
    return F.when(text.rlike(f"[{_UNSPACED}]|[^{_GAP}]{{{LONGEST_WORD + 1}}}"), F.flatten(each)).otherwise(cut(text))


def with_fingerprints(df: DataFrame, **texts: str) -> DataFrame:
    """Add a column of selected hashes for each text column, as ``into=text``.

    A fingerprint is an array of longs, each a 31-bit hash and the position of its run; see ``print_hashes`` and
    ``written``. Equal texts have equal fingerprints. A text shorter than a run is hashed as a whole; NULL and
    empty texts, and those of white space alone, have an empty array. Columns of the new names are replaced.
    """
    kept = [c for c in df.columns if c not in texts]
    pieces = {into: _pieces(F.coalesce(F.col(text), F.lit(""))) for into, text in texts.items()}
    df = df.select(*kept, *[p.alias(into) for into, p in pieces.items()])

    def runs(into: str) -> Column:
        words = F.col(into)

        def run(i: Column) -> Column:
            h = F.xxhash64(*[F.get(words, i + k) for k in range(GRAM)]).bitwiseAND(F.lit(_LAST))
            return F.shiftleft(h, 31).bitwiseOR(_LAST - i)

        return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - GRAM, F.lit(0))), run)
                      ).otherwise(F.array().cast("array<bigint>"))

    df = df.select(*kept, *[runs(into).alias(into) for into in texts])

    def selected(into: str) -> Column:
        hashes = F.col(into)
        least = F.transform(hashes, lambda h, i: F.least(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
        return F.array_distinct(F.slice(least, F.lit(1), F.greatest(F.size(hashes) - WINDOW + 1, F.lit(1))))

    return df.select(*kept, *[selected(into).alias(into) for into in texts])


def print_hashes(fingerprint: Column) -> Column:
    """The distinct hashes without their positions, as integers."""
    return F.array_distinct(F.transform(fingerprint, lambda p: F.shiftright(p, 31).cast("int")))


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: hash@position, space-separated, hashes in hexadecimal."""
    return F.array_join(F.transform(fingerprint, lambda p: F.concat(
        F.hex(F.shiftright(p, 31)), F.lit("@"), _LAST - p.bitwiseAND(F.lit(_LAST)))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared share of two arrays of hashes, 0 to 1; two empty ones are alike."""
    both = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - both
    return F.when(union == 0, F.lit(1.0)).otherwise(both / union)
