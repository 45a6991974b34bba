"""Packing documents into token sequences of a fixed length, in order.

Documents are laid end to end and cut into windows. A cut costs nothing at a document's end, little at a
sentence's end and more elsewhere; a window that is not full costs its padding. Dynamic programming
finds the cheapest cuts: the best predecessor of a cut is the smallest value in a sliding window, which
a monotone queue keeps at constant cost per position.

Each task packs the rows of its partition as they come and holds one block of tokens at a time.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SENTENCE_CUT, OTHER_CUT = 2, 10
#: Distance in tokens of the cuts that are allowed inside sentences.
GRID = 16
BLOCK_TOKENS = 1 << 18


@lru_cache(maxsize=1)
def _encoder(tokenizer_dir: str) -> tuple[Callable[[str], list[int]], np.ndarray]:
    """Text to token ids, and whether each token ends a sentence."""
    import tiktoken

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    ends = np.zeros(len(ranks) + 1, dtype=bool)
    ends[[i for token, i in ranks.items() if token.rstrip()[-1:] in (b".", b"!", b"?") or b"\n" in token]] = True

    def encode(text: str) -> list[int]:
        return encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text)

    return encode, ends


def best_cuts(places: list[int], costs: list[int], length: int) -> list[int]:
    """Cheapest window ends among ``places`` (ascending, from 0 to the last token's end).

    ``costs[i]`` is the price of cutting at ``places[i]``. Neighbouring places are at most
    ``length`` apart, so that every window can be filled.
    """
    before = [0] * len(places)
    queue = deque([(0, 0, 0)])  # (cost so far + place, place, index), ascending in both
    for j in range(1, len(places)):
        place = places[j]
        while queue[0][1] < place - length:
            queue.popleft()
        best = queue[0]
        before[j] = best[2]
        value = best[0] + length + costs[j]  # cost + padding, with this place added
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = before[j]
    return cuts[::-1]


def _binary_lengths(start: int, end: int) -> list[int]:
    """Ends of windows whose lengths are the powers of two that add up to the rest."""
    cuts = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        cuts.append(start)
    return cuts


def _packer(tokenizer_dir: str, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sentence_end = _encoder(tokenizer_dir)
        number = TaskContext.get().partitionId() << 32
        # Tokens not yet packed, and for each document among them: id, tokens packed before, all its tokens.
        tokens, docs, held = [], [], 0

        def windows(last: bool) -> pa.RecordBatch | None:
            nonlocal tokens, docs, held, number
            ids = np.concatenate(tokens)
            ends = np.cumsum([len(t) for t in tokens])
            starts = ends - [len(t) for t in tokens]
            price = np.full(held + 1, -1, dtype=np.int64)
            price[::min(GRID, length)] = OTHER_CUT
            price[1:][sentence_end[ids]] = SENTENCE_CUT
            price[ends] = 0
            price[0] = 0
            places = np.flatnonzero(price >= 0)
            cuts = best_cuts(places.tolist(), price[places].tolist(), length)
            if last:
                open_from = cuts[-2] if len(cuts) > 1 else 0
                cuts = cuts[:-1] + _binary_lengths(open_from, held)
            else:
                cuts = cuts[:-1]  # the last window stays open for what follows
            done = cuts[-1]
            edges = np.concatenate(([0], cuts))
            bounds = np.union1d(edges, ends[ends < done])
            begin = bounds[:-1]
            window, doc = np.searchsorted(edges, begin, "right") - 1, np.searchsorted(ends, begin, "right")
            packed_before = np.array([d[1] for d in docs])
            body = pa.Array.from_buffers(pa.large_binary(), len(begin), [
                None, pa.py_buffer((bounds * 4).astype(np.int64)), pa.py_buffer(ids[:done].astype("<u4"))])
            out = pa.RecordBatch.from_arrays(
                [pa.array([docs[i][0] for i in doc], pa.int64()), pa.array(begin - starts[doc] + packed_before[doc]), pa.array(np.diff(bounds)),
                 pa.array(np.array([d[2] for d in docs])[doc]), pa.array(number + window), pa.array(begin - edges[window]), body.cast(pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])
            number += len(cuts)
            first = int(np.searchsorted(ends, done, "right"))
            rest = max(0, done - int(starts[first])) if first < len(docs) else 0
            tokens, docs, held = tokens[first:], docs[first:], held - done
            if docs:
                tokens[0] = tokens[0][rest:]
                docs[0] = (docs[0][0], docs[0][1] + rest, docs[0][2])
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), 0], dtype=np.uint32)
                taken = 0
                while taken < len(ids):
                    part = ids[taken:taken + BLOCK_TOKENS]
                    tokens.append(part)
                    docs.append((doc_id, taken, len(ids)))
                    taken, held = taken + len(part), held + len(part)
                    if held >= BLOCK_TOKENS:
                        yield windows(last=False)
        if held:
            yield windows(last=True)
    return pack


def pack_documents(docs: DataFrame, tokenizer_dir: str, length: int = 1024, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens, at least 32.

    A document is its text's token ids and a closing 0; NULL and empty texts are the 0 alone. Every token
    lies in exactly one piece: (doc_id, start, length, doc_tokens, sequence_id, offset, tokens), tokens
    being little-endian 32-bit ids. Rows keep their order; repeated rows are packed once each, and other
    columns are ignored. The end of each partition is cut into lengths that are powers of two, which
    need no padding.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_packer(tokenizer_dir, length), "doc_id long, start long, length long, doc_tokens long, "
                                                           "sequence_id long, offset long, tokens binary")
