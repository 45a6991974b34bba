"""Repeated lines, vector codes and repaired conversations against brute-force versions, with odd rows."""

import heapq
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointclust.llm import conversation_repair, repeated_lines, vector_codes

SPACE = " \t\n\u000b\f\r"


def lowered(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def first_holders(rows):
    """Texts after dropping lines that a smaller id holds too, by plain loops."""
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(lowered(line)) >= 10:
                holders.setdefault(lowered(line), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or min(holders.get(lowered(x), {doc})) >= doc]
        out.append((doc, text if len(kept) == len(lines) else "\n".join(kept), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def shared_lines():
    rng = random.Random(5)
    pool = ["The same notice in every text", "  the SAME notice in every text\t", "short", "", "ÀÉ stays as it is here", "àé stays as it is here"]
    pool += [f"line number {i} of a shared passage" for i in range(30)]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 6)) + [f"a line of its own, {i}"] * rng.randint(0, 2))) for i in range(300)]
    very_long = "\n".join(f"line number {i} of a shared passage" for i in range(20_000))
    return [(-4, very_long), (900, very_long), (901, None), (902, ""), (None, pool[0]), rows[7], rows[7], *rows]


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 1])
def test_lines_stay_in_the_first_document_that_has_them(spark, shared_lines, max_filter_bytes):
    frame = spark.createDataFrame([(*r, "x", "y") for r in shared_lines], "doc_id long, text string, hash string, first string").repartition(5)
    out = repeated_lines.without_repeated_lines(frame, max_filter_bytes=max_filter_bytes)
    assert out.columns == [*frame.columns, "dropped_lines"]
    assert sorted(((r.doc_id, r.text, r.dropped_lines) for r in out.collect()), key=repr) == first_holders(shared_lines)
    assert repeated_lines.without_repeated_lines(frame.limit(0)).count() == 0


def test_second_filter_misses_no_repeat_and_passes_few_others():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 60_000).astype(np.uint64)
    tasks = [(hashes[:30_000], hashes[50_000:50_100]), (hashes[20_000:50_000], hashes[:0])]
    bits = repeated_lines.second_filter(tasks, 1 << 19, 1 << 17)
    held = bits[repeated_lines._places(hashes, 1 << 17)].all(axis=0)
    assert held[20_000:30_000].all() and held[50_000:50_100].all()
    assert np.delete(held, np.r_[20_000:30_000, 50_000:50_100]).mean() < 0.05


def plain_lloyd(vectors, n_parts, size, rounds):
    """Codes, errors and codebooks by measuring every part against every entry."""
    parts = np.split(np.array([[math.floor(1024 * x) for x in v] for v in vectors]), n_parts, axis=1)
    books = [p[:size].copy() for p in parts]
    nearest = lambda p, b: ((p[:, None] - b[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for p, b in zip(parts, books):
            at = nearest(p, b).argmin(axis=1)
            for j in set(at.tolist()):
                b[j] = p[at == j].sum(axis=0) // (at == j).sum()
    measured = [nearest(p, b) for p, b in zip(parts, books)]
    return ["".join(f"{m[i].argmin():02x}" for m in measured) for i in range(len(vectors))], sum(m.min(axis=1) for m in measured).tolist(), books


@pytest.mark.parametrize("n, spread", [(1, 1.0), (5, 0.0), (700, 0.02), (700, 1.0)])
def test_codes_equal_those_of_plain_lloyd(spark, n, spread):
    rng = np.random.default_rng(n)
    middles = rng.normal(size=(12, 8))
    vectors = (middles[rng.integers(0, 12, n)] + spread * rng.normal(size=(n, 8))).round(3).tolist()
    vectors[n // 2:] = vectors[n // 2:][:-2] + vectors[:2] if n > 4 else vectors[n // 2:]  # repeated vectors
    odd = [(-1, None, 1), (-2, [], 1), (-3, [1.0] * 7 + [None], 1), (-4, [float("nan")] * 8, None), (-5, [float("-inf")] * 8, 2)]
    rows = [(i, v, i % 3 or None) for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string").repartition(3)
    out, books = vector_codes.compress_vectors(frame, n_parts=4, size=20, rounds=3)
    codes, errors, want = plain_lloyd(vectors, 4, 20, 3)
    got = sorted(vector_codes.with_label_errors(out).collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in got] == list(range(n)) and [r.code for r in got] == codes and [r.error for r in got] == errors
    assert all((a == b).all() for a, b in zip(books, want))
    assert all(r.label_error == sum(o.error for o in got if o.label == r.label) for r in got)


def test_no_usable_vector_and_vectors_of_unequal_length(spark):
    frame = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    out, books = vector_codes.compress_vectors(frame)
    assert out.count() == 0 and books == []
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 4, 1), (2, [1.0] * 8, 1)], frame.schema))


def test_trees_drop_most_comparisons_of_separate_groups():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.integers(-100_000, 100_000, (16, 4)), 200, axis=0) + rng.integers(-50, 50, (3200, 4))
    tree, entries = vector_codes.BoxTree(points, 32), vector_codes.BoxTree(points[::200].copy(), 1)
    found = vector_codes.nearest_entries(tree, entries)
    assert (found.entry == tree.order // 200).all() and found.compared.mean() < 0.5


def plain_repair(initials, faults):
    """Cost and letters of the cheapest edits, by taking all partial repairs in order of cost and letters."""
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(initials) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        speakers = [follows[last, s] for s in "ua" if (last, s) in follows]
        steps = [(3, "I", at, s) for s in speakers]
        if at < len(initials):
            steps.append((4, "D", at + 1, last))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                steps += [(3 + extra, "R", at + 1, s) for s in speakers]
                steps += [(extra, "K", at + 1, follows[last, initials[at]])] if (last, initials[at]) in follows else []
        for more, edit, to, now in steps:
            heapq.heappush(heap, (cost + more, edits + edit, to, now))


def test_search_finds_the_cheapest_and_first_edits():
    kinds = [(i, f) for i in "suax" for f in (None, "truncated", "blank")]
    for n in range(4):
        for turns in itertools.product(kinds, repeat=n):
            initials, faults = [t[0] for t in turns], [t[1] for t in turns]
            assert conversation_repair.cheapest_edits(initials, faults) == plain_repair(initials, faults), turns
    rng = random.Random(1)
    for _ in range(200):
        turns = rng.choices(kinds, k=rng.randint(4, 40))
        assert conversation_repair.cheapest_edits(*zip(*turns)) == plain_repair(*zip(*turns))


def test_very_long_conversations_take_linear_time():
    initials = random.Random(2).choices("ua", k=100_000)
    cost, edits = conversation_repair.cheapest_edits(initials, [None] * len(initials))
    assert cost > 0 and sum(e != "I" for e in edits) == len(initials)


def test_conversations_are_repaired_with_odd_rows(spark):
    # Made-up turns: conversation 1 repeats a question and ends early, 2 has nothing of use, 3 lacks numbers and roles.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 4, "assistant", "Because"),
            (2, 5, "user", None), (2, None, None, " \t"), (3, None, "assistant", "Yes."), (3, None, None, "No?"), (None, 1, "user", "Hm.")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, rows string")
    got = {r.conv_id: r for r in conversation_repair.repair_conversations(frame).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 1, 7, "KKDK")
    assert [(t.role, t.text) for t in one.repaired] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because")]
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit, got[2].repaired) == (0, 2, 8, "DD", [])
    assert (got[3].gaps, got[3].illegal, got[3].audit) == (0, 1, "RK")
    assert [(t.role, t.text) for t in got[3].repaired] == [("user", "No?"), ("assistant", "Yes.")]
    assert got[None].audit == "KI" and [t.role for t in got[None].repaired] == ["user", "assistant"]
    assert conversation_repair.repair_conversations(frame.limit(0)).count() == 0
    assert frame.select(conversation_repair.written_turns(F.array(F.struct("role", "text")))).first()[0] == "system:Be brief."
