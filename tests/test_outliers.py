"""Clustering that leaves outliers out of the centres, against the same steps in plain Python."""

import math
import random

import pytest

from pointclust.operators import outliers
from pointclust.plans.inputs import usable_points


def plain(people, centres, one_in, seen=None):
    """pk -> (cluster, outlier, distance to the final centre) of one group. Each pass's marks are added to ``seen``."""
    centres, before = {i: (x, y) for i, x, y in centres}, None
    away = lambda p, c: math.sqrt((p[1] - c[0]) * (p[1] - c[0]) + (p[2] - c[1]) * (p[2] - c[1]))
    while True:
        near = {p[0]: min((away(p, c), i) for i, c in centres.items()) for p in people}
        out = set(sorted(near, key=lambda pk: (near[pk][0], pk), reverse=True)[:len(people) // one_in])
        marks = {pk: (i, pk in out) for pk, (_, i) in near.items()}
        for i in centres:
            own = [p for p in people if marks[p[0]] == (i, False)]
            if own:
                centres[i] = (sum(p[1] for p in own) / len(own), sum(p[2] for p in own) / len(own))
        if marks == before:
            return {p[0]: (*marks[p[0]], away(p, centres[marks[p[0]][0]])) for p in people}
        before = marks
        if seen is not None:
            seen.append(marks)


def check(rows, people, centres, one_in):
    want = {}
    for site in {s for s, _ in people}:
        want |= plain([p for s, p in people if s == site], centres, one_in)
    got = {r.pk_col: r for r in rows}
    assert len(rows) == len(got) == len(want)
    assert {pk: (r.clust_id, r.is_outlier) for pk, r in got.items()} == {pk: w[:2] for pk, w in want.items()}
    assert all(got[pk].dist == pytest.approx(w[2], abs=1e-9) for pk, w in want.items())


def test_large_groups_are_ranked_between_bounds_and_equal_distances_by_key(spark, monkeypatch):
    monkeypatch.setattr(outliers, "RANKED_WHOLE", 1000)
    near = [("a", (i, float(i % 7), float(i % 5))) for i in range(3000)]
    far = [("a", (3000 + i, 40.0 if i % 2 else -40.0, 0.0)) for i in range(400)]  # more equally far points than outliers
    small = [("b", (9000 + i, float(i), 1.0)) for i in range(5)]  # too few for an outlier
    people = near + far + small
    points = spark.createDataFrame([(s, *p) for s, p in people], "site string, pk_col long, x_val double, y_val double")
    centres = [(1, 0.0, 0.0), (2, 5.0, 3.0)]
    check(outliers.trimmed_kmeans(points, "site", centres, 10).collect(), people, centres, 10)
    assert outliers.trimmed_kmeans(points.limit(0), "site", centres, 10).count() == 0


def test_small_moves_need_only_the_points_near_a_border_or_the_cut(spark, monkeypatch):
    ranked, cuts = [], outliers._cuts
    monkeypatch.setattr(outliers, "_cuts", lambda points, group, centres, one_in: ranked.append(set(centres)) or cuts(points, group, centres, one_in))
    monkeypatch.setattr(outliers, "NEAR_LEAST", 0)
    draw = random.Random(5)
    people = [(g, (n * 5000 + i, draw.gauss(i % 3 * spread, 4), draw.gauss(i % 2 * 6, 4))) for n, (g, spread) in enumerate((("a", 9), ("b", 12))) for i in range(5000)]
    points = spark.createDataFrame([(s, *p) for s, p in people], "site string, pk_col long, x_val double, y_val double")
    centres = [(1, 0.0, 0.0), (2, 1.0, 3.0), (3, 2.0, 9.0)]
    check(outliers.trimmed_kmeans(points, "site", centres, 18).collect(), people, centres, 18)
    passes: list = []
    plain([p for s, p in people if s == "a"], centres, 18, passes)
    assert len(passes) > 15 and len(ranked) < len(passes) / 2
