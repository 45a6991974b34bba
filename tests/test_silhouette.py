import numpy as np
import pytest
from pyspark.sql import functions as F

from pointclust.operators import silhouette as sil
from pointclust.plans import scoring


def _frame(spark, clusters, label_type="int"):
    rows, k = [], 1
    for label, pts in clusters:
        for p in pts:
            x, y = (p, 0.0) if not isinstance(p, tuple) else p
            rows.append((k, label, None if x is None else float(x), float(y)))
            k += 1
    return spark.createDataFrame(rows, f"pk_col long, label {label_type}, x_val double, y_val double")


def _score(spark, clusters, include_self=True, tile_rows=4096, label_type="int"):
    df = sil.scored_rows(_frame(spark, clusters, label_type), "label")
    row = sil.silhouette_score(df, sil.label_counts(
        _frame(spark, clusters, label_type).where(F.col("label").isNotNull())),
        include_self=include_self, tile_rows=tile_rows).first()
    return row.k, (None if row.silhouette is None else round(row.silhouette, 6))


RECT = [(1, [(0, 0), (0, 3)]), (2, [(4, 0), (4, 3)])]


@pytest.mark.parametrize("clusters,own,textbook", [
    (RECT, 0.666667, 0.333333),
    ([(1, [0, 2]), (2, [10])], 0.925, 0.516667),
    ([(1, [0, 10]), (2, [9, 11])], 0.333333, 0.091667),
    ([(1, [0, 2]), (2, [10, 12]), (3, [30, 32])], 0.915951, 0.831903),
])
def test_hand_cases(spark, clusters, own, textbook):
    assert _score(spark, clusters)[1] == own
    assert _score(spark, clusters, include_self=False)[1] == textbook
    assert _score(spark, clusters, tile_rows=1)[1] == own


def test_edge_cases(spark):
    assert _score(spark, [(1, [0, 2])]) == (1, None)
    assert _score(spark, [(2, [5]), (1, [5])]) == (2, 0.0)
    assert _score(spark, [("b", [(0, 0), (0, 3)]), ("a", [(4, 0), (4, 3)])], label_type="string") == (2, 0.666667)
    empty = spark.createDataFrame([], "pk_col long, label int, x_val double, y_val double")
    row = sil.silhouette_score(empty).first()
    assert (row.k, row.silhouette) == (0, None)


def test_nulls_and_all_null_cluster(spark):
    df = _frame(spark, RECT + [(None, [(9, 9)]), (1, [(None, 0)])])
    k = sil.label_counts(df.where(F.col("label").isNotNull()))
    row = sil.silhouette_score(sil.scored_rows(df, "label"), k).first()
    assert (row.k, round(row.silhouette, 6)) == (2, 0.666667)
    df = _frame(spark, RECT + [(3, [(None, 0)])])
    k = sil.label_counts(df.where(F.col("label").isNotNull()))
    row = sil.silhouette_score(sil.scored_rows(df, "label"), k).first()
    assert (row.k, round(row.silhouette, 6)) == (3, 0.666667)


def _brute(x, y, lab, include_self=True):
    pts = np.stack([x, y], 1)
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(2))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if include_self:
            a = d[i, own].mean()
        else:
            a = d[i, own].sum() / max(own.sum() - 1, 1)
        bs = [d[i, lab == l].mean() for l in set(lab) if l != lab[i]]
        if not bs:
            s.append(np.nan)
            continue
        b = min(bs)
        if not include_self and own.sum() == 1:
            s.append(0.0)
        elif a == 0 and b == 0:
            s.append(0.0)
        else:
            s.append((b - a) / max(a, b))
    return np.array(s)


@pytest.mark.parametrize("tile_rows", [7, 4096])
def test_matches_brute_force_per_point(spark, tile_rows):
    rng = np.random.default_rng(0)
    n = 300
    x, y = rng.uniform(0, 100, n), rng.uniform(0, 100, n)
    lab = rng.integers(1, 5, n)
    lab[:3] = 9
    lab[3] = 10
    df = spark.createDataFrame([(int(i), int(l), float(a), float(b)) for i, (l, a, b) in enumerate(zip(lab, x, y))],
                               "pk_col long, label int, x_val double, y_val double")
    for include_self in (True, False):
        got = {r.pk_col: r.s for r in sil.silhouette_samples(df, include_self=include_self, tile_rows=tile_rows).collect()}
        ref = _brute(x, y, lab, include_self)
        assert np.allclose([got[i] for i in range(n)], ref)


def test_samples_invariant_to_translation_scaling_and_relabelling(spark):
    rng = np.random.default_rng(1)
    x, y = rng.uniform(0, 10, 80), rng.uniform(0, 10, 80)
    lab = rng.integers(1, 4, 80)

    def scores(xs, ys, ls):
        df = spark.createDataFrame([(int(i), int(l), float(a), float(b)) for i, (l, a, b) in enumerate(zip(ls, xs, ys))],
                                   "pk_col long, label int, x_val double, y_val double")
        return np.array([r.s for r in sil.silhouette_samples(df).orderBy("pk_col").collect()])

    base = scores(x, y, lab)
    assert ((base >= -1) & (base <= 1)).all()
    assert np.allclose(base, scores(x * 3 + 7, y * 3 - 2, lab))
    assert np.allclose(base, scores(x, y, 4 - lab))


def test_sampled_estimate_close_to_exact(spark):
    rng = np.random.default_rng(3)
    n = 12_000
    lab = rng.integers(1, 4, n)
    x = rng.normal(lab * 10.0, 6.0)
    y = rng.normal(lab * 5.0, 6.0)
    df = spark.createDataFrame([(int(i), int(l), float(a), float(b)) for i, (l, a, b) in enumerate(zip(lab, x, y))],
                               "pk_col long, label int, x_val double, y_val double").withColumn("g", F.lit("s"))
    exact = sil.silhouette_score(df.drop("g")).first().silhouette
    est = sil.sampled_silhouette(df, ["g"], fraction=0.01, seed=4).first()
    assert abs(est.silhouette - exact) <= 0.02
    assert 0 < est.n_scored < n
    again = sil.sampled_silhouette(df, ["g"], fraction=0.01, seed=4).first()
    assert again.silhouette == est.silhouette


def test_small_groups_are_scored_exactly(spark):
    rng = np.random.default_rng(8)
    n = 500
    lab = rng.integers(1, 3, n)
    df = spark.createDataFrame([(int(i), int(l), float(rng.uniform()), float(rng.uniform())) for i, l in enumerate(lab)],
                               "pk_col long, label int, x_val double, y_val double").withColumn("g", F.lit(1))
    exact = sil.silhouette_score(df.drop("g")).first().silhouette
    est = sil.sampled_silhouette(df, ["g"]).first()
    assert est.n_scored == n and abs(est.silhouette - exact) < 1e-12


def test_sums_by_cells_are_those_of_all_pairs(spark):
    rng = np.random.default_rng(11)
    n = 9_000
    lab = rng.integers(1, 4, n)
    x, y = rng.normal(lab * 9.0, 2.0), rng.normal(0.0, 2.0, n)
    x[:60], y[:60] = rng.uniform(-500, 500, (2, 60))  # far outliers
    x[60:400], y[60:400] = 9.0, 0.5  # copies
    df = spark.createDataFrame([(int(i), int(l), float(a), float(b)) for i, (l, a, b) in enumerate(zip(lab, x, y))],
                               "pk_col long, label int, x_val double, y_val double")
    got = {(r.pk_col, r.other): (r.sum_d, r.cnt) for r in sil.pair_sums(df, tile_rows=500).collect()}
    assert len(got) == 3 * n
    for i in [*range(0, 100, 5), *range(400, n, 200)]:
        d = np.hypot(x - x[i], y - y[i])
        for label in (1, 2, 3):
            assert got[i, label] == (pytest.approx(d[lab == label].sum(), rel=1e-10), (lab == label).sum())


@pytest.mark.parametrize("job", ["inter_cluster_distance", "intra_cluster_distance", "nearest_other_cluster", "silhouette_by_scheme", "silhouette_per_cluster", "silhouette_samples", "silhouette_textbook_by_scheme", "silhouette_by_site_for_run", "silhouette_by_role_per_site"])
def test_a_points_sums_are_complete_where_they_are_made(spark, sf001, job):
    # Partial sums, which an aggregation would add up, take disk space that grows with the square of the rows.
    plan = getattr(scoring, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    made = plan[:plan.index("FlatMapCoGroups")]
    assert "sum(sum_d" not in made and "max(CASE WHEN (other" not in made


def test_role_scores_read_the_survey_once(spark, sf001):
    assert not any("survey_points" in f for f in scoring.silhouette_by_role_per_site(spark, sf001).inputFiles())
