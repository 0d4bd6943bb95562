"""Jobs without a SQL statement, checked against independent NumPy versions on the sf0.01 tables."""

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest

from repolens.plans import explore, models
from repolens.roles import FEATURES, NUMERIC, TEST_FLAGS, COHORT_FLAGS


@pytest.fixture(scope="module")
def flat(spark, data_dir):
    return pd.read_parquet(os.path.join(data_dir, "sf0.01", "repo_flat.parquet"))


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def midranks(v):
    order = np.argsort(v, kind="mergesort")
    ranks = np.empty(len(v))
    sv = v[order]
    i = 0
    while i < len(v):
        j = i
        while j + 1 < len(v) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def test_mann_whitney_matches_numpy(spark, base, flat):
    got = {r.variable: r for r in explore.mann_whitney(spark, base).collect()}
    g1 = flat[flat.contributors == 100]
    g2 = flat[flat.contributors < 100]
    for f in TEST_FLAGS:
        a = g1[f].eq(True).astype(int).to_numpy()
        b = g2[f].eq(True).astype(int).to_numpy()
        v = np.concatenate([a, b]).astype(float)
        r = midranks(v)
        n1, n2, n = len(a), len(b), len(v)
        u = r[:n1].sum() - n1 * (n1 + 1) / 2
        _, t = np.unique(v, return_counts=True)
        var = n1 * n2 / 12 * (n + 1 - (t ** 3 - t).sum() / (n * (n - 1)))
        assert got[f].u_statistic == pytest.approx(u)
        if var > 0:
            z = (abs(u - n1 * n2 / 2) - 0.5) / math.sqrt(var)
            assert got[f].p_value == pytest.approx(min(1.0, math.erfc(z / math.sqrt(2))), abs=1e-12)
        else:
            assert got[f].p_value is None


def ztest(x1, n1, x2, n2):
    p = (x1 + x2) / (n1 + n2)
    if n1 == 0 or n2 == 0 or p in (0, 1):
        return None, None
    z = (x1 / n1 - x2 / n2) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
    return z, math.erfc(abs(z) / math.sqrt(2))


def test_proportion_ztest_matches_python(spark, base, flat):
    got = {r.variable: r for r in explore.proportion_ztest(spark, base).collect()}
    g1, g2 = flat[flat.contributors == 100], flat[flat.contributors < 100]
    for f in COHORT_FLAGS:
        z, p = ztest(int(g1[f].eq(True).sum()), len(g1), int(g2[f].eq(True).sum()), len(g2))
        assert got[f].z_statistic == (pytest.approx(z) if z is not None else None)
        assert got[f].p_value == (pytest.approx(p, abs=1e-12) if p is not None else None)


def test_sampled_ztest_matches_python(spark, base, flat):
    got = {r.variable: r for r in explore.sampled_ztest(spark, base).collect()}
    c = flat.contributors.dropna()
    q1, q3 = np.percentile(c, 25), np.percentile(c, 75)
    upper = q3 + 1.5 * (q3 - q1)
    above = flat[flat.contributors > upper].copy()
    rest = flat[flat.contributors <= upper]
    m = min(len(above), len(rest))
    above["h"] = [hashlib.md5(f"42:{i}".encode()).hexdigest() for i in above.repo_id]
    sample = above.sort_values(["h", "repo_id"]).head(m)
    for f in TEST_FLAGS:
        z, p = ztest(int(sample[f].eq(True).sum()), m, int(rest[f].eq(True).sum()), len(rest))
        assert got[f].n1 == m and got[f].n2 == len(rest)
        assert got[f].z_statistic == (pytest.approx(z) if z is not None else None)


def boxcox_llf(lam, v):
    y = np.log(v) if lam == 0 else (v ** lam - 1) / lam
    return (lam - 1) * np.log(v).sum() - len(v) / 2 * np.log(y.var())


def test_box_cox_lambda_maximises_the_likelihood(spark, base, flat):
    got = explore.box_cox(spark, base).toPandas()
    for c in NUMERIC:
        v = flat[c].dropna().to_numpy(float) + 1
        if len(np.unique(v)) <= 1:
            assert c not in set(got.variable)
            continue
        part = got[got.variable == c]
        lam = part["lambda"].iloc[0]
        for d in (-1e-3, 1e-3):
            assert boxcox_llf(lam, v) >= boxcox_llf(lam + d, v) - 1e-9
        y = np.log(v) if lam == 0 else (v ** lam - 1) / lam
        z = (y - y.mean()) / y.std()
        want = pd.Series(z, index=flat[c].dropna().index)
        merged = part.set_index("repo_id")["value"].reindex(flat.loc[want.index, "repo_id"]).to_numpy()
        assert np.allclose(merged, want.to_numpy(), atol=1e-6)


def test_density_curve_matches_numpy(spark, base, flat):
    got = explore.density_curve(spark, base).toPandas()
    for c in NUMERIC:
        v = flat[c].dropna().to_numpy(float)
        n, s = len(v), v.std(ddof=1) if len(v) > 1 else 0
        part = got[got.variable == c].sort_values("point")
        if n < 2 or not s > 0:
            assert part.empty
            continue
        h = s * n ** (-0.2)
        x = np.linspace(v.min(), v.max(), 200)
        dens = np.exp(-((x[:, None] - v[None]) ** 2) / (2 * h * h)).sum(1) / (n * h * math.sqrt(2 * math.pi))
        w = (v.max() - v.min()) / math.isqrt(n)
        assert np.allclose(part["value"].to_numpy(), dens * n * w, rtol=1e-9, atol=1e-12)


def test_adaptive_histogram_matches_numpy(spark, base, flat):
    got = explore.adaptive_histogram(spark, base).toPandas()
    for c in NUMERIC:
        v = flat[c].dropna().to_numpy(float)
        bins = math.isqrt(len(v))
        log = flat[c].notna().all() and v.min() > 0 and v.max() > v.min()
        if log:
            edges = np.logspace(np.log10(v.min()), np.log10(v.max()), bins + 1)
        elif v.min() == v.max():
            edges = np.linspace(v.min() - 0.5, v.max() + 0.5, bins + 1)
        else:
            edges = np.linspace(v.min(), v.max(), bins + 1)
        counts, _ = np.histogram(v, edges)
        part = got[got.variable == c].sort_values("bin")
        assert part["log_scale"].iloc[0] == log
        assert part["count"].tolist() == counts.tolist()


def test_exact_silhouette_matches_numpy(spark, base):
    scaled = models.robust_scale(spark, base).toPandas()
    x = scaled[FEATURES].to_numpy(float)
    lab = (scaled.repo_id % 4 - 1).to_numpy()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == o].mean() for o in np.unique(lab) if o != lab[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    got = models.silhouette(spark, base).first()
    assert got.n == len(x) and got.silhouette == pytest.approx(float(np.mean(s)), abs=1e-9)


def test_dbscan_matches_brute_force_on_the_table(spark, base):
    scaled = models.minmax_scale(spark, base).toPandas()
    x = scaled[FEATURES].to_numpy(float)
    got = dict(zip(*[c.tolist() for c in (lambda t: (t.repo_id, t.cluster))(models.dbscan(spark, base).toPandas())]))
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    near = d <= 0.5
    core = near.sum(1) >= 5
    ids = scaled.repo_id.to_numpy()
    lab = np.array([got[i] for i in ids])
    comp = -np.ones(len(x), dtype=int)
    c = 0
    for i in np.where(core)[0]:
        if comp[i] >= 0:
            continue
        stack, comp[i] = [i], c
        while stack:
            j = stack.pop()
            for k in np.where(near[j] & core)[0]:
                if comp[k] < 0:
                    comp[k] = c
                    stack.append(k)
        c += 1
    ci = np.where(core)[0]
    same_comp = comp[ci][:, None] == comp[ci][None, :]
    same_lab = lab[ci][:, None] == lab[ci][None, :]
    assert np.array_equal(same_comp, same_lab)
    for i in np.where(~core)[0]:
        nc = np.where(near[i] & core)[0]
        assert (lab[i] == -1) if len(nc) == 0 else (lab[i] in set(lab[nc]))


def golden_max(f, lo, hi, tol=1e-10):
    g = (math.sqrt(5) - 1) / 2
    a, b = lo, hi
    c, d = b - g * (b - a), a + g * (b - a)
    while b - a > tol:
        if f(c) > f(d):
            b, d = d, c
            c = b - g * (b - a)
        else:
            a, c = c, d
            d = a + g * (b - a)
    return (a + b) / 2


def numpy_mi(x, y):
    n = len(x)
    joint = pd.crosstab(x.fillna("<null>"), y.fillna(-1e300)).to_numpy(float)
    px, py = joint.sum(1), joint.sum(0)
    nz = joint > 0
    return max(float((joint[nz] / n * np.log(n * joint[nz] / np.outer(px, py)[nz])).sum()), 0.0)


def test_binned_mutual_information_matches_numpy(spark, base, flat):
    from repolens.roles import CATEGORICAL

    q = {c: np.percentile(flat[c].dropna(), [25, 75]) for c in NUMERIC}
    extreme = np.zeros(len(flat), dtype=bool)
    for c in NUMERIC:
        q1, q3 = q[c]
        extreme |= (flat[c] > q3 + 3 * (q3 - q1)).fillna(False).to_numpy()
    rest = flat[~extreme].reset_index(drop=True)
    coded = {}
    for c in NUMERIC:
        col = rest[c].astype(float)
        v = col.dropna().to_numpy() + 1
        if len(np.unique(v)) > 1:
            grid = np.linspace(-10, 10, 2001)
            start = grid[np.argmax([boxcox_llf(l, v) for l in grid])]
            lam = golden_max(lambda l: boxcox_llf(l, v), start - 0.02, start + 0.02)
            y = np.log(v) if lam == 0 else (v ** lam - 1) / lam
            col = col.copy()
            col[col.notna()] = (y - y.mean()) / y.std()
        lo, hi = col.min(), col.max()
        w = (hi - lo) / 5
        code = sum((col >= lo + i * w).astype(int) for i in range(1, 5)) if hi > lo else (col * 0).fillna(0).astype(int)
        coded[c] = code.where(col.notna())
    want = {}
    for cat in CATEGORICAL:
        x = rest[cat].astype(object).map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
        for c in NUMERIC:
            mi = numpy_mi(x, coded[c])
            if mi > 1e-12:
                want[(cat, c)] = mi
    got = {(r.categorical, r.numeric): r.mi for r in explore.binned_mutual_information(spark, base).collect()}
    assert set(got) == set(want)
    for key, mi in want.items():
        assert got[key] == pytest.approx(mi, abs=1e-9)


def test_approx_quantiles_stay_within_one_percent_of_rank(spark, base, flat):
    got = explore.approx_quantiles(spark, base).collect()
    for r in got:
        v = np.sort(flat[r.variable].dropna().to_numpy(float))
        n = len(v)
        first = np.searchsorted(v, r.value, side="left") + 1
        last = np.searchsorted(v, r.value, side="right")
        assert last >= first, "the value must be one of the column's values"
        target = r.p * n
        gap = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
        assert gap <= 0.01 * n


def test_silhouette_estimate_is_exact_below_the_sample_size(spark, base):
    exact = models.silhouette(spark, base).first()
    est = models.silhouette_estimate(spark, base).first()
    assert est.n == exact.n and est.silhouette == pytest.approx(exact.silhouette, abs=1e-9)


def test_pca_variance_matches_numpy(spark, base):
    x = models.robust_scale(spark, base).toPandas()[FEATURES].to_numpy(float)
    eig = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    ratio = np.maximum(eig, 0) / np.maximum(eig, 0).sum()
    got = models.pca_variance(spark, base).orderBy("component").collect()
    assert [r.ratio for r in got] == pytest.approx(list(ratio), abs=1e-9)
    m = int(np.argmax(np.cumsum(ratio) >= 0.95 - 1e-12)) + 1
    assert [r.selected for r in got] == [i < m for i in range(len(got))]
