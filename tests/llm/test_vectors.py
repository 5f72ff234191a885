"""Whitening against numpy's own eigenvectors, hard negatives against a full comparison."""

import math

import numpy as np

from playledger.llm import hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string"


def usable(rows):
    return {r[0]: [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in r[1]] for r in rows
            if r[1] and all(c is not None and math.isfinite(c) for c in r[1])}


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(5)
    mixing = rng.normal(size=(5, 6))
    rows = [(i, v.tolist(), 0, None) for i, v in enumerate(rng.normal(size=(400, 5)) @ mixing * 3)]
    rows += [(1000 + i, rows[7][1], 1, "copy") for i in range(200)]
    rows += [(2000, None, 1, None), (2001, [], 1, None), (2002, [1.0, None, 2.0, 0.0, 0.0, 0.0], 1, None),
             (2003, [float("nan")] * 6, 1, None), (2004, [float("inf")] * 6, 1, None)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), 4).toPandas()
    kept = usable(rows)
    distinct = np.array(sorted({tuple(x) for x in kept.values()}))
    n, sums = len(distinct), distinct.sum(0)
    covariance = np.cov(distinct.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert len(found) == 4 * len(kept) and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-9 and found["identity_error"].nunique() == 1
    for k in range(1, 5):
        rows_k = found[found["component"] == k].set_index("vec_id")
        assert np.allclose(rows_k["explained"], values[-k] / values.sum(), rtol=1e-10)
        ids = sorted(kept)
        want = (np.array([kept[i] for i in ids]) - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        got = rows_k.loc[ids, "whitened"].to_numpy()
        assert np.allclose(got, want, atol=1e-7) or np.allclose(got, -want, atol=1e-7)
        assert [sum((n * a - int(s))**2 for a, s in zip(kept[i], sums, strict=True)) for i in ids] == \
            rows_k.loc[ids, "deviation"].tolist()


def test_whitening_without_variance(spark):
    none = spark.createDataFrame([], SCHEMA)
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, None) for i in range(5)], SCHEMA)
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0], 0, None) for i in range(5)] + [(9, [1.0], 0, None)], SCHEMA)
    assert whitening.whiten(none).count() == 0
    assert whitening.whiten(same).count() == 0
    rows = whitening.whiten(line).collect()
    assert {(r.component, round(r.explained, 9)) for r in rows} == {(1, 1.0)} and len(rows) == 5


def test_factors_reproduce_the_matrix():
    rng = np.random.default_rng(6)
    for size in (1, 2, 5, 64):
        half = rng.normal(size=(size, 80)) * np.logspace(0, -5, size)[:, None]
        matrix = half @ half.T
        columns = whitening.orthogonal_columns(whitening.pivoted_cholesky(matrix))
        assert np.allclose(columns @ columns.T, matrix, atol=1e-12 * np.trace(matrix))
        assert np.allclose((columns**2).sum(0), np.linalg.eigvalsh(matrix)[::-1], atol=1e-12 * np.trace(matrix))


def negatives_by_hand(rows, anchors):
    """Every anchor against every row, in plain Python."""
    x = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v, label, _ in rows
         if label is not None and v and all(c is not None and math.isfinite(c) for c in v)}
    label = {r[0]: r[2] for r in rows}
    out = set()
    for a in anchors:
        if a not in x:
            continue
        ranked = sorted(((-sum(p * q for p, q in zip(x[a], x[i], strict=True)), i) for i in x if i != a))
        for p_score, p in [r for r in ranked if label[r[1]] == label[a]][:5]:
            fits = [(s, i) for s, i in ranked if label[i] != label[a] and 30 * -p_score <= 100 * -s <= 90 * -p_score]
            out |= {(a, p, k + 1, i, -p_score, -s) for k, (s, i) in enumerate(fits[:10])}
    return out


def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 20))
    rows = [(i, ((centres[i % 6] + rng.normal(size=20)) / 4).tolist(), int(rng.integers(0, 4)), None) for i in range(600)]
    rows += [(700 + i, rows[100][1], i % 2, None) for i in range(40)] + [rows[5]]
    rows += [(800, None, 1, None), (900, rows[0][1], None, None), (901, [None] * 20, 1, None),
             (1000, [float("nan")] * 20, 1, None), (1100, [0.0] * 20, 2, None), (1200, rows[3][1], 9, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, table.where("vec_id % 50 = 0")).collect()
    want = negatives_by_hand(rows, [r[0] for r in rows if r[0] % 50 == 0])
    assert len(found) == len(want) > 300 and {tuple(r) for r in found} == want
    assert hard_negatives.mine_hard_negatives(table.where("false"), table).count() == 0
