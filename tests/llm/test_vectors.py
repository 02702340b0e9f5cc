"""Near-duplicate embeddings and whitening against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockcover.llm import lattice, whitening

SCHEMA = "vec_id long, embedding array<double>, label int"
ODD_ROWS = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] + [1.0] * 23, 1), (903, [None] + [1.0] * 23, 1),
            (904, [float("inf")] * 24, 1), (905, [], 1), (906, [1.0] * 24, None), (None, [3.0, 4.0], 7), (907, [6.0, 8.0], 7)]


def near(rng, vector, cosine):
    other = rng.normal(size=len(vector))
    unit = vector / np.linalg.norm(vector)
    other -= other @ unit * unit
    return cosine * unit + np.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other)


def test_lattice_points_are_nearest():
    values = np.random.default_rng(0).normal(size=(500, 8)) * 3
    point = lattice.lattice_point(values)
    around = point[:, :, None] + lattice.shortest_vectors()
    assert lattice.shortest_vectors().shape == (8, 240)
    assert (((values - point) ** 2).sum(1) <= ((values[:, :, None] - around) ** 2).sum(1).min(1) + 1e-9).all()


def brute_force(rows, min_cosine=0.93):
    """Per row the number of links and the smallest id reached."""
    norm = [np.linalg.norm(v) if v and None not in v else 0 for _, v, _ in rows]
    usable = [label is not None and 0 < n < np.inf for n, (_, _, label) in zip(norm, rows)]
    linked = [[j for j in range(len(rows)) if i != j and usable[i] and usable[j] and rows[i][2] == rows[j][2]
               and len(rows[i][1]) == len(rows[j][1]) and np.dot(rows[i][1], rows[j][1]) / norm[i] / norm[j] >= min_cosine]
              for i in range(len(rows))]
    large = 1 << 60
    group = [large if row[0] is None else row[0] for row in rows]
    for _ in rows:
        group = [min([group[i], *(group[j] for j in linked[i])]) for i in range(len(rows))]
    return sorted((row[0] or 0, len(links), 0 if g == large else g) for row, links, g in zip(rows, linked, group))


@pytest.mark.parametrize("part", [lattice.PART, 5])  # with 5, large cells are compared in parts
def test_near_vectors_match_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(lattice, "PART", part)
    rng = np.random.default_rng(3)
    rows = list(ODD_ROWS)
    for i in range(12):
        base = rng.normal(size=24)
        rows += [(10 * i + k, (near(rng, base, 0.995) * (k + 1)).tolist(), i % 2) for k in range(6)]
        rows += [(10 * i + 6, base.tolist(), i % 2), (10 * i + 7, base.tolist(), i % 2), (10 * i + 8, base.tolist(), 5)]
    rows.append(rows[-1])
    found = lattice.near_vector_groups(spark.createDataFrame(rows, SCHEMA).withColumns({"node": F.lit(1), "key": F.lit("clash")}))
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    got = found.collect()
    assert sorted((row.vec_id or 0, row.n_links, row.component_id or 0) for row in got) == brute_force(rows)
    assert all(row.kept == (row.vec_id == row.component_id) for row in got)


def test_pairs_at_the_limit_are_found(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(1000):
        base = rng.normal(size=64)
        rows += [(2 * i, base.tolist(), 0), (2 * i + 1, near(rng, base, 0.9301 if i % 2 else 0.9299).tolist(), 0)]
    found = {row.vec_id: row.n_links for row in lattice.near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(found[4 * i + 2] for i in range(500)) >= 0.95 * 500  # just above the limit
    assert not any(found[4 * i] for i in range(500))  # just below


def test_whitened_components_match_an_eigensolver(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] @ rng.normal(size=(6, 6))
    rows = [(i, row.tolist(), 0) for i, row in enumerate(data)]
    frame = spark.createDataFrame([*rows, *(row for row in ODD_ROWS if row[0] in (900, 902, 903, 904))], SCHEMA).withColumn("n", F.lit(1))
    found = whitening.whiten(frame, 4).orderBy("vec_id", "component").toPandas()
    entries = np.floor(64 * data).astype(int) + 1_000_000
    centred = entries - entries.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = found["whitened"].to_numpy().reshape(300, 4)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert [int(x) for x in found["deviation"][::4]] == ((300 * entries - entries.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum()) and found["identity_error"].max() < 1e-9


def test_whitening_of_odd_vectors(spark):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert whitening.whiten(frame([])).count() == whitening.whiten(frame([(1, None, 0), (2, [], 0)])).count() == 0
    alone = whitening.whiten(frame([(None, [1.0, 2.0], 0)])).collect()
    assert [(row.component, row.whitened, row.deviation, row.identity_error) for row in alone] == [(1, None, 0, 0.0), (2, None, 0, 0.0)]
    huge = whitening.whiten(frame([(1, [1e300, 0.0], 0), (1, [-1e300], 0)])).orderBy("component").collect()
    assert int(huge[0].deviation) == 4 * (1 << 31) ** 2 and [abs(row.whitened or 0) for row in huge] == pytest.approx([1, 1, 0, 0])


@pytest.mark.parametrize("values", [[3, 3, 3, 1], [2, 2 + 1e-9, 1, 1], [1, 1e-8, 1e-16, 0], [1, 1, 1, 1]])
def test_axes_with_close_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(6).normal(size=(4, 4)))[0]
    matrix = (turn * values @ turn.T).astype(np.longdouble)
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.principal_axes(matrix)
    assert np.allclose(axes.T @ axes, np.eye(4), atol=1e-14) and np.abs(matrix @ axes - axes * found).max() < 1e-14
