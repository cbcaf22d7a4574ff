"""Whitening against a full eigenvalue decomposition, with odd rows."""

import numpy as np
import pytest

from ridewx.llm import whitening


@pytest.mark.parametrize("shape", [(400, 12), (900, 150), (40, 3), (30, 1)])
def test_eigenpairs_equal_a_full_decomposition(shape):
    rows = np.random.default_rng(1).normal(size=shape) * np.linspace(1, 2, shape[1])
    matrix = rows.T @ rows / len(rows)
    values, vectors = whitening.largest_eigenpairs(lambda v: matrix @ v, shape[1], 8)
    expected, directions = np.linalg.eigh(matrix)
    count = min(8, shape[1])
    assert np.allclose(values, expected[::-1][:count], rtol=1e-12)
    assert np.allclose(np.abs((vectors * directions[:, ::-1][:, :count]).sum(axis=0)), 1, atol=1e-11)


def test_steps_of_minres_solve_small_systems():
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(6, 6))
    matrix, right = matrix + matrix.T, rng.normal(size=(6, 2))
    assert np.allclose(matrix @ whitening.minres(lambda x: matrix @ x, right, 6), right, atol=1e-8)


@pytest.mark.parametrize("whole", [True, False])
def test_whitened_values_equal_a_full_decomposition(spark, whole):
    rng = np.random.default_rng(3)
    rows = np.floor(rng.normal(size=(300, 10)) * np.linspace(100, 300, 10)) + 100_000
    kind = int if whole else float
    table = [(i, [kind(x) for x in row], "clash") for i, row in enumerate(rows)]
    odd = [(900, None, ""), (901, [], ""), (902, [None] * 10, ""), (903, [kind(1)] * 9, "")]
    odd += [] if whole else [(904, [float("nan")] * 10, ""), (905, [float("inf")] * 10, "")]
    frame = spark.createDataFrame(table + table[:1] + odd, f"vec_id long, embedding array<{'bigint' if whole else 'double'}>, n string")
    found = whitening.whiten(frame.repartition(4), components=4).toPandas()
    used = np.vstack([rows, rows[:1]])
    assert len(found) == 4 * len(used) and set(found.n) == {len(used)} and found.identity_error.max() < 1e-9
    centred = used - used.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(used))
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    table = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(table), np.abs(expected[:300]), atol=1e-8)
    assert np.allclose(np.sort(found.explained.unique())[::-1], values[::-1][:4] / values.sum())
    deviation = found.drop_duplicates("vec_id").set_index("vec_id").deviation
    if whole:
        exact = [sum((len(used) * int(x) - int(s)) ** 2 for x, s in zip(row, used.sum(axis=0))) for row in rows]
        assert deviation.loc[range(300)].tolist() == exact
    else:
        assert np.allclose(deviation.loc[range(300)], (301 * centred[:300]) ** 2 @ np.ones(10))


def test_tables_without_variance_or_rows(spark):
    alike = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    rows = whitening.whiten(alike).collect()
    assert len(rows) == 6 and all(r.whitened is None and r.explained == 0 and r.identity_error == 0 for r in rows)
    assert whitening.whiten(alike.limit(0)).count() == 0
    assert whitening.whiten(alike.selectExpr("vec_id", "cast(null as array<double>) as embedding")).count() == 0
