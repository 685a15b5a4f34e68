import numpy as np

from grovewatch.llm.whitening import whiten


def test_rows_match_a_local_decomposition(spark):
    draw = np.random.default_rng(3)
    # Far from zero, so that a covariance which is not centred first loses its digits.
    data = draw.standard_normal((700, 6)) @ draw.standard_normal((6, 6)) * 50 + 1e6
    rows = [(i, x.tolist(), "w") for i, x in enumerate(data)]
    odd = [(900, None, ""), (901, [1.0] * 5 + [float("nan")], ""), (902, [1.0] * 5 + [float("inf")], ""), (903, [1.0] * 5 + [None], ""), (904, [2.0], "")]
    vectors = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, embedding array<double>, whitened string")
    fit = whiten(vectors, components=4, rows_per_block=100)
    used = np.concatenate([data, data[:3]])
    centred = used - used.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(used))
    want = (centred @ axes / np.sqrt(variances))[:, ::-1][:, :4]
    got = sorted((r["vec_id"], r["whitened"]) for r in fit.rows.collect())
    order = np.argsort([*range(700), 0, 1, 2], kind="stable")
    assert [i for i, _ in got] == [([*range(700), 0, 1, 2])[k] for k in order]
    values = np.array([w for _, w in got])
    signs = np.sign((values * want[order]).sum(axis=0))
    assert np.allclose(values * signs, want[order], atol=1e-6)
    assert fit.n == 703 and fit.identity_error < 1e-6
    assert np.allclose(fit.eigenvalues, variances[::-1][:4], rtol=1e-6)


def test_tables_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.5, 2.0]), (2, [1.5, 2.0])], [(1, [])], [(None, None)]):
        fit = whiten(spark.createDataFrame(rows, schema))
        assert fit.eigenvalues == []
        assert all(r["whitened"] == [] for r in fit.rows.collect())


def test_fewer_dimensions_than_components(spark):
    rows = [(i, [float(i), float(i * i), float(2 * i)]) for i in range(20)]
    fit = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    # The third column is twice the first.
    assert len(fit.eigenvalues) == 2 and fit.identity_error < 1e-9
