"""Whitened embeddings against numpy's eigenvectors, with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlog.llm.whitening import fixed_point, principal_components, whiten


def spectra():
    rng = np.random.default_rng(1)
    yield np.diag([3.0, 1.0, 2.0])
    yield np.array([[2.0]])
    yield np.zeros((4, 4))
    yield np.eye(5) * 7
    for size, values in ((2, [1, -0.0]), (40, np.geomspace(1e9, 1e-3, 40)), (30, [5] * 10 + [1] * 20), (9, [1, 2, 3, 4, 5, 6, 7, 8, 9])):
        q, _ = np.linalg.qr(rng.normal(size=(size, size)))
        a = (q * np.array(values, float)) @ q.T
        yield (a + a.T) / 2


@pytest.mark.parametrize("a", list(spectra()))
def test_components_of_all_kinds_of_matrices(a):
    values, vectors = principal_components(a)
    scale = max(np.linalg.norm(a), 1e-300)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1], atol=1e-13 * scale, rtol=0)
    assert np.abs(vectors.T @ vectors - np.eye(len(a))).max() < 1e-12
    assert np.linalg.norm(a @ vectors - vectors * values) <= 1e-12 * scale


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12))).astype(np.float32)
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, [1.0] * 5]
    rows = [(i, v, "extra") for i, v in enumerate([*x.tolist(), *odd])] + [(None, x[0].tolist(), "twice")]
    table = spark.createDataFrame(rows, "vec_id long, v array<float>, whitened string").repartition(7)
    got = whiten(table.withColumn("v", fixed_point(F.col("v"), 64, 1_000_000)), "vec_id", "v", components=8).toPandas()
    assert len(got) == 501 * 8
    z = np.floor(np.vstack([x, x[:1]]).astype(float) * 64).astype(int) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(z.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (z - z.mean(0)) @ vectors / np.sqrt(values)
    for component in range(1, 9):
        own = got[(got.component == component) & got.vec_id.notna()].sort_values("vec_id")
        ours, theirs = own.whitened.to_numpy(), want[:500, component - 1]
        assert np.abs(ours * np.sign(ours[0] * theirs[0]) - theirs).max() < 1e-7
        assert np.allclose(own.explained, values[component - 1] / values.sum())
    spread = ((len(z) * z - z.sum(0)) ** 2).sum(1)
    first = got[(got.component == 1) & got.vec_id.notna()].sort_values("vec_id")
    assert first.deviation.tolist() == spread[:500].tolist() and set(got.n) == {501}
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_vectors_without_variance(spark):
    def run(rows):
        return whiten(spark.createDataFrame(rows, "id string, v array<long>"), "id", "v").collect()
    assert run([]) == [] and run([("a", None), ("b", [])]) == []
    alone = run([("a", [1, 2])])
    assert [(r.id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in alone] == [("a", 1, 1, 0, None, None), ("a", 2, 1, 0, None, None)]
    line = run([("a", [0, 0]), ("b", [2, 0])])
    assert {(r.id, r.component, None if r.whitened is None else abs(r.whitened)) for r in line} == {
        ("a", 1, 1.0), ("b", 1, 1.0), ("a", 2, None), ("b", 2, None)}
    far = run([("a", [2 ** 40] * 3), ("b", [-2 ** 40] * 3), ("c", [0, 0, 1])])
    assert len(far) == 9 and {r.deviation for r in far if r.id != "c"} == {None}
