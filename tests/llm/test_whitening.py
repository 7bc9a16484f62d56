import numpy as np
import pytest

from gridlake.llm import whitening
from gridlake.llm.eigen import Spectrum, add_outer_product
from gridlake.llm.jobs import whitened_embeddings


def vectors_of(rng, n, dimensions=6):
    mixed = rng.normal(size=(n, dimensions)) @ rng.normal(size=(dimensions, dimensions)) * 40
    return np.floor(mixed).astype(np.int64) + 1_000_000


def test_updates_equal_a_direct_decomposition():
    rng = np.random.default_rng(1)
    # Repeated eigenvalues, repeated vectors and directions without variance are where such updates go wrong.
    for x in (vectors_of(rng, 300), np.repeat(vectors_of(rng, 5), 40, axis=0), np.tile(np.eye(6), (20, 1)), vectors_of(rng, 50) * [1, 1, 0, 0, 1, 1], np.zeros((4, 6))):
        one, other = Spectrum.empty(6), Spectrum.empty(6)
        for i, row in enumerate(x.astype(float)):
            (one if i % 3 else other).add(row)
        one.merge(other)
        centred = x - x.mean(axis=0)
        scatter, scale = centred.T @ centred, max(1, (centred ** 2).sum())
        assert one.n == len(x) and np.allclose(one.mean, x.mean(axis=0))
        assert np.abs(one.vectors * one.values @ one.vectors.T - scatter).max() < 1e-9 * scale
        assert np.abs(one.vectors.T @ one.vectors - np.eye(6)).max() < 1e-10


def test_updates_with_close_eigenvalues():
    rng = np.random.default_rng(2)
    values = np.array([0, 1, 1 + 1e-15, 1 + 1e-9, 2, 1e6])
    vectors = np.linalg.qr(rng.normal(size=(6, 6)))[0]
    x = vectors @ np.array([1, 1, 1, 1e-12, 0, 1])
    new, turned = add_outer_product(values, vectors, x)
    assert np.allclose((turned * new) @ turned.T, (vectors * values) @ vectors.T + np.outer(x, x), rtol=0, atol=1e-8)
    assert np.allclose(turned.T @ turned, np.eye(6), atol=1e-12)


def test_whitening_equals_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TASK_VECTORS", 20)
    rng = np.random.default_rng(3)
    distinct = vectors_of(rng, 400)
    x = np.concatenate([distinct, np.repeat(distinct[:1], 200, axis=0)])
    rows = [(i, row.tolist(), 0.5, "own") for i, row in enumerate(x)] + [(1000, [1, 2], 0.5, "own"), (1001, None, 0.5, "own"), (None, [], 0.5, None)]
    table = spark.createDataFrame(rows, "id long, vector array<long>, whitened double, row string")
    fitted = whitening.fit_whitening(table, components=4)
    got = {r.id: r for r in whitening.whiten(table, fitted, keep=["id"]).collect()}
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    direct = (x - distinct.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    own = np.array([got[i].whitened for i in range(len(x))])
    assert np.allclose(np.abs(own), np.abs(direct), atol=1e-8) and np.allclose(np.cov(own[:400].T, bias=True), np.eye(4), atol=1e-8)
    assert np.allclose(fitted.eigenvalues, values[:-5:-1]) and np.isclose(fitted.total, values.sum()) and fitted.identity_error < 1e-9
    assert all(got[i].deviation == sum((400 * int(v) - int(s)) ** 2 for v, s in zip(x[i], distinct.sum(axis=0))) for i in range(len(x)))
    assert all(got[i].deviation is None and got[i].whitened is None for i in (1000, 1001, None))


@pytest.mark.parametrize("rows", [[], [[5, 5]], [[5, 5], [5, 5]], [[1, 7], [2, 7], [4, 7]]])
def test_tables_with_little_or_no_variance(spark, rows):
    table = spark.createDataFrame([(row,) for row in rows], "vector array<long>")
    fitted = whitening.fit_whitening(table)
    got = [r.whitened for r in whitening.whiten(table, fitted).collect()]
    assert len(got) == len(rows) and all(row[1] is None for row in got)
    assert {row[0] is None for row in got} == ({len(set(map(tuple, rows))) < 2} if rows else set())


def test_embeddings_with_odd_entries(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=3).tolist(), 1) for i in range(50)]
    rows += [(50, None, 1), (51, [1.0, None, 2.0], 1), (52, [1.0, float("nan"), 2.0], 1), (53, [1.0, float("inf"), 2.0], 1), (0, rows[0][1], 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, c) for i in [0, *range(50)] for c in (1, 2, 3))
    assert {r.n for r in got} == {50} and {r.identity_error < 1e-9 for r in got} == {True}
    assert abs(sum(r.explained for r in got if r.vec_id == 7) - 1) < 1e-12
