import numpy as np
import pytest

from netloom.llm import whitening


def spectra():
    random = np.random.default_rng(2)
    yield "spread", random.uniform(0, 9, 40)
    yield "ties", np.repeat([5.0, 2.0, 1.0, 0.0], 6)
    yield "steep", 10.0 ** -np.arange(14)
    yield "close", 1 + 1e-9 * np.arange(12)
    yield "zero", np.zeros(5)
    yield "one", np.array([3.0])


@pytest.mark.parametrize("name, values", list(spectra()))
def test_components_are_leading_eigenvectors(name, values):
    n = len(values)
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(n, n)))[0]
    a = turn * values @ turn.T
    a = (a + a.T) / 2
    found = whitening.leading_components(a, 10)
    most = min(n, 10)
    assert found.shape == (n, most)
    assert np.abs(found.T @ found - np.eye(most)).max() < 1e-13
    want = np.sort(values)[::-1][:most]
    assert np.abs(a @ found - found * want).max() < 1e-13 * max(values.max(), 1) * n


def test_whitened_rows_match_plain_numpy(spark):
    random = np.random.default_rng(3)
    given = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6))).tolist()
    bad = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("-inf")] * 6, [1.0] * 5]
    rows = spark.createDataFrame(list(enumerate(given + bad + given[:1])), "vec_id long, embedding array<float>").repartition(3)
    x = whitening.whole_number_vectors(rows, "embedding")
    fitted = whitening.fit_whitening(x, 4)
    whole = np.floor(np.array(given + given[:1], np.float32).astype(float) * 64).astype(int) + 1_000_000
    assert fitted.n == 301 and fitted.sums.tolist() == whole.sum(0).tolist()
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    plain = (whole - whole.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = whitening.with_whitened(rows, "embedding", fitted).orderBy("vec_id").collect()
    assert [r["vec_id"] for r in got] == [*range(300), 306]
    assert np.allclose(np.abs([r["whitened"] for r in got]), np.abs(plain), atol=1e-8)
    assert [r["deviation"] for r in got] == [sum(int(d) ** 2 for d in 301 * w - whole.sum(0)) for w in whole]
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum())
    assert whitening.identity_error(x, fitted) < 1e-9


def test_vectors_that_hardly_vary(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    fitted = whitening.fit_whitening(whitening.whole_number_vectors(same, "embedding"))
    assert len(fitted.explained) == 0
    assert [r["whitened"] for r in whitening.with_whitened(same, "embedding", fitted).collect()] == [[], []]
    assert whitening.fit_whitening(whitening.whole_number_vectors(same.limit(0), "embedding")) is None


def test_query_on_whole_table(spark, small):
    got = whitening.whitened_embeddings(spark, small)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    row = got.agg({"component": "max", "identity_error": "max", "n": "max", "vec_id": "count"}).first()
    assert row["max(component)"] == 32 and row["max(identity_error)"] < 1e-6
    assert row["count(vec_id)"] == 32 * row["max(n)"]
