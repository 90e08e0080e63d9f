"""Whitening of embeddings with spectral projectors.

Whitened vectors have uncorrelated coordinates of equal variance.  That takes
the covariance's leading eigenvectors.  They are found by dividing the space
again and again: the polar factor of the covariance less a shift has
eigenvalue 1 where the covariance lies above the shift and -1 where it lies
below, so it gives a projector onto the leading part, and both parts are solved
alone.  The polar factor comes from a few weighted iterations that only use QR
decompositions, whatever the spectrum.

The covariance is summed up by Spark; only the matrix itself, whose size is the
square of an embedding's length, comes to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netloom.llm.tables import column, read_table, slices, with_computed_columns

#: Coordinates of a whitened vector, at most.
COMPONENTS = 32
#: Entries are kept as whole numbers of this part of a unit, moved up to be positive.
STEPS, ORIGIN = 64, 1_000_000
EPS = float(np.finfo(float).eps)
#: Vectors handled at once inside a task.
VECTORS_AT_ONCE = 5_000


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by dynamically weighted Halley iterations."""
    n = len(a)
    x = a / np.abs(a).sum(0).max()
    least = EPS / n  # singular values from here on are brought to 1
    for _ in range(12):
        square = least * least
        d = np.cbrt(4 * (1 - square) / square ** 2)
        w = np.sqrt(1 + d)
        p = w + 0.5 * np.sqrt(max(8 - 4 * d + 8 * (2 - square) / (square * w), 0.0))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0]
        new = (q / r) * x + (p - q / r) / np.sqrt(r) * both[:n] @ both[n:].T
        new = (new + new.T) / 2
        step, x = np.abs(new - x).max(), new
        least = min(least * (p + q * square) / (1 + r * square), 1.0)
        if step < 10 * EPS or 1 - least < EPS and step < 1e-6:
            break
    return x


def leading_components(a: np.ndarray, most: int) -> np.ndarray:
    """Eigenvectors of the ``most`` greatest eigenvalues of a symmetric matrix, as columns, greatest first.

    Eigenvalues that can't be told apart in double precision share any basis of their space.
    """
    scale, random = np.linalg.norm(a), np.random.default_rng(0)

    def solve(part: np.ndarray, basis: np.ndarray, most: int) -> np.ndarray:
        n = len(part)
        spread = np.linalg.norm(part - np.eye(n) * np.trace(part) / n)
        if n == 1 or spread <= 4 * EPS * scale:
            return basis[:, :most]
        # The mean of the eigenvalues has some of them on either side.
        for off in (0, 0.01, -0.01, 0.03, -0.03, 0.1, -0.1):
            sign = polar_factor(part - np.eye(n) * (np.trace(part) / n + off * spread / n))
            above = round((n + np.trace(sign)) / 2)
            if 0 < above < n and np.abs(sign @ sign - np.eye(n)).max() < 1e-12 * n:
                break
        else:
            return basis[:, :most]
        projector = (np.eye(n) + sign) / 2
        span = np.linalg.qr(projector @ random.normal(size=(n, above)))[0]
        whole = np.linalg.qr(projector @ span, mode="complete")[0]
        found = []
        for own, left in ((whole[:, :above], most), (whole[:, above:], most - above)):
            if left > 0:
                inner = own.T @ part @ own
                found.append(solve((inner + inner.T) / 2, basis @ own, left))
        return np.hstack(found)

    return solve(a, np.eye(len(a)), most)


@dataclass
class Whitening:
    """What whitens a vector: see ``fit_whitening``."""

    n: int                  # vectors fitted on
    sums: np.ndarray        # of the whole-number vectors, exact
    axes: np.ndarray        # components as columns, each over the root of its eigenvalue
    explained: np.ndarray   # share of the whole variance that each component has

    def off_mean(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the vectors' distance from the mean, exact."""
        return self.n * x - self.sums

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.off_mean(x) / self.n @ self.axes


def whole_number_vectors(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` whose vector ``name`` is complete and finite, with its entries as whole numbers in ``_x``."""
    steps = F.transform(column(name), lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN)
    usable = F.forall(column(name), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.filter(usable & (F.size(column(name)) > 0)).withColumn("_x", steps)


def _matrices(batches):
    for batch in slices(batches, VECTORS_AT_ONCE):
        if batch.num_rows:
            x = batch.column(batch.schema.get_field_index("_x"))
            yield x.flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(x: DataFrame) -> tuple[int, np.ndarray]:
    def run(batches):
        n, total = 0, 0
        for own in _matrices(batches):
            n, total = n + len(own), total + own.sum(0)
        if n:
            yield pa.RecordBatch.from_pydict({"place": [-1, *range(len(total))], "total": [n, *total.tolist()]})

    found = x.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
    n, *total = [r["total"] for r in sorted(found, key=lambda r: r["place"])]
    return n, np.array(total, np.int64)


def _mean_products(x: DataFrame, n: int, centred) -> np.ndarray:
    """The mean of the outer products of the vectors that ``centred`` makes of matrices of ``x``."""
    def run(batches):
        total = 0
        for own in _matrices(batches):
            y = centred(own)
            total = total + y.T @ y
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"row": list(range(len(total))), "products": [r.tobytes() for r in total]})

    def add(table):
        rows = np.sum([np.frombuffer(p) for p in table["products"].to_pylist()], axis=0)
        return pa.table({"row": table["row"][:1], "products": [rows.tobytes()]})

    schema = "row long, products binary"
    found = x.mapInArrow(run, schema).groupBy("row").applyInArrow(add, schema).collect()
    return np.array([np.frombuffer(r["products"]) for r in sorted(found, key=lambda r: r["row"])]) / n


def fit_whitening(x: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Fit on all vectors of ``x`` (see ``whole_number_vectors``); None without any.

    Where lengths differ, only vectors of the commonest length count, the
    greater of equally common ones.  There are fewer than ``most`` components where the vectors vary in fewer directions.
    """
    common = x.groupBy(F.size("_x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return None
    x = x.filter(F.size("_x") == common["length"])
    n, sums = _sums(x.select("_x"))
    covariance = _mean_products(x.select("_x"), n, lambda own: (n * own - sums) / n)
    axes = leading_components(covariance, most)
    values = np.einsum("ij,ij->j", axes, covariance @ axes)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > 100 * EPS * len(sums) * np.trace(covariance)]
    return Whitening(n, sums, axes[:, order] / np.sqrt(values[order]), values[order] / np.trace(covariance))


def identity_error(x: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    if not len(fitted.explained):
        return 0.0
    found = _mean_products(x.select("_x").filter(F.size("_x") == len(fitted.sums)), fitted.n, fitted.whiten)
    return float(np.abs(found - np.eye(len(found))).max())


def with_whitened(rows: DataFrame, name: str, fitted: Whitening) -> DataFrame:
    """Complete ``rows`` of the fitted length, with ``whitened array<double>`` and ``deviation``.

    ``deviation`` is the squared distance of the whole-number vector from the
    mean, times the square of the number of vectors; null beyond 64 bits.
    """
    def start():
        def run(batch):
            own = next(_matrices([batch]), np.zeros((0, len(fitted.sums)), np.int64))
            off = fitted.off_mean(own)
            fits = (off.astype(float) ** 2).sum(1) < 2.0 ** 63
            deviation = pa.array((off * off).sum(1), mask=~fits)
            return [list(fitted.whiten(own)), deviation]

        return run

    x = whole_number_vectors(rows, name).filter(F.size("_x") == len(fitted.sums))
    return with_computed_columns(x, "whitened array<double>, deviation long", start).drop("_x")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete embedding's whitened coordinates, one row each, and how well the whitening worked."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    x = whole_number_vectors(rows, "embedding")
    fitted = fit_whitening(x)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    explained = F.lit(fitted.explained.tolist()).cast("array<double>")
    return with_whitened(rows, "embedding", fitted).select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        F.col("col").alias("whitened"), explained[F.col("pos")].alias("explained"),
        F.lit(identity_error(x, fitted)).alias("identity_error"))
