"""Whiten embeddings: project them on their leading principal components, each scaled to a variance of one.

The components come from a Jacobi-Davidson iteration that never forms the covariance matrix. It only needs products of that
matrix with a few vectors, each a pass over the table in which tasks send back sums as small as the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.batches import read_table
from churnforge.session import materialize

COMPONENTS = 4
#: Entries are rounded down to multiples of 1 / SCALE.
SCALE = 256
#: Entries that a task turns into one matrix at a time.
BLOCK_ENTRIES = 2**20
#: Entries for each task of a pass, so that the sums it sends back are few beside what it reads.
TASK_ENTRIES = 2**24
#: The search starts from so many random vectors and their images under so many products.
START_VECTORS, START_PRODUCTS = 16, 2
#: Steps, and the accuracy, of the inner solver; vectors from which the search starts again with the best ones.
INNER_STEPS, INNER_ACCURACY, MOST_VECTORS = 12, 0.01, 64
DOUBLE_PRECISION = 4 * np.finfo(float).eps


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``basis`` with the directions that ``new`` adds to it, as far as there are any."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        length = np.linalg.norm(new, axis=0)
        new = new[:, length > 1e-12] / length[length > 1e-12]
    grown = np.linalg.qr(np.column_stack([basis, new]))[0]
    return grown[:, :len(basis)]


def minres(product: Callable[[np.ndarray], np.ndarray], target: np.ndarray) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``target``, that share each product.

    The method of Paige and Saunders (1975): Lanczos vectors, and plane rotations that keep the residual least.
    """
    divided = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
    size = np.linalg.norm(target, axis=0)
    left, between = size.copy(), np.zeros_like(size)
    vector, before = divided(target, np.broadcast_to(size, target.shape)), np.zeros_like(target)
    found, way, way_before = np.zeros((3, *target.shape))
    (cos, sin), (cos_before, sin_before) = np.array([[np.ones_like(size), np.zeros_like(size)]] * 2)
    for _ in range(INNER_STEPS):
        image = product(vector)
        own = (vector * image).sum(axis=0)
        image = image - own * vector - between * before
        after = np.linalg.norm(image, axis=0)
        far, near = sin_before * between, cos_before * between
        middle, corner = cos * near + sin * own, cos * own - sin * near
        length = np.hypot(corner, after)
        cos_before, sin_before, cos, sin = cos, sin, divided(corner, length), divided(after, length)
        new_way = divided(vector - far * way_before - middle * way, np.broadcast_to(length, target.shape))
        way_before, way = way, new_way
        found += cos * left * way
        left = -sin * left
        before, vector, between = vector, divided(image, np.broadcast_to(after, target.shape)), after
        if (np.abs(left) <= INNER_ACCURACY * size).all():
            break
    return found


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int,
                       rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix without negative ones.

    ``product`` multiplies the matrix, ``size`` by ``size``, with the columns of its argument. Each round takes the best
    vectors of the search space, locks those whose residual has reached double precision, and adds for each of the
    others the solution of its correction equation, projected away from itself and the locked ones.
    """
    search = np.zeros((size, 0))
    new = np.random.default_rng(1).normal(size=(size, min(size, START_VECTORS)))
    for _ in range(START_PRODUCTS):
        known = search.shape[1]
        search = orthonormal(new, search)
        new = product(search[:, known:])
    search, last = orthonormal(new, search), np.inf
    for _ in range(rounds):
        images = product(search)
        inner = search.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        best, theta = search @ turn, values[:count]
        rest = images @ turn[:, :count] - theta * best[:, :count]
        accuracy = np.linalg.norm(rest, axis=0) / max(theta[0], np.finfo(float).tiny)
        # Sums over very many rows carry rounding errors of their own: below 1e-11, end once they stop the progress.
        if accuracy.max() <= DOUBLE_PRECISION or last / 2 < accuracy.max() < 1e-11:
            signs = np.sign(np.take_along_axis(best, np.abs(best).argmax(axis=0)[None], axis=0))[0]
            return np.maximum(theta, 0), (best * signs)[:, :count]
        last, open_ = accuracy.max(), np.flatnonzero(accuracy > DOUBLE_PRECISION)
        locked, own = best[:, np.setdiff1d(np.arange(count), open_)], best[:, open_]

        def project(vectors: np.ndarray) -> np.ndarray:
            vectors = vectors - locked @ (locked.T @ vectors)
            return vectors - own * (own * vectors).sum(axis=0)

        steps = minres(lambda v: project(product(v) - theta[open_] * v), -project(rest[:, open_]))
        if search.shape[1] + len(open_) > MOST_VECTORS:
            search = best[:, :2 * START_VECTORS]
        search = orthonormal(steps / np.maximum(np.linalg.norm(steps, axis=0), np.finfo(float).tiny), search)
    raise ArithmeticError(f"residuals stay above double precision: {accuracy}")


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of whole numbers, floor(SCALE * x), for each row whose entries are all finite.

    Shorter vectors end in zeros, so that all have the same length; null vectors are left out, and all are if none has an entry.
    """
    value = lambda x: x.cast("double")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(value(x)) < float("inf")))
    found = vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & finite)
    width = found.agg(F.max(F.size("embedding"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("embedding"))
    return found.where(F.lit(width) > 0).select("vec_id", F.concat(F.transform("embedding", _whole), zeros).alias("vector"))


def _whole(entry: Column) -> Column:
    return F.floor(entry.cast("double") * SCALE).cast("long")


def _matrices(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """First row and matrix of each block of a column of equally long vectors."""
    width = max(1, len(column[0])) if len(column) else 1
    rows = max(1, BLOCK_ENTRIES // width)
    for first in range(0, len(column), rows):
        part = column.slice(first, rows)
        yield first, part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


class VectorTable:
    """The distinct vectors of a table in blocks, written to shared storage, and sums over all of them."""

    def __init__(self, vectors: DataFrame):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, matrix in _matrices(batch.column(0)):
                    yield pa.RecordBatch.from_pydict({"n": [len(matrix)], "vectors": [matrix.astype("<i8").tobytes()]})

        blocks = materialize(vectors.select("vector").distinct().mapInArrow(pack, "n long, vectors binary"))
        self.n, size = (total or 0 for total in blocks.agg(F.sum("n"), F.sum(F.length("vectors"))).first())
        self.blocks = blocks.coalesce(size // 8 // TASK_ENTRIES + 1)
        # Halves of 32 bits, as sums of whole numbers may leave 64.
        low, high = self._sums(lambda x: np.array([x & 0xFFFFFFFF, x >> 32]).sum(axis=1), "long").reshape(2, -1) if self.n else ([], [])
        self.sums = [int(a) + (int(b) << 32) for a, b in zip(low, high)]
        self.means = np.array([total / self.n for total in self.sums])

    def _sums(self, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
        """Entry-wise sums of what ``part`` makes of each block; a task adds up its own blocks first."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                for n, vectors in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    total = total + part(np.frombuffer(vectors, "<i8").reshape(n, -1))
            if not isinstance(total, int):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

        found = self.blocks.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
        return found.toPandas().sort_values("place")["value"].to_numpy()

    def centred_sums(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        means = self.means
        return self._sums(lambda x: part(x - means), "double")

    def covariance_product(self, vectors: np.ndarray) -> np.ndarray:
        """The covariance matrix, divisor n, times the columns of ``vectors``."""
        return self.centred_sums(lambda x: x.T @ (x @ vectors)).reshape(vectors.shape) / self.n


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each row of ``vectors`` (vec_id, embedding) and each of the leading ``components``.

    ``whitened`` is the vector's place on the component in standard deviations; ``explained`` the component's share of the
    whole variance; ``deviation`` the squared distance from the mean times the square of ``n``, exact (null beyond 64 bits);
    ``identity_error`` the largest departure of the whitened vectors' covariance from the identity. Means and covariances
    are over the ``n`` distinct vectors, so copies don't count. Rows that hold null or non-finite entries are left out,
    repeated rows stay. There are no more components than entries; one without variance has a null ``whitened``. Other
    columns are ignored.
    """
    rows = whole_vectors(vectors)
    table = VectorTable(rows)
    n, sums, means = table.n, table.sums, table.means
    count = min(components, len(sums))
    values, axes = leading_eigenpairs(table.covariance_product, len(sums), count) if count else (np.zeros(0), np.zeros((0, 0)))
    total = float(table.centred_sums(lambda x: np.array([(x * x).sum()]))[0]) / n if count else 0.0
    varied = values > 1e-13 * max(total, np.finfo(float).tiny)
    scaled = axes[:, varied] / np.sqrt(values[varied])
    kept, error = int(varied.sum()), None
    if kept:
        def moments(x: np.ndarray) -> np.ndarray:
            white = x @ scaled
            return np.vstack([white.sum(axis=0), white.T @ white])

        found = table.centred_sums(moments).reshape(kept + 1, kept) / n
        error = float(np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(kept)).max())
    explained = [float(value / total) if total else None for value in values]

    def squared_deviations(matrix: np.ndarray) -> list[int | None]:
        most = n * int(np.abs(matrix.astype(float)).max(initial=0) + 1) + max(map(abs, sums))
        exact = matrix if len(sums) * most * most < 2**63 else matrix.astype(object)
        apart = exact * n - np.array(sums, exact.dtype)
        return [int(d) if d < 2**63 else None for d in (apart * apart).sum(axis=1)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, matrix in _matrices(batch.column(1)):
                white = np.full((len(matrix), count), np.nan)
                white[:, :kept] = (matrix - means) @ scaled
                each = pa.array(np.repeat(np.arange(len(matrix)), count))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(matrix)).take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(matrix))),
                    pa.array(np.full(white.size, n)), pa.array(squared_deviations(matrix), pa.int64()).take(each),
                    pa.array(white.ravel(), from_pandas=True), pa.array(explained * len(matrix), pa.float64()),
                    pa.array([error] * white.size, pa.float64()),
                ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                                    "identity_error double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components of all."""
    return whiten(read_table(spark, folder, "embeddings"))
