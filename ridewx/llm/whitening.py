"""Whitening of embeddings by the largest principal components.

The components are eigenvectors of the covariance, found by the Jacobi-Davidson method.
The covariance itself is never formed: Spark multiplies the centred vectors
with a few directions at a time, and only these products, as long as one vector, reach
the driver. Directions that are not yet exact are corrected by a few steps of MINRES,
which uses the same products. A component is locked once its residual is down to
the rounding of double precision.

Rows whose vector is null or empty, or holds null or non-finite entries, are left out. So are
vectors shorter than the longest one, as they lack entries. Repeated rows count
each time and are returned each time. A component without variance has an explained share of
zero and null as its whitened value. An empty table has no result. Columns other
than the two named ones are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewx.llm.storage import stored

# Residuals relative to the largest eigenvalue that count as exact.
EXACT = 1e-13
MINRES_STEPS = 3
MAX_ROUNDS = 200
# Entries of one packed block of vectors.
BLOCK_ENTRIES = 1 << 18

Product = Callable[[np.ndarray], np.ndarray]  # of a symmetric matrix with a few columns


def _orthonormal(new: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the given orthonormal columns."""
    for _ in range(2):
        for basis in against:
            new = new - basis @ (basis.T @ new)
        new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    left, sizes, _ = np.linalg.svd(new, full_matrices=False)
    return left[:, sizes > 1e-8]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column, by ``steps`` products."""
    def norm(x: np.ndarray) -> np.ndarray:
        return np.maximum(np.linalg.norm(x, axis=0), 1e-300)

    solution = np.zeros_like(right)
    size = left_over = norm(right)
    before, now = np.zeros_like(right), right / size
    way, earlier = np.zeros_like(right), np.zeros_like(right)
    cosine, sine = np.ones((2, right.shape[1])), np.zeros((2, right.shape[1]))
    size = np.zeros_like(size)
    for _ in range(steps):
        after = product(now)
        along = (now * after).sum(axis=0)
        after = after - along * now - size * before
        next_size = norm(after)
        # The last two rotations turn the new column of the tridiagonal matrix, then a new one does.
        far = sine[0] * size
        near = sine[1] * along + cosine[0] * cosine[1] * size
        rest = cosine[1] * along - cosine[0] * sine[1] * size
        length = np.hypot(rest, next_size)
        cosine, sine = np.array([cosine[1], rest / length]), np.array([sine[1], next_size / length])
        earlier, way = way, (now - far * earlier - near * way) / length
        solution = solution + cosine[1] * left_over * way
        left_over = -sine[1] * left_over
        before, now, size = now, after / next_size, next_size
    return solution


def largest_eigenpairs(product: Product, size: int, count: int, seed: int = 13) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors of a symmetric matrix known by its products.

    Each round finds the best vectors in the space searched so far, locks those that are exact
    and widens the space by corrections for the others, all at once.
    """
    count = min(count, size)
    locked, values = np.zeros((size, 0)), []
    space = _orthonormal(np.random.default_rng(seed).normal(size=(size, min(2 * count, size))))
    images = product(space)
    for _ in range(MAX_ROUNDS):
        small = space.T @ images
        found, mix = np.linalg.eigh((small + small.T) / 2)
        found, mix = found[::-1], mix[:, ::-1]
        space, images = space @ mix, images @ mix
        wanted = count - len(values)
        residual = images[:, :wanted] - space[:, :wanted] * found[:wanted]
        residual -= locked @ (locked.T @ residual)
        largest = max([*values, *np.abs(found)])
        exact = np.linalg.norm(residual, axis=0) <= EXACT * largest
        ready = int(np.argmin(exact)) if not exact.all() else len(exact)
        values += found[:ready].tolist()
        locked = np.column_stack([locked, space[:, :ready]])
        if len(values) == count:
            return np.array(values), locked
        space, images, residual, shifts = space[:, ready:], images[:, ready:], residual[:, ready:], found[ready:wanted]
        if space.shape[1] > 8 * count:
            space, images = space[:, :3 * count], images[:, :3 * count]
        known = np.column_stack([locked, space[:, :len(shifts)]])

        def apart(x: np.ndarray) -> np.ndarray:
            return x - known @ (known.T @ x)

        rough = ~exact[ready:]
        shifts = shifts[rough]
        new = minres(lambda x: apart(product(x) - shifts * x), apart(-residual[:, rough]), MINRES_STEPS)
        new = _orthonormal(new, locked, space)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(len(values)).normal(size=(size, 1)), locked, space)
        space, images = np.column_stack([space, new]), np.column_stack([images, product(new)])
    raise ArithmeticError("The principal components did not become exact")


@dataclass(frozen=True)
class Whitening:
    """Fitted components, as columns, and their eigenvalues, of ``count`` vectors that add up to ``sums``."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.sums / self.count

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """One column for each component that has variance."""
        kept = self.eigenvalues > 0
        return self.centred(vectors) @ self.components[:, kept] / np.sqrt(self.eigenvalues[kept])


def _sum_over(rows: DataFrame, measure: Callable[[pa.Array], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of what ``measure`` makes of the first column, added in each task and then across tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(batch.column(0))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})

    sums = rows.mapInArrow(add, f"at long, value {kind}").groupBy("at").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(map(tuple, sums))])


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = _matrix(batch.column(0))
        step = max(1, BLOCK_ENTRIES // rows.shape[1])
        for at in range(0, len(rows), step):
            yield pa.RecordBatch.from_pydict({"values": [rows[at:at + step].tobytes()]})


def _whole(vectors: DataFrame, column: str) -> bool:
    return isinstance(vectors.schema[column].dataType.elementType, T.IntegralType)


def complete_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """vec_id and value of the rows that can be whitened; whole numbers stay whole."""
    value = F.col(embedding).cast("array<bigint>" if _whole(vectors, embedding) else "array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = vectors.select(F.col(vec_id).alias("vec_id"), value.alias("value")).filter((F.size("value") > 0) & finite)
    longest = usable.agg(F.max(F.size("value"))).first()[0]
    return usable.filter(F.size("value") == (longest or 0))


def fit_whitening(complete: DataFrame, components: int = 8) -> Whitening | None:
    """Fit on all rows of ``complete_vectors``; None if there are none."""
    first = complete.select(F.size("value")).head()
    if first is None:
        return None
    size, kind = first[0], np.int64 if _whole(complete, "value") else np.float64
    blocks = stored(complete.select("value").mapInArrow(_blocks, "values binary"), "vector_blocks")

    def total(measure: Callable[[np.ndarray], np.ndarray], result: str = "double") -> np.ndarray:
        def measured(packed: pa.Array) -> np.ndarray:
            return sum(measure(np.frombuffer(values.as_py(), kind).reshape(-1, size)) for values in packed)
        return _sum_over(blocks, measured, result)

    *sums, count = total(lambda rows: np.append(rows.sum(axis=0), kind(len(rows))), "long" if kind is np.int64 else "double")
    mean = np.array(sums) / count

    def product(directions: np.ndarray) -> np.ndarray:
        def multiplied(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return (centred.T @ (centred @ directions)).ravel()
        return total(multiplied).reshape(size, -1) / count

    values, vectors = largest_eigenpairs(product, size, components)
    variance = float(total(lambda rows: np.array([((rows - mean) ** 2).sum()]))[0] / count)
    return Whitening(int(count), np.array(sums), vectors, np.where(values > EXACT * values[0], values, 0), variance)


def identity_error(complete: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened values and the identity, over all rows."""
    size = int((fitted.eigenvalues > 0).sum())

    def squares(vectors: pa.ListArray) -> np.ndarray:
        values = np.column_stack([np.ones(len(vectors)), fitted.whitened(_matrix(vectors))])
        return (values.T @ values).ravel()

    sums = _sum_over(complete.select("value"), squares).reshape(size + 1, -1) / fitted.count
    return float(np.abs(sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, components: int = 8, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row for each complete vector and component, numbered from 1 by falling variance.

    Columns: vec_id, component, n (fitted vectors), deviation (the squared length of n times the centred
    vector, exact for whole numbers and null beyond a long), whitened, explained (the component's share of
    the variance) and identity_error (one value for the whole fit).
    """
    complete = stored(complete_vectors(vectors, vec_id, embedding), "complete_vectors")
    fitted = fit_whitening(complete, components)
    whole = _whole(complete, "value")
    schema = T.StructType([complete.schema["vec_id"], *T.StructType.fromDDL(
        f"component int, n long, deviation {'long' if whole else 'double'}, whitened double, explained double, identity_error double")])
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(complete, fitted)
    count = len(fitted.eigenvalues)
    explained = fitted.eigenvalues / (fitted.total_variance or 1)

    def deviations(rows: np.ndarray) -> pa.Array:
        apart = fitted.count * rows - fitted.sums
        rough = (apart.astype(float) ** 2).sum(axis=1)
        return pa.array((apart * apart).sum(axis=1), mask=whole & (rough > 2.0**63 * (1 - 1e-9)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("value"))
            values = np.full((len(rows), count), np.nan)
            values[:, fitted.eigenvalues > 0] = fitted.whitened(rows)
            at = pa.array(np.repeat(np.arange(len(rows)), count))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(at), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(at), fitted.count)), deviations(rows).take(at), pa.array(values.ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(at), error))], schema.names)

    return complete.mapInArrow(apply, schema)
