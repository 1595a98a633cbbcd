"""Whitening of embeddings along their leading principal components.

The covariance is never built: every product with it is a pass of Spark over
the centred vectors. Jacobi-Davidson finds the leading eigenvectors. Each round
takes the Ritz pairs of the search space, locks those whose residual is down to
rounding, and widens the space by the solutions of the others' projected
correction equations. MINRES solves these side by side, so that one pass serves
all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatt.llm.storage import stored
from kilowatt.llm.vectors import as_matrix

#: Rows multiplied at a time; the sums of such blocks are added up in extended precision.
BLOCK_ROWS = 2048
#: A residual below this times the largest eigenvalue is rounding.
ROUNDING = 1e-14
MOST_ROUNDS = 60
#: MINRES steps of a correction, Ritz pairs corrected besides the wanted ones, and vectors kept of the search space.
INNER_STEPS = 3
SPARE_PAIRS = 12
SPACE = 48

Product = Callable[[np.ndarray], np.ndarray]


def minres(right: np.ndarray, steps: int, least: float) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
    """Solve A x = ``right`` for a symmetric A: yields a vector, is sent A times it, returns x.

    It ends after ``steps`` products, or once the residual is ``least`` times as long as ``right``.
    """
    beta, size = 0.0, float(np.linalg.norm(right))
    x = before = w = w_before = np.zeros_like(right)
    if size == 0:
        return x
    v, left = right / size, size
    cos = cos_before = 1.0
    sin = sin_before = 0.0
    for _ in range(steps):
        image = yield v
        alpha = float(v @ image)
        image = image - alpha * v - beta * before
        beta_next = float(np.linalg.norm(image))
        delta = cos * alpha - cos_before * sin * beta
        pivot = float(np.hypot(delta, beta_next))
        if pivot == 0:
            break
        w, w_before = (v - sin_before * beta * w_before - (sin * alpha + cos_before * cos * beta) * w) / pivot, w
        cos, cos_before, sin, sin_before = delta / pivot, cos, beta_next / pivot, sin
        x = x + cos * left * w
        left *= -sin
        if abs(left) <= least * size or beta_next <= 1e-15 * abs(alpha):
            break
        before, v, beta = v, image / beta_next, beta_next
    return x


def _corrections(product: Product, values: np.ndarray, vectors: np.ndarray, residuals: np.ndarray, locked: np.ndarray) -> np.ndarray:
    """Approximate solutions of every Ritz pair's correction equation, one product for each common step."""
    known = np.hstack([locked, vectors])

    def away(x: np.ndarray) -> np.ndarray:
        return x - known @ (known.T @ x)

    solvers = [minres(-away(r), INNER_STEPS, 1e-3) for r in residuals.T]
    found: list[np.ndarray | None] = [None] * len(solvers)
    replies: dict[int, np.ndarray | None] = dict.fromkeys(range(len(solvers)))
    while replies:
        asked = {}
        for i, reply in replies.items():
            try:
                asked[i] = solvers[i].send(reply)
            except StopIteration as end:
                found[i] = end.value
        if not asked:
            break
        block = away(np.column_stack(list(asked.values())))
        images = away(product(block) - block * values[list(asked)])
        replies = dict(zip(asked, images.T, strict=True))
    return np.column_stack(found)


def _new_directions(x: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``x`` adds to the orthonormal ``known``."""
    x = x / np.maximum(np.linalg.norm(x, axis=0), 1e-300)
    for _ in range(2):
        x = x - known @ (known.T @ x)
    basis, sizes, _ = np.linalg.svd(x, full_matrices=False)
    basis = basis[:, sizes > 1e-10]
    return np.linalg.qr(basis - known @ (known.T @ basis))[0]


def leading_eigenpairs(product: Product, dimensions: int, pairs: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric positive semidefinite matrix, falling, and their unit vectors.

    ``product`` multiplies the matrix with a block of columns.
    """
    pairs = min(pairs, dimensions)
    start = np.random.default_rng(seed).normal(size=(dimensions, min(dimensions, pairs + SPARE_PAIRS)))
    space = np.linalg.qr(start)[0]
    images = product(space)
    locked, locked_values = np.zeros((dimensions, 0)), np.zeros(0)
    largest = 0.0
    for _ in range(MOST_ROUNDS):
        small = space.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        wanted = pairs - len(locked_values)
        near = wanted + SPARE_PAIRS
        largest = max(largest, float(values[0]))
        residuals = images[:, :near] - space[:, :near] * values[:near]
        residuals -= locked @ (locked.T @ residuals)
        right = np.linalg.norm(residuals[:, :wanted], axis=0) <= ROUNDING * largest
        done = wanted if right.all() else int(np.argmin(right))
        locked, locked_values = np.hstack([locked, space[:, :done]]), np.append(locked_values, values[:done])
        if done == wanted:
            order = np.argsort(-locked_values, kind="stable")
            return np.maximum(locked_values[order], 0.0), locked[:, order]
        corrections = _corrections(product, values[done:near], space[:, done:near], residuals[:, done:], locked)
        space, images = space[:, done:SPACE], images[:, done:SPACE]
        added = _new_directions(corrections, np.hstack([locked, space]))
        space, images = np.hstack([space, added]), np.hstack([images, product(added)])
    raise ArithmeticError("the eigenvectors' residuals stay above the precision of doubles")


def _summed(points: DataFrame, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of_block`` over blocks of the points, as a matrix with a row for each dimension."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = of_block(as_matrix(batch.column(0).slice(start, BLOCK_ROWS))).astype(np.longdouble)
                total = part if total is None else total + part
        if total is not None:
            row, column = np.indices(total.shape, np.int32)
            values = total.astype(float).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(row.ravel()), pa.array(column.ravel()), pa.array(values)], names=["row", "column", "value"])

    parts = points.select("x").mapInArrow(sums, "row int, column int, value double").groupBy("row", "column").agg(F.sum("value").alias("value"))
    table = parts.toArrow()
    row, column, value = (table.column(name).to_numpy() for name in table.column_names)
    out = np.zeros((row.max() + 1, column.max() + 1))
    out[row, column] = value
    return out


def whiten(
    embeddings: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Each vector's coordinates along the leading principal components, scaled to unit variance.

    Vectors are first put on a grid: an entry c becomes floor(``scale`` * c). Mean
    and covariance are those of the distinct grid vectors, so copies carry no
    weight. Returns a row for each vector and component (numbered from 1 by
    falling variance): the id column, component, n (distinct vectors), deviation
    (sum over dimensions of (n * x - their sum) squared, null where it exceeds a
    long), whitened, explained (the component's share of all variance) and
    identity_error (largest entry of the whitened points' covariance minus the
    identity).

    Vectors that are null or empty, or hold null or non-finite entries, are left
    out; the others need one common length. Repeated rows and null ids stay.
    Along a component without variance, ``whitened`` is null. Other columns are
    dropped.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    on_grid = embeddings.where(finite & (F.size(vector) > 0)).select(
        F.col(id_col), F.transform(vector, lambda c: F.floor(c.cast("double") * scale)).alias("x")
    )
    kind = on_grid.schema[0].dataType.simpleString()
    schema = f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    points = stored(on_grid.select("x").distinct())
    n = points.count()
    if n == 0:
        return embeddings.sparkSession.createDataFrame([], schema)
    entries = points.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").toArrow()
    totals = entries.column("total").to_numpy()
    mean = totals / n

    def product(block: np.ndarray) -> np.ndarray:
        return _summed(points, lambda x: (x - mean).T @ ((x - mean) @ block)) / n

    variance = float(_summed(points, lambda x: ((x - mean) ** 2).sum(axis=0)[:, None]).sum()) / n
    values, axes = leading_eigenpairs(product, len(mean), components)
    spread = values > ROUNDING * max(variance, 1e-300)
    axes = np.where(spread, axes / np.sqrt(np.where(spread, values, 1.0)), np.nan)
    used = axes[:, spread]
    error = float(np.abs(used.T @ product(used) - np.eye(used.shape[1])).max()) if spread.any() else None
    explained = values / variance if variance else np.zeros(len(values))
    count = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                away = n * x.astype(float) - totals
                fits = (away**2).sum(axis=1) < 2.0**62
                deviation = ((n * x - totals) ** 2).sum(axis=1)
                rows = np.repeat(np.arange(batch.num_rows), count)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows)),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                        pa.array(np.full(len(rows), n)),
                        pa.array(deviation[rows], mask=~fits[rows]),
                        pa.array(((x - mean) @ axes).ravel(), from_pandas=True),
                        pa.array(np.tile(explained, batch.num_rows)),
                        pa.array([error] * len(rows), pa.float64()),
                    ],
                    names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return on_grid.mapInArrow(project, schema)
