"""Whitens embeddings: decorrelated components of equal variance, from a distributed covariance.

Method
    1. Vectors are put on a grid of whole numbers, so that sums are exact, and
       each distinct grid vector counts once.
    2. Spark sums the grid vectors, then the products of their centred entries.
       The driver gets one matrix, as wide as a vector, however many there are.
    3. Householder reflections make the matrix tridiagonal.  Bisection on Sturm
       counts finds its leading eigenvalues, inverse iteration the eigenvectors,
       which are made orthogonal within clusters of close eigenvalues.
    4. The components, a small matrix, go to every task, which projects its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinewise.session import ensure_checkpoint_dir

COMPONENTS = 16
#: Grid points for each unit, and the grid point of zero.
SCALE, ORIGIN = 64, 1_000_000
#: Entries from this size on have no grid point that a double holds exactly.
LARGEST = 2.0**46
#: Eigenvalues closer than this share of the largest one form a cluster.
CLUSTER = 1e-3
_WIDTHS = (1, 2, 4, 8)


def grid_vectors(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(places of the usable vectors, their grid points as rows of a matrix)."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    usable = np.flatnonzero(lengths == size)
    matrix = entries[(np.cumsum(lengths) - lengths)[usable, None] + np.arange(size)]
    fine = (np.abs(matrix) < LARGEST).all(axis=1)  # false for infinite entries and for those that are no number
    return usable[fine], np.floor(SCALE * matrix[fine]).astype(np.int64) + ORIGIN


def packed(points: np.ndarray) -> list[bytes]:
    """Each row in the fewest bytes an entry that hold it, so that equal rows give equal bytes."""
    offsets = points - ORIGIN
    largest = np.where(offsets < 0, ~offsets, offsets).max(axis=1, initial=0)
    widths = np.array(_WIDTHS)[np.searchsorted([1 << 7, 1 << 15, 1 << 31], largest, side="right")]
    return [row.astype(f"<i{width}").tobytes() for row, width in zip(offsets, widths, strict=True)]


def unpacked(rows: pa.Array, size: int) -> np.ndarray:
    """The grid vectors that ``packed`` made these bytes of, in any order."""
    lengths = pc.binary_length(rows).to_numpy(zero_copy_only=False)
    parts = [
        np.frombuffer(b"".join(rows.filter(pa.array(lengths == size * width)).to_pylist()), f"<i{width}") for width in _WIDTHS
    ]
    return np.concatenate(parts, dtype=np.int64).reshape(-1, size) + ORIGIN


def _sums(fit: DataFrame, size: int, terms: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all grid vectors of ``terms``, which gives a matrix for a block of vectors.

    Each task sends one matrix, row by row; a task for each row adds them up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = terms(unpacked(batch.column("point"), size))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], names=["place", "part"])

    def added(parts: pa.Table) -> pa.Table:
        rows = parts.column("part").combine_chunks()
        total = rows.flatten().to_numpy().reshape(len(rows), -1).sum(axis=0)
        return pa.table({"place": parts.column("place")[:1], "part": pa.array([total])})

    schema = f"place int, part array<{kind}>"
    rows = fit.mapInArrow(run, schema).groupBy("place").applyInArrow(lambda parts: added(parts), schema)
    return np.array([row.part for row in rows.orderBy("place").collect()])  # the rows of one matrix


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, second diagonal, basis) of a symmetric matrix, by Householder reflections."""
    work, basis = matrix.copy(), np.eye(len(matrix))
    for k in range(len(matrix) - 2):
        mirror = work[k + 1 :, k].copy()
        length = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= length
        norm = np.linalg.norm(mirror)
        if norm == 0:
            continue
        mirror /= norm
        image = work[k + 1 :, k + 1 :] @ mirror
        image -= (mirror @ image) * mirror
        work[k + 1 :, k + 1 :] -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        work[k + 1 :, k] = work[k, k + 1 :] = 0
        work[k + 1, k] = work[k, k + 1] = length
        basis[:, k + 1 :] -= 2 * np.outer(basis[:, k + 1 :] @ mirror, mirror)
    return np.diag(work).copy(), np.diag(work, 1).copy(), basis


def _values_below(diagonal: np.ndarray, second: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each number of ``at``: the negative pivots of a Sturm sequence."""
    tiny = np.finfo(float).tiny
    pivot = diagonal[0] - at
    count = (pivot < 0).astype(int)
    for value, beside in zip(diagonal[1:], second, strict=True):
        pivot = value - at - beside * (beside / np.where(np.abs(pivot) < tiny, -tiny, pivot))
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, second: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, largest first, by bisection."""
    reach = np.abs(diagonal) + np.abs(np.append(second, 0)) + np.abs(np.append(0, second))
    low, high = np.full(count, -reach.max() - 1), np.full(count, reach.max() + 1)
    wanted = len(diagonal) - np.arange(count)
    while True:
        middle = (low + high) / 2
        if ((middle == low) | (middle == high)).all():
            return middle
        under = _values_below(diagonal, second, middle) >= wanted
        low, high = np.where(under, low, middle), np.where(under, middle, high)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, largest first, and their unit eigenvectors as columns.

    Eigenvalues that rounding errors alone may explain are left out.
    """
    diagonal, second, basis = tridiagonal(matrix)
    values = leading_values(diagonal, second, min(count, len(matrix)))
    noise = len(matrix) * np.finfo(float).eps * np.abs(diagonal).sum()
    values = values[values > noise]
    band = np.diag(diagonal) + np.diag(second, 1) + np.diag(second, -1)
    found = np.empty((len(matrix), len(values)))
    start = np.random.default_rng(1).standard_normal(found.shape)
    for i, value in enumerate(values):
        close = found[:, :i][:, values[:i] - value < CLUSTER * values[0]]
        # A shift within rounding error keeps the system solvable.
        shifted, vector = band - (value + noise / 8) * np.eye(len(matrix)), start[:, i]
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= close @ (close.T @ vector)
            vector /= np.linalg.norm(vector)
        found[:, i] = vector
    return values, basis @ found


def whitened(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector of ``embeddings`` (``vec_id, embedding``) in up to ``components`` whitened components.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error``, one row for each vector and component, component 1 having
    the largest variance.  ``n`` is the number of distinct grid vectors that the
    components were fitted on, all of them.  ``deviation`` is a whole number:
    the squared distance from their mean, times ``n`` squared.  ``explained`` is
    the component's share of all variance.  ``identity_error`` says how far the
    covariance of the whitened grid vectors is from the identity.

    Left out are vectors that are null, hold an entry that is null, infinite,
    no number or beyond ``LARGEST``, or have another length than most.
    Components without variance are left out too, so fewer than two distinct
    vectors give no rows.  Rows that repeat a vec_id or a vector each get their
    rows, and null ids stay null.  Other columns are ignored.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.select("vec_id", "embedding")
    kind = StructType([
        rows.schema["vec_id"],
        *StructType.fromDDL("component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"),
    ])
    sizes = rows.where("size(embedding) > 0").groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    nothing = embeddings.sparkSession.createDataFrame([], kind)
    if common is None:
        return nothing
    size = common["size"]

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found = grid_vectors(batch.column("embedding"), size)
            yield pa.RecordBatch.from_arrays([pa.array(packed(found), pa.binary())], names=["point"])

    fit = rows.select("embedding").mapInArrow(points, "point binary").distinct().checkpoint(eager=True)
    n = fit.count()
    if n < 2:
        return nothing
    totals = _sums(fit, size, lambda x: x.sum(axis=0, keepdims=True), "long")[0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - totals) / n

    covariance = _sums(fit, size, lambda x: centred(x).T @ centred(x), "double") / n
    values, directions = leading_components(covariance, components)
    if not len(values):
        return nothing
    projection, shares = directions / np.sqrt(values), values / np.trace(covariance)
    spread = _sums(fit, size, lambda x: (centred(x) @ projection).T @ (centred(x) @ projection), "double") / n
    error = float(np.abs(spread - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, x = grid_vectors(batch.column("embedding"), size)
            apart = n * x - totals
            if size * float(np.abs(apart).max(initial=0)) ** 2 >= 2**62:
                apart = apart.astype(object)  # squares that no 64-bit number holds
            deviation, count = (apart * apart).sum(axis=1).tolist(), len(values)
            each = pa.array(np.repeat(np.arange(len(x)), count))
            columns = [
                batch.column("vec_id").take(pa.array(np.repeat(places, count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)),
                pa.array(deviation, pa.decimal128(38, 0)).take(each),
                pa.array((centred(x) @ projection).ravel()),
                pa.array(np.tile(shares, len(x))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=kind.names)

    return rows.mapInArrow(project, kind)
