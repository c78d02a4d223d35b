"""Near-duplicate embeddings: sorted projection passes, then exact link counts.

Method
    1. Equal vectors form a class that goes on as one row with a count.
    2. Each pass draws random hyperplanes and sorts the vectors by the string of
       sides they lie on.  Vectors with a small angle tend to lie close in that
       order, so each is compared with its neighbours in a window, in blocks of
       matrix products.  Verified pairs are joined within a task into groups,
       which leave it as one edge per vector.
    3. Where many vectors point roughly the same way, a window reaches less far.
       Each pass therefore also says how likely it was to find a pair at the
       threshold for each vector.  Vectors for which all passes together were
       not likely enough get further passes, in which planes go through their
       mean instead of the origin: without their common direction they spread
       again.  What even these may have missed, or a table so small that fewer
       rows move that way, is compared in full, block by block.
    4. All edges are united into components.
    5. Every link lies inside a component, so links are counted there exactly,
       block against block; no pair leaves a task.

    The number of passes follows from the number of vectors.  A pair at the
    threshold is missed with a probability below ``MISS``, however the vectors
    are spread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewise.operators.graph import component_roots
from dinewise.plans.grouping import aggregate_by
from dinewise.session import ensure_checkpoint_dir

WINDOW = 256
MISS = 0.0005
#: Vectors of a component that are compared as one matrix.
BLOCK = 2048
_PLANES = 62


def _same_side(threshold: float) -> float:
    """The probability that two vectors at the threshold lie on the same side of a random plane."""
    return 1 - math.acos(threshold) / math.pi


def _same_side_from(radius: np.ndarray | float, threshold: float) -> np.ndarray:
    """The least such probability for a plane through a point at the distance ``radius`` from one of the vectors.

    Unit vectors at the threshold are sqrt(2 - 2 * threshold) apart; seen from
    that point, this takes up an angle of at most the arcsine of its ratio to
    the radius.
    """
    ratio = math.sqrt(2 - 2 * threshold) / np.maximum(radius, 1e-9)
    return np.where(ratio < 1, 1 - np.arcsin(np.minimum(ratio, 1)) / np.pi, 0.0)


def passes_needed(vectors: int, same_side: float) -> int:
    """Passes after which a pair of evenly spread vectors is missed with a probability below ``MISS``.

    A window reaches over the vectors that agree on about log2(vectors / window)
    sides; ``same_side`` is the probability that the pair agrees on one.
    """
    depth = max(0.0, math.log2(max(vectors, 1) / WINDOW)) + 1
    meet = same_side**depth
    return math.ceil(math.log(MISS) / math.log(1 - min(meet, 0.999)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of one length as rows of unit length in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _by_length(batch: pa.RecordBatch, name: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts whose vectors have equal lengths."""
    lengths = batch.column(name).value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield batch if (lengths == length).all() else batch.take(pa.array(np.flatnonzero(lengths == length)))


def _keys(classes: DataFrame, passes: int, centre: np.ndarray | float = 0.0, first: int = 0) -> DataFrame:
    """``pass, side, id, vector``: each vector's sort key in every pass, from planes through ``centre``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _by_length(whole, "vector"):
                unit = _matrix(batch.column("vector")) - centre
                for number in range(first, first + passes):
                    planes = np.random.default_rng(number).standard_normal((unit.shape[1], _PLANES))
                    sides = (unit @ planes > 0) @ (1 << np.arange(_PLANES, dtype=np.int64)[::-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(unit), number, np.int32)), pa.array(sides), batch.column("id"), batch.column("vector")],
                        names=["pass", "side", "id", "vector"],
                    )

    return classes.select("id", "vector").mapInArrow(run, "pass int, side long, id long, vector array<float>")


def linked_groups(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first row that each of ``size`` rows is linked to, directly or not, by the pairs ``a, b``."""
    low = np.arange(size)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _log_misses(turn: np.ndarray, side: np.ndarray, same_side: np.ndarray | float) -> np.ndarray:
    """For each sorted row, the logarithm of the probability that its pass misses a pair at the threshold.

    ``same_side`` is the probability that such a pair agrees on a side.

    A pair is met if it agrees on more sides than the row does with the nearest
    rows that it is not compared with.  What lies beyond the given rows is
    taken to be like the outermost of them.
    """
    start = np.arange(len(side)) // WINDOW * WINDOW
    depth = np.zeros(len(side))
    for other in (np.maximum(start - WINDOW - 1, 0), np.minimum(start + 2 * WINDOW, len(side) - 1)):
        agreed = _PLANES + 1 - np.frexp((side ^ side[other]).astype(np.float64))[1]
        depth = np.maximum(depth, np.where(turn == turn[other], agreed, 0))
    return np.log1p(-np.minimum(same_side**depth, 0.999))


def _window_edges(keys: DataFrame, threshold: float, centre: np.ndarray | None = None) -> DataFrame:
    """``src, dst, log_miss`` for each vector in each pass, whose planes went through ``centre``.

    ``dst`` is a vector that neighbours within the window tie it to, if any.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _by_length(whole, "vector"):
                unit, ids = _matrix(batch.column("vector")), batch.column("id").to_numpy()
                turn = batch.column("pass").to_numpy()
                a, b = [], []
                for start in range(0, len(unit), WINDOW):
                    near = unit[start : start + WINDOW] @ unit[start : start + 2 * WINDOW].T >= threshold
                    x, y = np.nonzero(np.triu(near, 1))
                    a.append(x + start)
                    b.append(y + start)
                a, b = np.concatenate(a), np.concatenate(b)
                same = turn[a] == turn[b]
                low = linked_groups(len(unit), a[same], b[same])
                ends = pa.array(ids[low], mask=low == np.arange(len(unit)))
                same_side = _same_side(threshold)
                if centre is not None:
                    same_side = _same_side_from(np.linalg.norm(unit - centre, axis=1), threshold)
                misses = pa.array(_log_misses(turn, batch.column("side").to_numpy(), same_side))
                yield pa.RecordBatch.from_arrays([pa.array(ids), ends, misses], names=["src", "dst", "log_miss"])

    length = F.size("vector")
    ordered = keys.repartitionByRange(length, "pass", "side", "id").sortWithinPartitions(length, "pass", "side", "id")
    return ordered.mapInArrow(run, "src long, dst long, log_miss double")


def _missed(found: DataFrame) -> DataFrame:
    """``id`` of the vectors for which all passes in ``found`` together were not likely enough to meet a pair."""
    missed = found.groupBy(F.col("src").alias("id")).agg(F.sum("log_miss").alias("log_miss"))
    return missed.where(F.col("log_miss") > math.log(MISS)).select("id")


def _mean_direction(crowd: DataFrame) -> np.ndarray:
    """The mean of the unit vectors in ``crowd``, which have one length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                total = _matrix(batch.column("vector")).sum(axis=0)
                places = pa.array(np.arange(len(total), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([places, pa.array(total)], names=["place", "total"])

    sums = crowd.select("vector").mapInArrow(run, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    return np.array([row.total for row in sums.orderBy("place").collect()]) / crowd.count()  # one row a dimension


def _centred_edges(crowd: DataFrame, threshold: float) -> DataFrame | None:
    """The edges of passes through the mean of ``crowd``, or nothing where comparing all its vectors moves fewer rows."""
    lengths = crowd.select(F.size("vector").alias("length")).distinct().limit(2).collect()
    if len(lengths) != 1:
        return None
    centre, vectors = _mean_direction(crowd), crowd.count()
    same_side = float(_same_side_from(math.sqrt(max(1 - centre @ centre, 0)), threshold))
    if same_side <= 0.5:
        return None
    # Vectors nearer to the mean than others need more passes than the average one.
    passes = 2 * passes_needed(vectors, same_side)
    if passes >= vectors / BLOCK:
        return None
    return _window_edges(_keys(crowd, passes, centre, first=1 << 16), threshold, centre).checkpoint(eager=True)


def _crowd_edges(crowd: DataFrame, threshold: float) -> DataFrame:
    """``src, dst`` that tie together all linked vectors of ``crowd`` (``id, vector, component``).

    Every two blocks meet in one row.  Vectors already in one component need
    no further edge.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for met in whole.column("met"):
                for batch in _by_length(pa.RecordBatch.from_struct_array(met.values), "vector"):
                    unit, ids = _matrix(batch.column("vector")), batch.column("id").to_numpy()
                    component, block = batch.column("component").to_numpy(), batch.column("block").to_numpy()
                    x, y = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
                    a, b = np.nonzero((unit[x] @ unit[y].T >= threshold) & (component[x, None] != component[y]))
                    low = linked_groups(len(ids), x[a], y[b])
                    tied = low != np.arange(len(ids))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[low[tied]])], names=["src", "dst"])

    blocks = math.ceil(crowd.count() / BLOCK)
    dealt = crowd.withColumn("block", F.expr(f"pmod(xxhash64(id), {blocks})"))
    dealt = dealt.withColumn("other", F.expr(f"explode(sequence(0L, {blocks - 1}L))"))
    met = dealt.groupBy(F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")).agg(
        F.collect_list(F.struct("id", "vector", "component", "block")).alias("met")
    )
    return met.select("met").mapInArrow(run, "src long, dst long")


def _link_counts(members: DataFrame, threshold: float) -> DataFrame:
    """``id, n_links``: how many vectors of its component each vector is linked with.

    ``members`` has ``component, id, vector, copies``.  A component is dealt to
    blocks of about ``BLOCK`` vectors, and each pair of blocks is one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("x"), batch.column("y"), strict=True):
                a, b = pa.RecordBatch.from_struct_array(left.values), pa.RecordBatch.from_struct_array(right.values)
                for one in _by_length(a, "vector"):
                    counts, ids = np.zeros(len(one), np.int64), one.column("id").to_numpy()
                    for other in _by_length(b, "vector"):
                        if len(one.column("vector")[0]) == len(other.column("vector")[0]):
                            near = _matrix(one.column("vector")) @ _matrix(other.column("vector")).T >= threshold
                            near |= ids[:, None] == other.column("id").to_numpy()
                            counts += near @ other.column("copies").to_numpy()
                    yield pa.RecordBatch.from_arrays([one.column("id"), pa.array(counts)], names=["id", "n"])

    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).checkpoint(eager=True)
    dealt = members.join(sizes, "component").withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    blocks = aggregate_by(dealt, ["component", "block"], F.collect_list(F.struct("id", "vector", "copies")).alias("rows"))
    blocks = blocks.checkpoint(eager=True)
    pairs = blocks.selectExpr("component", "rows AS x").join(blocks.selectExpr("component", "rows AS y"), "component")
    return pairs.select("x", "y").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    Vectors are linked when their cosine, in double precision, is ``threshold``
    or more.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id reachable, and ``kept`` marks that
    vector.  Null, empty and zero vectors, and those with null or non-finite
    components, link with nothing, as do vectors of different lengths.  Rows
    that repeat an id count as separate vectors.  A null id links with nothing
    and is kept.  Other columns of ``vectors`` are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.selectExpr("CAST(vec_id AS long) AS vec_id", "CAST(embedding AS array<float>) AS vector")
    sound = "vec_id IS NOT NULL AND forall(vector, v -> v IS NOT NULL AND abs(v) < float('inf')) AND exists(vector, v -> v != 0)"
    rows = rows.withColumn("vector", F.expr(f"IF({sound}, vector, NULL)"))
    classes = rows.where("vector IS NOT NULL").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")
    ).checkpoint(eager=True)
    passes = passes_needed(classes.count(), _same_side(threshold))
    found = _window_edges(_keys(classes, passes), threshold).checkpoint(eager=True)
    edges, missed = found.where("dst IS NOT NULL").select("src", "dst"), _missed(found)
    crowd = classes.join(missed, "id").select("id", "vector").checkpoint(eager=True)
    centred = _centred_edges(crowd, threshold)
    if centred is not None:
        edges = edges.unionByName(centred.where("dst IS NOT NULL").select("src", "dst"))
        missed = _missed(centred)
    roots = component_roots(edges.distinct())
    crowd = classes.join(missed, "id").join(roots, "id", "left")
    crowd = crowd.selectExpr("id", "vector", "coalesce(component_id, id) AS component").checkpoint(eager=True)
    if not crowd.isEmpty():
        edges = _crowd_edges(crowd, threshold).unionByName(roots.selectExpr("id AS src", "component_id AS dst"))
        roots = component_roots(edges.distinct())
    roots = roots.unionByName(roots.selectExpr("component_id AS id", "component_id").distinct())
    linked = classes.join(roots, "id").withColumnRenamed("component_id", "component").checkpoint(eager=True)
    counts = _link_counts(linked, threshold)
    found = linked.select("id", "component").join(counts, "id").distinct()
    table = classes.join(found, "id", "left").selectExpr(
        "vector", "coalesce(component, id) AS component_id", "coalesce(n, copies) - 1 AS n_links"
    )
    return rows.join(table, "vector", "left").selectExpr(
        "vec_id", "coalesce(n_links, 0) AS n_links", "coalesce(component_id, vec_id) AS component_id",
        "vec_id IS NULL OR vec_id = coalesce(component_id, vec_id) AS kept",
    )
