"""Near-duplicate documents: an LSH forest over MinHash signatures, links confirmed on full shingle sets.

Method
    1. One pass over the texts gives each document its set of word shingles,
       a digest of that set, and 128 MinHash values dealt to 16 trees.  A
       tree's path is its eight values in order; documents that agree on the
       first four share a *region* of the tree.
    2. Documents with equal sets form a class; only the smallest id of a class
       goes on, so a text copied a million times is compared once.
    3. First pass: every tree is sorted by path, and each document is compared
       with the next one in its region, the neighbour with the longest common
       prefix.  This joins dense groups of near copies into components with a
       few comparisons per document instead of one per pair.
    4. Second pass: in every region that still holds several components, each
       document outside the region's main component is compared with all
       members of other components; large components are compared as a whole,
       block by block, without making pairs.
    5. Depth adapts to crowded regions, those with very many separate documents
       such as pages with one template: their documents go on to deeper trees,
       which part what merely shares the template.  Deeper trees meet similar
       documents less often, so there are more of them (``DEEPER``).  Only what
       is still crowded in the deepest trees, documents that are all nearly as
       similar as the threshold, is compared in full.
    6. Pairs whose 512-bit sketches are too different are left out; the others
       are confirmed by the exact Jaccard similarity of their full sets.

    Two documents with similarity 0.8 share a region of depth four in at least
    one tree with probability 0.9998; more similar ones meet more often.

Scale
    Trees hold three numbers per document.  Sorting splits large regions over
    tasks; joins on hot regions and classes are plain joins followed by an
    exchange, which adaptive execution splits.  Texts are read again only for
    documents in candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewise.llm.projection_passes import linked_groups
from dinewise.llm.shingles import mix, shingle_sets, text_slices
from dinewise.operators.graph import component_roots
from dinewise.plans.grouping import aggregate_by
from dinewise.plans.sizing import bounded_broadcast
from dinewise.session import ensure_checkpoint_dir

TREES = 16
DEPTH = 8
REGION_DEPTH = 4
#: (depth, trees) for documents of crowded regions; each step keeps the probability of 0.9998 at a similarity of 0.8.
DEEPER = ((8, 48), (12, 128))
#: Comparisons within one region beyond which it is crowded.
REGION_COMPARISONS = 4_000_000
#: Documents of such a region that are compared as one block.
REGION_BLOCK = 1024
#: Further members from which a component is compared as a whole, in blocks of so many documents.
LARGE, BLOCK = 64, 256
#: Ids of documents in candidate pairs that may be broadcast (16 bytes each).
BROADCAST_IDS = 500_000
#: How far the similarity estimated from the sketches may lie below the threshold: about four standard errors.
ESTIMATE_SLACK = 0.14
_SKETCH_WORDS = 8
_SKETCH_TYPE = (
    "id long, n_shingles long, set_key binary, regions array<long>, paths array<long>, sketch array<long>"
)


@lru_cache(maxsize=8)
def _seeds(count: int) -> np.ndarray:
    """Parameters of ``count`` hash functions."""
    return mix(np.arange(1, 2 * count + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1, 1)


def _signature(shingles: np.ndarray, count: int = TREES * DEPTH) -> np.ndarray:
    """The smallest value of each of ``count`` hash functions over a set."""
    seeds, at_once = _seeds(count), (1 << 19) // count
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(count, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), at_once):
        values = short[start : start + at_once] * (seeds[0] | np.uint32(1)) + seeds[1]
        low = np.minimum(low, (values ^ (values >> np.uint32(15))).min(axis=1))
    return low


def _region_keys(values: np.ndarray, depth: int) -> np.ndarray:
    """Keys (rows, trees) of the regions that documents share when their first ``depth`` values in a tree agree."""
    keys = np.broadcast_to(np.arange(values.shape[1], dtype=np.uint64), values.shape[:2])
    for level in range(depth):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, level] + np.uint64(1))
    return keys


def _tree_columns(signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Region keys (rows, trees), paths (rows, trees) and sketches (rows, words) of signatures."""
    values = signatures.reshape(-1, TREES, DEPTH).astype(np.uint64)
    keys = _region_keys(values, REGION_DEPTH)
    path = np.zeros(values.shape[:2], np.uint64)
    for depth in range(REGION_DEPTH, DEPTH):
        path = (path << np.uint64(16)) | (values[:, :, depth] & np.uint64(0xFFFF))
    nibbles = (mix(signatures.astype(np.uint64)) & np.uint64(15)).reshape(-1, _SKETCH_WORDS, 16)
    shifts = np.arange(0, 64, 4, dtype=np.uint64)
    sketch = np.bitwise_or.reduce(nibbles << shifts, axis=2)
    return keys, path, sketch


def _lists(values: np.ndarray) -> pa.Array:
    """A numpy array of 64-bit words as an Arrow array, one nested list per row."""
    out = pa.array(np.ascontiguousarray(values).reshape(-1).view(np.int64))
    for width in reversed(values.shape[1:]):
        out = pa.ListArray.from_arrays(np.arange(0, len(out) + 1, width, dtype=np.int32), out)
    return out


def _digest(shingles: np.ndarray) -> bytes | None:
    """128 bits that tell sets apart: two sums of independently mixed members, with the size."""
    if not len(shingles):
        return None
    first = mix(shingles + np.uint64(1)).sum(dtype=np.uint64)
    second = mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return first.tobytes() + second.tobytes() + len(shingles).to_bytes(4, "big")


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """One row per document: set size, digest of the shingle set, tree regions, paths and sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                sets = shingle_sets(texts, size)
                regions, paths, sketch = _tree_columns(
                    np.array([_signature(s) for s in sets], np.uint32).reshape(-1, TREES * DEPTH)
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(start, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_digest(s) for s in sets], pa.binary()),
                        _lists(regions),
                        _lists(paths),
                        _lists(sketch),
                    ],
                    names=["id", "n_shingles", "set_key", "regions", "paths", "sketch"],
                )

    return docs.mapInArrow(run, _SKETCH_TYPE)


def _neighbours(trees: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of documents next to each other in a region, in every tree.

    A pair divided by a partition border is left to the second pass.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.array([batch.column("region").to_numpy(), batch.column("id").to_numpy()])
            rows = np.concatenate([last, rows], axis=1)
            same = rows[0, 1:] == rows[0, :-1]
            a, b = rows[1, :-1][same], rows[1, 1:][same]
            last = rows[:, -1:]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    ordered = trees.repartitionByRange("region", "path", "id")
    return ordered.sortWithinPartitions("region", "path", "id").mapInArrow(run, "a long, b long").where("a < b")


def _most_apart(threshold: float) -> int:
    """The bits in which the sketches of two documents with a similarity of ``threshold`` may differ."""
    return int(64 * _SKETCH_WORDS * (1 - threshold + ESTIMATE_SLACK) / 2)


def _estimate(threshold: float) -> str:
    """SQL condition: the sketches ``x`` and ``y`` allow a similarity of ``threshold``."""
    apart = " + ".join(f"bit_count(x[{i}] ^ y[{i}])" for i in range(_SKETCH_WORDS))
    return f"{apart} <= {_most_apart(threshold)}"


def _separate(
    trees: DataFrame, roots: DataFrame, sketch: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What is left to compare: documents that share a region, but belong to different components.

    Returns pairs ``a, b`` with similar sketches; ``id, component`` for
    documents that met a large component, whose members would make too many
    pairs; and ``region, id, component`` for the other documents of regions
    that would make too many.
    """
    sizes = roots.groupBy("component_id").agg((F.count(F.lit(1)) >= LARGE).alias("large"))
    labels = roots.join(sizes, "component_id")
    labels = labels.unionByName(sizes.selectExpr("component_id", "component_id AS id", "large")).checkpoint(eager=True)
    rows = trees.select("region", "id").join(labels, "id", "left").selectExpr(
        "region", "id", "coalesce(component_id, id) AS component", "coalesce(large, false) AS large"
    )
    parts = rows.groupBy("region", "component", "large").agg(F.count(F.lit(1)).alias("n"))
    regions = parts.groupBy("region").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        F.sum("n").alias("members"), F.max("n").alias("largest"),
        F.sum(F.expr("IF(large, 0, n)")).alias("single"),
        F.max(F.expr("IF(large, 0, n)")).alias("most"),
    ).where("members > largest").withColumn("crowded", F.expr(f"(single - most) * single > {REGION_COMPARISONS}"))
    near = rows.join(regions.select("region", "main", "crowded"), "region").checkpoint(eager=True)
    others = near.where("large").selectExpr("region", "component AS other").distinct()
    meetings = near.join(others, "region").where("component != other AND (NOT large OR component < other)")
    near = near.where("NOT large")
    crowds = near.where("crowded").select("region", "id", "component")
    near = near.where("NOT crowded").select("region", "id", "component", "main").join(sketch, "id")
    x = near.where("component != main").selectExpr("region", "id AS a", "component AS ca", "sketch AS x")
    y = near.selectExpr("region", "id AS b", "component AS cb", "main", "sketch AS y")
    pairs = x.join(y, "region").where(f"ca != cb AND (cb = main OR a < b) AND {_estimate(threshold)}")
    return (
        pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct().checkpoint(eager=True),
        meetings.selectExpr("id", "other AS component").distinct().checkpoint(eager=True),
        crowds,
    )


def _shingle_rows(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``id, members``: the full shingle sets of the documents whose ids are in ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                sets = shingle_sets(texts, size)
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                members = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, len(texts)), pa.ListArray.from_arrays(ends, members)],
                    names=["id", "members"],
                )

    ids = ids.distinct().checkpoint(eager=True)
    wanted = docs.join(bounded_broadcast(ids, BROADCAST_IDS), "id", "left_semi")
    return wanted.mapInArrow(run, "id long, members array<long>").checkpoint(eager=True)


def _deeper_trees(docs: DataFrame, ids: DataFrame, size: int, depth: int, trees: int) -> DataFrame:
    """``id, region`` of the documents in ``ids``, in ``trees`` trees whose regions agree on ``depth`` values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                signatures = np.array([_signature(s, trees * depth) for s in shingle_sets(texts, size)], np.uint32)
                keys = _region_keys(signatures.reshape(-1, trees, depth).astype(np.uint64), depth)
                own = batch.column("id").slice(start, len(texts)).take(pa.array(np.repeat(np.arange(len(texts)), trees)))
                yield pa.RecordBatch.from_arrays([own, pa.array(keys.ravel().view(np.int64))], names=["id", "region"])

    wanted = docs.join(bounded_broadcast(ids, BROADCAST_IDS), "id", "left_semi")
    return wanted.mapInArrow(run, "id long, region long").checkpoint(eager=True)


def confirmed(docs: DataFrame, pairs: DataFrame, size: int, percent: float) -> DataFrame:
    """The pairs ``src, dst`` whose full shingle sets have a Jaccard similarity of ``percent`` % or more."""
    sets = _shingle_rows(docs, pairs.selectExpr("explode(array(a, b)) AS id"), size)
    both = pairs.join(sets.selectExpr("id AS a", "members AS x"), "a").join(sets.selectExpr("id AS b", "members AS y"), "b")
    return both.selectExpr("a AS src", "b AS dst", "size(array_intersect(x, y)) AS common", "size(x) + size(y) AS total").where(
        f"100 * common >= {percent} * (total - common)"
    ).select("src", "dst")


def common_members(left: list[np.ndarray], right: list[np.ndarray], width: int = 16_384) -> np.ndarray:
    """How many members each set on the left shares with each on the right; the sets are sorted and distinct."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    found = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), width):
        part = shared[start : start + width]
        rows = []
        for sets in (left, right):
            marks = np.zeros((len(sets), len(part)), np.float32)
            for mark, members in zip(marks, sets, strict=True):
                mark[np.searchsorted(part, members[np.isin(members, part, assume_unique=True)])] = 1
            rows.append(marks)
        found += rows[0] @ rows[1].T
    return found.astype(np.int64)


def _component_links(docs: DataFrame, meetings: DataFrame, roots: DataFrame, size: int, percent: float) -> DataFrame:
    """``src, dst``: a link of each document in ``meetings`` with members of the component it met, where there is any.

    Both sides are compared in blocks with full sets; a document leaves a task
    with one link at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch.column("x"), batch.column("y"), strict=True):
                ids = [side.values.field("id").to_numpy() for side in pair]
                left, right = ([np.sort(s.values.to_numpy()) for s in side.values.field("members")] for side in pair)
                common = common_members(left, right)
                total = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])
                near = 100 * common >= percent * (total - common)
                linked = near.any(axis=1)
                ends = ids[1][near.argmax(axis=1)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[0][linked]), pa.array(ends[linked])], names=["src", "dst"])

    met = meetings.select("component").distinct()
    members = roots.withColumnRenamed("component_id", "component").join(met, "component", "left_semi").select("id", "component")
    members = members.unionByName(met.selectExpr("component AS id", "component")).checkpoint(eager=True)
    sets = _shingle_rows(docs, meetings.select("id").unionByName(members.select("id")), size)

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        counts = rows.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("n")).checkpoint(eager=True)
        dealt = rows.join(sets, "id").join(counts, "component").withColumn("block", F.expr("pmod(xxhash64(id), n)"))
        return aggregate_by(dealt, ["component", "block"], F.collect_list(F.struct("id", "members")).alias(name)).checkpoint(eager=True)

    pairs = blocks(meetings, "x").drop("block").join(blocks(members, "y").drop("block"), "component")
    return pairs.select("x", "y").mapInArrow(run, "src long, dst long")


def _crowd_links(docs: DataFrame, crowds: DataFrame, sketch: DataFrame, size: int, percent: float) -> DataFrame:
    """``src, dst``: links that tie together what is similar within each region of ``crowds``.

    Every two blocks of a region meet in one row, where similar sketches are
    confirmed with full sets; each document leaves it with one link at most.
    """
    most = _most_apart(percent / 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for met in batch.column("met"):
                ids, component, block = (met.values.field(name).to_numpy() for name in ("id", "component", "block"))
                bits = met.values.field("sketch").flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
                x, y = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
                apart = sum(np.bitwise_count(a[x, None] ^ a[y]).astype(np.int16) for a in bits.T)
                near = (apart <= most) & (component[x, None] != component[y])
                x, y, near = x[near.any(axis=1)], y[near.any(axis=0)], near[near.any(axis=1)][:, near.any(axis=0)]
                if not len(x):
                    continue
                members = met.values.field("members")
                left, right = ([np.sort(members[int(i)].values.to_numpy()) for i in side] for side in (x, y))
                common = common_members(left, right)
                total = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])
                a, b = np.nonzero(near & (100 * common >= percent * (total - common)))
                low = linked_groups(len(ids), x[a], y[b])
                tied = low != np.arange(len(ids))
                yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[low[tied]])], names=["src", "dst"])

    sets = _shingle_rows(docs, crowds.select("id"), size)
    blocks = crowds.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / REGION_BLOCK).alias("n"))
    dealt = crowds.join(blocks, "region").withColumn("block", F.expr("pmod(xxhash64(id), n)"))
    dealt = dealt.withColumn("other", F.expr("explode(sequence(0, n - 1))")).join(sketch, "id").join(sets, "id")
    met = dealt.groupBy("region", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")).agg(
        F.collect_list(F.struct("id", "component", "block", "sketch", "members")).alias("met")
    )
    return met.select("met").mapInArrow(run, "src long, dst long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: float = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Documents are linked when the sets of their ``size``-word shingles have a
    Jaccard similarity of ``percent`` % or more; ``component_id`` is the
    smallest doc_id reachable over links, and ``kept`` marks that document.
    Null, empty and blank texts have no shingles and link with nothing.  Texts
    of fewer than ``size`` words are one shingle, so only equal ones link.
    Rows that repeat a doc_id are each judged by their own text.  A row whose
    doc_id is null has no component and is kept.  Other columns of ``docs`` are
    ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.selectExpr("CAST(doc_id AS long) AS id", "text")
    every = sketches(texts, size).checkpoint(eager=True)
    classes = every.where("set_key IS NOT NULL AND id IS NOT NULL").groupBy("set_key").agg(F.min("id").alias("id"))
    classes = classes.checkpoint(eager=True)
    first = every.join(classes, ["id", "set_key"], "left_semi").dropDuplicates(["id", "set_key"])
    first = first.select("id", "regions", "paths", "sketch").checkpoint(eager=True)
    sketch = first.select("id", "sketch").dropDuplicates(["id"])
    trees = first.selectExpr("id", "inline(arrays_zip(regions, paths))").toDF("id", "region", "path")
    near = _neighbours(trees).distinct()
    near = near.join(sketch.selectExpr("id AS a", "sketch AS x"), "a").join(sketch.selectExpr("id AS b", "sketch AS y"), "b")
    near = near.where(_estimate(percent / 100)).select("a", "b").checkpoint(eager=True)
    links = confirmed(texts, near, size, percent).checkpoint(eager=True)
    roots = component_roots(links)
    links = roots.selectExpr("id AS src", "component_id AS dst")
    for deeper in (*DEEPER, None):
        pairs, meetings, crowds = _separate(trees, roots, sketch, percent / 100)
        links = links.unionByName(confirmed(texts, pairs, size, percent))
        links = links.unionByName(_component_links(texts, meetings, roots, size, percent))
        if crowds.isEmpty():
            break
        if deeper:
            trees = _deeper_trees(texts, crowds.select("id").distinct().checkpoint(eager=True), size, *deeper)
        else:
            links = links.unionByName(_crowd_links(texts, crowds, sketch, size, percent))
    roots = component_roots(links)
    labelled = classes.join(roots, "id", "left").selectExpr("set_key", "coalesce(component_id, id) AS component_id")
    return every.join(labelled, "set_key", "left").selectExpr(
        "id AS doc_id", "n_shingles", "coalesce(component_id, id) AS component_id",
        "id IS NULL OR id = coalesce(component_id, id) AS kept",
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: float = 80) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns.

    Where rows repeat a doc_id, all stay if one of them does.
    """
    found = near_duplicates(docs, size, percent).where("doc_id IS NOT NULL").groupBy("doc_id")
    dropped = found.agg(F.bool_or("kept").alias("kept")).where("NOT kept").select("doc_id").checkpoint(eager=True)
    return docs.join(bounded_broadcast(dropped, BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)
