"""The user friendship graph: edges, connected components and link-rank scores.

Both algorithms are iterative DataFrame jobs.  Each round is one join of the
edge list with the current vertex values plus one grouped aggregate (partial
before the shuffle, so a user with thousands of friends becomes one row per
partition), and each round's result is checkpointed to the session's shared
checkpoint folder so lineage stays one round long and a lost executor only
repeats the current round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewise.operators.audits import friend_pieces_sql
from dinewise.plans.ordering import with_positions
from dinewise.session import ensure_checkpoint_dir


#: Edges that one task of a contraction round reads.
EDGES_PER_TASK = 500_000


def vertices(users: DataFrame) -> DataFrame:
    return users.select(F.col("user_id").alias("id")).distinct()


def directed_edges(users: DataFrame) -> DataFrame:
    """Distinct u -> v for each friend piece v of u that is a known user other than u."""
    pieces = users.selectExpr("user_id AS src", f"explode(array_distinct({friend_pieces_sql()})) AS dst")
    known = vertices(users).withColumnRenamed("id", "dst")
    return pieces.where(F.col("src") != F.col("dst")).join(known, "dst", "left_semi").select("src", "dst")


def friend_components(users: DataFrame) -> DataFrame:
    """``user_id, component_id, component_size``; component_id is the smallest user_id."""
    out = components(vertices(users), directed_edges(users))
    return out.select(F.col("id").alias("user_id"), "component_id", "component_size")


def components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component_id, component_size`` for vertices ``id`` and edges ``src, dst``.

    Edges are taken in both directions; ``component_id`` is the smallest id
    that links reach.  A vertex without edges is a component of its own.
    """
    roots = component_roots(edges)
    labels = ids.join(roots, "id", "left").select("id", F.coalesce("component_id", "id").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("id", "component_id", "component_size")


def component_roots(edges: DataFrame) -> DataFrame:
    """``id, component_id`` for every vertex that is not the smallest of its component.

    Alternating star contraction: each round re-links all larger neighbours
    of a vertex to its smallest neighbour, then all smaller ones, until the
    edges form one star around the smallest id of each component.  The number
    of rounds grows with the logarithm of the graph's size, not with its
    diameter, and the loop ends only when a round changes no edge.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where("src != dst").selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    ).distinct().checkpoint(eager=True)
    before = _fingerprint(links)
    while before[0]:
        # A round never adds edges beyond two for each one; few of them need few tasks.
        tasks = -(-before[0] // EDGES_PER_TASK)
        links = _link_larger(links.coalesce(tasks)).coalesce(tasks)
        links = _link_smaller(links).coalesce(tasks).checkpoint(eager=True)
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.select(F.col("src").alias("id"), F.col("dst").alias("component_id"))


def _fingerprint(links: DataFrame) -> tuple[int, int | None]:
    """Row count and order-free hash sum of a set of edges; equal for equal sets."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
    return row[0], row[1]


def _link_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest id among the vertex and its neighbours."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low"))
    return both.where("dst > src").join(lowest, "src").selectExpr("dst AS src", "least(low, src) AS dst")


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link a vertex and all its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("src").agg(F.min("dst").alias("low"))
    moved = links.join(lowest, "src").where("dst != low").selectExpr("dst AS src", "low AS dst")
    return moved.unionByName(lowest.selectExpr("src", "low AS dst")).distinct()


def friend_lists(users: DataFrame, ids: DataFrame) -> DataFrame:
    """``v, friends``: the numbers of each user's friends; ``ids`` has the number ``v`` of every user ``id``."""
    edges = directed_edges(users)
    for end in ("src", "dst"):
        edges = edges.join(ids.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("v", f"{end}_v")
    return edges.groupBy(F.col("src_v").alias("v")).agg(F.collect_list("dst_v").alias("friends"))


def inflow(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """``v, inflow``: the scores that users receive when each divides its own among its friends.

    Persisted ``links`` stay where they are, since they are already divided by
    user; only the scores move.
    """
    sent = links.join(ranks, "v").select(F.explode("friends").alias("v"), (F.col("r") / F.size("friends")).alias("part"))
    return sent.groupBy("v").agg(F.sum("part").alias("inflow"))


def link_rank(
    users: DataFrame, damping: float = 0.85, tolerance: float = 1e-12, max_rounds: int = 500
) -> DataFrame:
    """``user_id, rank_score``: damped link-rank over friend links, to convergence.

    r(v) = (1 - d) / N + d * (sum over u -> v of r(u) / out(u) + dangling / N),
    where dangling is the total score of users without out-links.  Scores
    sum to 1.  Iterates until the L1 change of a round is below ``tolerance``
    and raises if that takes more than ``max_rounds`` rounds.
    """
    spark = users.sparkSession
    ensure_checkpoint_dir(spark)
    # Whole numbers instead of ids: all that a round moves is numbers and scores.
    ids = with_positions(vertices(users), [F.col("id").asc()], "v").checkpoint(eager=True)
    n = ids.count()
    if n == 0:
        return ids.select(F.col("id").alias("user_id"), F.lit(0.0).alias("rank_score"))
    links = friend_lists(users, ids).persist(StorageLevel.DISK_ONLY)
    ranks = ids.select("v").join(links.select("v", F.lit(True).alias("has_out")), "v", "left").select(
        "v", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("r")
    ).checkpoint(eager=True)
    dangling = ranks.where(~F.col("has_out")).count() / n
    try:
        for _ in range(max_rounds):
            base = (1.0 - damping) / n + damping * dangling / n
            new = ranks.join(inflow(links, ranks), "v", "left").select(
                "v", "has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("r"),
                F.col("r").alias("_old"),
            ).checkpoint(eager=True)
            delta, dangling = new.agg(
                F.sum(F.abs(F.col("r") - F.col("_old"))), F.sum(F.when(F.col("has_out"), 0.0).otherwise(F.col("r")))
            ).first()
            ranks = new.select("v", "has_out", "r")
            if delta < tolerance:
                return ids.join(ranks, "v").select(F.col("id").alias("user_id"), F.col("r").alias("rank_score"))
    finally:
        links.unpersist()
    raise RuntimeError(f"link rank changed by {delta:g} after {max_rounds} rounds; raise max_rounds or lower damping")
