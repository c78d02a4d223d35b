"""Circles of users who review the same restaurants.

Users and restaurants are split into circles that hold more of the reviews than
chance would put there.  Joining a circle counts for less the more reviews its
other members have anyway, so a restaurant that everybody reviews ties nobody
together.

Two steps alternate.  In the first, all users choose their best circle, then all
restaurants; one side's choices don't affect each other, so no choice makes the
split worse.  In the second, pairs of circles that are each other's best match
merge.  Both are joins and grouped sums over the links.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewise.session import ensure_checkpoint_dir

#: The search ends when a pass over both steps gains less than this share of all links.
MIN_GAIN = 0.005


def reviewer_circles(pairs: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """``kind, member_id, circle`` for each user and restaurant in ``pairs`` (``user_id, business_id``).

    Repeated pairs count once, pairs with a null are left out.  Every member is
    in one circle; the circles' numbers have no meaning.
    """
    links = pairs.select("user_id", "business_id").dropna().distinct()
    for member in ("user_id", "business_id"):
        links = links.join(links.groupBy(member).agg(F.count(F.lit(1)).alias(f"{member}_links")), member)
    links = _stored(links)
    total = links.count()
    restaurants = links.select("business_id").distinct().select("business_id", F.xxhash64("business_id").alias("circle"))
    reached = -1.0
    while True:
        users = _stored(_choices(links, "user_id", restaurants, "business_id", total))
        chosen = _stored(_choices(links, "business_id", users, "user_id", total))
        # Links inside circles, less those that chance would put there.
        quality = (chosen.agg(F.sum("gain")).first()[0] or 0.0) / max(total, 1)
        if quality - reached < min_gain:
            break
        reached = quality
        merged = _merges(links, users, chosen, total)
        restaurants = _stored(chosen.join(merged, "circle", "left").select(
            "business_id", F.coalesce("into", "circle").alias("circle")
        ))
    users, restaurants = users.drop("gain"), chosen.drop("gain")
    return users.select(F.lit("user").alias("kind"), F.col("user_id").alias("member_id"), "circle").unionByName(
        restaurants.select(F.lit("restaurant").alias("kind"), F.col("business_id").alias("member_id"), "circle")
    )


def _stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint folder and read them back.

    A checkpoint would carry what the optimizer derived about the columns into
    the next round, which makes planning slower with each one.
    """
    path = f"{ensure_checkpoint_dir(rows.sparkSession)}/circles-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _choices(links: DataFrame, member: str, others: DataFrame, other: str, total: int) -> DataFrame:
    """``member, circle, gain``: the best circle of each member, given those of the other side."""
    votes = links.join(others.select(other, "circle"), other).groupBy(member, "circle").agg(
        F.count(F.lit(1)).alias("n"), F.first(f"{member}_links").alias("degree")
    )
    sizes = votes.groupBy("circle").agg(F.sum("n").alias("size"))
    gain = F.col("n") - F.col("degree") * F.col("size") / F.lit(float(max(total, 1)))
    best = votes.join(sizes, "circle").groupBy(member).agg(F.max(F.struct(gain.alias("gain"), "circle")).alias("best"))
    return best.select(member, "best.circle", "best.gain")


def _merges(links: DataFrame, users: DataFrame, restaurants: DataFrame, total: int) -> DataFrame:
    """``circle, into`` for circles that suit each other best: most gain for the size of the larger one.

    Without regard to size, most circles would prefer the largest, which can merge with only one at a time.
    """
    between = _stored(links.join(users.selectExpr("user_id", "circle AS a"), "user_id").join(
        restaurants.selectExpr("business_id", "circle AS b"), "business_id"
    ).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    by_users = between.groupBy("a").agg(F.sum("n").alias("users"))
    by_restaurants = between.groupBy("b").agg(F.sum("n").alias("restaurants"))
    sizes = by_users.join(by_restaurants, F.col("a") == F.col("b"), "full").select(
        F.coalesce("a", "b").alias("circle"), F.coalesce("users", F.lit(0)).alias("users"),
        F.coalesce("restaurants", F.lit(0)).alias("restaurants"),
    )
    met = between.where("a != b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("n").alias("n"))
    left, right = (sizes.selectExpr(f"circle AS {c}", f"users AS users_{c}", f"restaurants AS restaurants_{c}") for c in "ab")
    gains = met.join(left, "a").join(right, "b").selectExpr(
        "a", "b", f"n - (users_a * restaurants_b + users_b * restaurants_a) / {float(max(total, 1))}D AS gain",
        "greatest(users_a + restaurants_a, users_b + restaurants_b) AS size",
    ).selectExpr("a", "b", "gain / size AS gain").where("gain > 0")
    ends = gains.unionByName(gains.selectExpr("b AS a", "a AS b", "gain"))
    # Of equal gains, both ends must prefer the same pair.
    order = F.struct("gain", F.xxhash64(F.least("a", "b"), F.greatest("a", "b")), "b")
    best = ends.groupBy("a").agg(F.max_by("b", order).alias("b"))
    mutual = best.join(best.selectExpr("b AS a", "a AS b"), ["a", "b"])
    return mutual.where("a > b").selectExpr("a AS circle", "b AS into")
