"""Reviewer circles on small invented reviews."""

from __future__ import annotations

from collections import Counter

import numpy as np

from dinewise import jobs
from dinewise.operators.circles import reviewer_circles


def beyond_chance(pairs, circle):
    """Share of pairs inside circles, less what chance would put there."""
    users, restaurants = (Counter(circle[kind, p[i]] for p in pairs) for i, kind in enumerate(("user", "restaurant")))
    inside = sum(circle["user", u] == circle["restaurant", b] for u, b in pairs) / len(pairs)
    return inside - sum(n * restaurants[c] for c, n in users.items()) / len(pairs) ** 2


def circles_of(table):
    rows = table.collect()
    circle = {(r.kind, r.member_id): r.circle for r in rows}
    assert len(circle) == len(rows)
    return circle


def test_planted_circles_are_found(spark):
    draw = np.random.default_rng(4)
    pairs = {(f"u{i}", f"b{i % 8}-{draw.integers(0, 12)}") for i in range(240) for _ in range(6)}
    pairs |= {(f"u{i}", "popular") for i in range(240)}
    rows = [*pairs, *list(pairs)[:50], (None, "popular"), ("u1", None)]
    circle = circles_of(reviewer_circles(spark.createDataFrame(rows, "user_id string, business_id string")))
    assert {m for _, m in circle} == {m for pair in pairs for m in pair}
    found = [{circle["user", f"u{i}"] for i in range(first, 240, 8)} for first in range(8)]
    assert all(len(one) == 1 for one in found) and len(set.union(*found)) == 8
    assert beyond_chance(list(pairs), circle) > 0.6


def test_no_reviews_make_no_circles(spark):
    assert reviewer_circles(spark.createDataFrame([], "user_id string, business_id string")).isEmpty()


def test_circles_of_app_users(spark, root):
    path = f"{root}/sf0.01"
    restaurants = {r.business_id for r in jobs.restaurants(spark, path).select("business_id").collect()}
    rows = spark.read.parquet(f"{path}/app_reviews.parquet").select("user_id", "business_id").distinct().collect()
    pairs = [tuple(r) for r in rows if r.business_id in restaurants]
    circle = circles_of(jobs.reviewer_circles(spark, path))
    assert len(circle) == len({u for u, _ in pairs}) + len({b for _, b in pairs})
    assert beyond_chance(pairs, circle) >= 0.5
