"""Approximate queries checked against exact answers within their stated bounds."""

from __future__ import annotations

import math

import pytest
from dinewise import jobs

from .oracle import connect
from dinewise.operators.marts_sql import RESTAURANT_REVIEWS
from dinewise.operators.clean_sql import RESTAURANTS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_reviewers_within_five_percent(spark, root, folder):
    path = f"{root}/{folder}"
    got = {r.business_id: r.approx_reviewers for r in jobs.approx_distinct_reviewers(spark, path).collect()}
    exact = dict(connect(path).execute(
        f"SELECT business_id, count(DISTINCT user_id) FROM ({RESTAURANT_REVIEWS}) v GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_star_quantiles_within_rank_error(spark, root, folder):
    path = f"{root}/{folder}"
    got = {r.city: r for r in jobs.approx_star_quantiles(spark, path).collect()}
    rows = connect(path).execute(
        f"SELECT r.city, v.stars FROM reviews v JOIN ({RESTAURANTS}) r ON v.business_id = r.business_id "
        "WHERE v.stars IS NOT NULL"
    ).fetchall()
    by_city: dict[str, list[float]] = {}
    for city, stars in rows:
        by_city.setdefault(city, []).append(stars)
    assert set(got) == set(by_city)
    for city, values in by_city.items():
        s = sorted(values)
        n = len(s)
        assert got[city].reviews == n
        for q, value in ((0.5, got[city].median_stars), (0.9, got[city].p90_stars)):
            target = math.ceil(q * n)
            slack = 0 if n < 100 else 0.01 * n
            ok = [i + 1 for i, v in enumerate(s) if v == value]
            assert ok and min(abs(i - target) for i in ok) <= slack, (city, q, value)


def test_sketch_aggregates_partially_before_the_shuffle(spark, root):
    """The sketch is merged from per-partition partial sketches."""
    plan = jobs.approx_distinct_reviewers(spark, f"{root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2
