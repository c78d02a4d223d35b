"""Properties of the location clusters and the recommendations."""

from __future__ import annotations

from collections import defaultdict

from dinewise import jobs


def test_recommendations_are_unreviewed_and_ranked(spark, root):
    path = f"{root}/odd"
    recs = jobs.restaurant_recommendations(spark, path).collect()
    reviewed = {(r.user_id, r.business_id) for r in jobs.restaurant_reviews(spark, path).collect()}
    restaurants = {r.business_id for r in jobs.restaurants(spark, path).collect()}
    per_user = defaultdict(list)
    for r in recs:
        assert (r.user_id, r.business_id) not in reviewed
        assert r.business_id in restaurants
        per_user[r.user_id].append(r)
    assert per_user
    for rows in per_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= 10
        assert all(a.predicted_rating >= b.predicted_rating for a, b in zip(rows, rows[1:]))
