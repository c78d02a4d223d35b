"""Nearby restaurants and known ratings on small invented rows."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import asin, cos, radians, sin, sqrt

import numpy as np

from dinewise.operators.known_ratings import rating_seen_when_writing
from dinewise.operators.places import duplicate_businesses, nearby_rivals


def _metres(a, b):
    (p, q), (r, s) = a, b
    h = sin(radians(r - p) / 2) ** 2 + cos(radians(p)) * cos(radians(r)) * sin(radians(s - q) / 2) ** 2
    return 2 * 6_371_000 * asin(min(1, sqrt(h)))


def test_rivals_match_all_distances(spark):
    draw = np.random.default_rng(1)
    spots = []
    for latitude, longitude in ((0.0, 0.0), (48.0, 11.0), (-33.9, 180.0), (89.999, 40.0), (-90.0, 0.0)):
        shift = draw.uniform(-0.02, 0.02, (40, 2)) / [1, max(cos(radians(latitude)), 0.01)]
        spots += [(max(latitude + a, -90.0), (longitude + b + 180) % 360 - 180) for a, b in shift.tolist()]
    spots += [(10.0, 10.0)] * 5 + [(70.0, 10.0)]
    rows = [(f"b{i:03}", a, b, None if i % 7 == 0 else i % 9 / 2 + 1) for i, (a, b) in enumerate(spots)]
    odd = [("none", None, 1.0, 3.0), ("half", 48.0, None, 3.0)]
    got = {r.business_id: r for r in nearby_rivals(
        spark.createDataFrame(rows + odd, "business_id string, latitude double, longitude double, stars double")).collect()}
    assert len(got) == len(rows)
    for i, (own, *_) in enumerate(rows):
        near = [(_metres(spots[i], spots[j]), rows[j][0], rows[j][3]) for j in range(len(rows)) if j != i]
        near = [x for x in near if x[0] <= 1000]
        stars = [x[2] for x in near if x[2] is not None]
        r = got[own]
        assert r.rivals == len(near) and (r.nearest_id is None) == (not near)
        assert r.rivals_avg_stars == (sum(stars) / len(stars) if stars else None)
        if near:
            assert r.nearest_id == min(near)[1] and abs(r.nearest_m - min(near)[0]) < 1e-4


def test_known_ratings_match_a_lookup_for_each_review(spark):
    draw, start = np.random.default_rng(2), datetime(2020, 2, 28, 23, 59)
    rows = []
    for i in range(400):
        written = start + timedelta(seconds=int(draw.integers(0, 300)))
        known = written + timedelta(seconds=int(draw.choice([-20, 0, 0, 0, 30, 90_000])))
        stars = None if i % 11 == 0 else float(draw.integers(1, 6))
        rows.append((str(i), "busy" if i % 3 else f"b{i % 5}", stars, None if i % 13 == 0 else written, None if i % 17 == 0 else known))
    table = spark.createDataFrame(rows, "review_id string, business_id string, stars float, written_at timestamp, known_at timestamp")
    got = {r.review_id: (r.known_reviews, r.known_avg) for r in rating_seen_when_writing(table).collect()}
    expected = {}
    for i, business, _, written, _ in rows:
        if written:
            known = [r[2] for r in rows if r[1] == business and r[0] != i and r[4] and r[4] < written]
            rated = [stars for stars in known if stars is not None]
            expected[i] = (len(known), sum(rated) / len(rated) if rated else None)
    assert got == expected


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_businesses_listed_twice_match_all_pairs(spark):
    draw, letters = np.random.default_rng(3), "abcdeé1ж"
    names = ["", "a", "ab", "abcd", "abcde", "Bella Vita", "Ресторан Дружба", "the golden spoon and fork", "x" * 60, "long name " * 12]
    rows = []
    for i in range(600):
        name = list(names[i % len(names)])
        for _ in range(int(draw.integers(0, 1 + len(name) // 4 + 1))):
            at = int(draw.integers(0, len(name) + 1))
            name[at:at + int(draw.integers(0, 2))] = draw.choice(list(letters), int(draw.integers(0, 2))).tolist()
        text = "".join(name)
        text = f' "{text.upper()}" !' if i % 3 else text
        spot = (48.0, 11.0) if i % 4 == 0 else (48 + float(draw.uniform(0, 0.006)), 11 + float(draw.uniform(0, 0.006)))
        rows.append((f"b{i:03}", text, *spot))
    odd = [("n1", None, 48.0, 11.0), ("n2", "ab", None, 11.0), ("n3", "?!", 48.0, 11.0)]
    table = spark.createDataFrame(rows + odd, "business_id string, name string, latitude double, longitude double")
    got = {(r.business_id, r.other_id): (r.edits, r.metres) for r in duplicate_businesses(table).collect()}
    keys = ["".join(c for c in r[1].lower() if c.isalnum()) for r in rows]
    expected = {}
    for i, a in enumerate(rows):
        for j in range(i + 1, len(rows)):
            longer = max(len(keys[i]), len(keys[j]))
            if keys[i] and keys[j] and abs(len(keys[i]) - len(keys[j])) <= longer // 5 and _metres(a[2:], rows[j][2:]) <= 300:
                edits = _edits(keys[i], keys[j])
                if edits <= longer // 5:
                    expected[a[0], rows[j][0]] = edits
    assert len(expected) > 500 and {pair: edits for pair, (edits, _) in got.items()} == expected
    place = {r[0]: r[2:] for r in rows}
    assert all(abs(metres - _metres(place[a], place[b])) < 1e-4 for (a, b), (_, metres) in got.items())


def test_names_in_cells_are_not_broadcast(spark, capsys):
    # Each business has dozens of rows on either side of the join, whatever size is estimated for them.
    table = spark.createDataFrame([("a", "Bella", 48.0, 11.0)], "business_id string, name string, latitude double, longitude double")
    duplicate_businesses(table).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
