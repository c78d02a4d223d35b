"""Attribute combinations against a count of every possible set."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from dinewise import jobs, rules
from dinewise.operators.attribute_sets import attribute_combinations


def test_sets_match_a_count_of_all_subsets(spark):
    draw = np.random.default_rng(6)
    names = rules.KEPT_ATTRIBUTES[:5]
    values = ["True", "False", "u'free'", "'free'", "''", "", None, "it's"]
    rows = [tuple(values[i] for i in draw.choice(len(values), 5, p=[0.3, 0.1, 0.2, 0.2, 0.05, 0.05, 0.05, 0.05])) for _ in range(230)]
    table = spark.createDataFrame(rows, ", ".join(f"`{name}` string" for name in names))
    table = table.selectExpr("*", *[f"CAST(NULL AS string) AS `{name}`" for name in rules.KEPT_ATTRIBUTES[5:]])
    plain = {"u'free'": "free", "'free'": "free", "''": ""}
    offers = [{f"{k}={plain.get(v, v)}" for k, v in zip(names, row, strict=True) if v and plain.get(v, v) not in ("", "False")} for row in rows]
    items = sorted(set().union(*offers))
    counts = {s: sum(set(s) <= own for own in offers) for size in range(1, 6) for s in combinations(items, size)}
    expected = {s: n for s, n in counts.items() if len(s) > 1 and n >= 12}
    got = attribute_combinations(table).collect()
    assert {tuple(r["items"]): r.restaurants for r in got} == expected and len(got) == len(expected)
    for r in got:
        chance = np.prod([counts[item,] / 230 for item in r["items"]])
        assert r.share == r.restaurants / 230 and r.lift == pytest.approx(r.share / chance)
    assert attribute_combinations(table.where("false")).count() == 0


def test_subsets_of_sets_are_listed_too(spark, root):
    got = {tuple(r["items"]): r.restaurants for r in jobs.attribute_combinations(spark, f"{root}/odd").collect()}
    for items, restaurants in got.items():
        assert all(got[s] >= restaurants for s in combinations(items, len(items) - 1) if len(s) > 1)
