"""Friendship graph jobs against brute-force union-find and power iteration."""

from __future__ import annotations

import numpy as np
import pytest

from dinewise.operators import graph
from dinewise.sources.tables import Tables


def _pieces(friends):
    if friends is None:
        return []
    return [p.strip() for p in friends.split(",") if p.strip() not in ("", "None")]


def _edges(users):
    ids = {u.user_id for u in users}
    out = {}
    for u in users:
        out[u.user_id] = sorted({p for p in _pieces(u.friends) if p in ids and p != u.user_id})
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, root, folder):
    users = Tables(spark, f"{root}/{folder}").user_accounts
    rows = users.select("user_id", "friends").collect()
    parent = {u.user_id: u.user_id for u in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, vs in _edges(rows).items():
        for v in vs:
            a, b = find(u), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for u in parent:
        members.setdefault(find(u), []).append(u)
    expected = {}
    for group in members.values():
        lo = min(group, key=lambda s: s.encode())
        for u in group:
            expected[u] = (lo, len(group))
    got = {r.user_id: (r.component_id, r.component_size) for r in graph.friend_components(users).collect()}
    assert got == expected


def test_link_rank_matches_power_iteration(spark, root):
    users = Tables(spark, f"{root}/odd").user_accounts
    rows = users.select("user_id", "friends").collect()
    ids = sorted(u.user_id for u in rows)
    index = {u: i for i, u in enumerate(ids)}
    n = len(ids)
    edges = _edges(rows)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.zeros(n)
        dangling = 0.0
        for u, vs in edges.items():
            if vs:
                for v in vs:
                    new[index[v]] += r[index[u]] / len(vs)
            else:
                dangling += r[index[u]]
        new = 0.15 / n + 0.85 * (new + dangling / n)
        done = np.abs(new - r).sum() < 1e-14
        r = new
        if done:
            break
    got = {row.user_id: row.rank_score for row in graph.link_rank(users).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for u in ids:
        assert abs(got[u] - r[index[u]]) < 1e-9


def test_long_chain_is_one_component(spark):
    chain = spark.range(450).selectExpr("id AS src", "id + 1 AS dst")
    ids = spark.range(452)
    got = {r.id: (r.component_id, r.component_size) for r in graph.components(ids, chain).collect()}
    assert got == {i: (0, 451) for i in range(451)} | {451: (451, 1)}


def test_star_and_repeated_edges(spark):
    edges = spark.createDataFrame([(9, i) for i in range(1, 9)] * 2 + [(7, 7), (20, 30)], "src long, dst long")
    got = {r.id: r.component_id for r in graph.component_roots(edges).collect()}
    assert got == {i: 1 for i in range(2, 10)} | {30: 20}


def test_link_rank_raises_when_it_does_not_converge(spark, root):
    users = Tables(spark, f"{root}/odd").user_accounts
    with pytest.raises(RuntimeError, match="rounds"):
        graph.link_rank(users, max_rounds=1)


def test_rounds_leave_persisted_links_in_place(spark, capsys):
    users = spark.createDataFrame([("a", "b, c"), ("b", "a"), ("c", None)], "user_id string, friends string")
    ids = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "id string, v long")
    links = graph.friend_lists(users, ids).persist()
    assert {(r.v, *sorted(r.friends)) for r in links.collect()} == {(0, 1, 2), (1, 0)}
    received = graph.inflow(links, ids.selectExpr("v", "1.0D AS r").hint("merge"))
    received.explain()
    above = capsys.readouterr().out.split("InMemoryTableScan")[0]
    assert "SortMergeJoin" in above and "Exchange" not in above.split("SortMergeJoin")[1]
    assert {r.v: r.inflow for r in received.collect()} == {0: 1.0, 1: 0.5, 2: 0.5}
    links.unpersist()
