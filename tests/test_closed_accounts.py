"""Erasing closed accounts: what goes, what stays, and what is published."""

from __future__ import annotations

import glob
from collections import Counter

import pytest

from dinewise.plans import closed_accounts, warehouse
from dinewise.plans.closed_accounts_sql import PURGED_TABLES
from dinewise.sources.tables import Tables

from .oracle import assert_matches, connect, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql_and_nothing_is_left(spark, root, scratch, folder):
    path, database = f"{root}/{folder}", "purged_" + folder.replace(".", "_")
    report = closed_accounts.purge_closed_accounts(spark, path, database, scratch)
    assert_matches(report, connect(path), PURGED_TABLES)

    copies, = glob.glob(f"{scratch}/_purged/run=*")
    raw, purged = Tables(spark, path), Tables(spark, copies)
    accounts = {r.user_id for r in raw.user_accounts.select("user_id").collect()}
    for name in closed_accounts.OWNED:
        expected = Counter(row for row in rows_of_spark(getattr(raw, name).select("user_id")) if row[0] in accounts)
        assert Counter(rows_of_spark(getattr(purged, name).select("user_id"))) == expected
    again = closed_accounts.closed_accounts(
        purged.user_accounts, *[getattr(purged, name) for name in closed_accounts.OWNED]
    )
    assert again.isEmpty()
    assert spark.table(f"{database}.tip_restaurant").join(
        raw.user_accounts, "user_id", "left_anti").isEmpty()
    assert all(spark.catalog.tableExists(f"{database}.{name}") for name in warehouse.WAREHOUSE_TABLES)


def test_friend_lists_lose_closed_ids_only(spark):
    users = spark.createDataFrame([
        ("a", "b, x, c , b"), ("b", "x,y"), ("c", "a ,b,,None"), ("d", None), ("e", "None"), ("f", ""),
    ], "user_id string, friends string")
    tips = spark.createDataFrame([("z",), ("a",), (None,)], "user_id string")
    closed = closed_accounts.closed_accounts(users, tips)
    assert sorted(r.user_id for r in closed.collect()) == ["x", "y", "z"]
    kept = closed_accounts.without_friends(users, closed_accounts.closed_friends(users, closed))
    assert kept.columns == users.columns
    assert dict(map(tuple, kept.collect())) == {
        "a": "b, c, b", "b": "None", "c": "a ,b,,None", "d": None, "e": "None", "f": "",
    }
