"""The published star schema: its keys, its unknown rows and repeated runs."""

from __future__ import annotations

from collections import Counter

import pytest

from dinewise import jobs
from dinewise.plans import star_schema
from dinewise.plans.star_schema_sql import STAR_SCHEMA

from .oracle import assert_matches, connect, rows_of_spark


def published(spark, database):
    names = ["dim_date", "dim_restaurant", "dim_user", "fact_checkin", "fact_review", "fact_tip"]
    return {name: Counter(rows_of_spark(spark.table(f"{database}.{name}"))) for name in names}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_manifest_matches_reference_sql(spark, root, scratch, folder):
    path = f"{root}/{folder}"
    database = "star_" + folder.replace(".", "_")
    got = star_schema.publish_star_schema(spark, path, database, scratch)
    assert_matches(got, connect(path), STAR_SCHEMA)


def test_facts_lead_back_to_their_rows_and_a_second_run_changes_nothing(spark, root, scratch):
    path = f"{root}/odd"
    star_schema.publish_star_schema(spark, path, "star_twice", scratch)
    first = published(spark, "star_twice")
    joined = spark.sql("""
        SELECT r.name, r.business_id, c.weekday, c.hour, c.checkins
        FROM star_twice.fact_checkin c JOIN star_twice.dim_restaurant r USING (restaurant_key)""")
    assert Counter(rows_of_spark(joined)) == Counter(rows_of_spark(jobs.restaurant_checkins(spark, path)))
    tips = spark.sql("""
        SELECT t.text, t.date, t.likes, r.business_id, u.user_id
        FROM star_twice.fact_tip t JOIN star_twice.dim_restaurant r USING (restaurant_key)
        JOIN star_twice.dim_user u USING (user_key)""")
    known = {r.user_id for r in jobs.clean_users(spark, path).select("user_id").collect()}
    expected = Counter(
        (*row[:4], row[4] if row[4] in known else "unknown")
        for row in rows_of_spark(jobs.restaurant_tips(spark, path))
    )
    assert Counter(rows_of_spark(tips)) == expected
    star_schema.publish_star_schema(spark, path, "star_twice", scratch)
    assert published(spark, "star_twice") == first


def test_ids_keep_their_keys_when_others_join(spark):
    before = star_schema.with_keys(spark.createDataFrame([("b",), ("d",)], "id string"), "id", "k")
    assert sorted(map(tuple, before.collect())) == [(1, "b"), (2, "d")]
    later = spark.createDataFrame([("a",), ("c",), ("d",)], "id string")
    after = star_schema.with_keys(later, "id", "k", before)
    assert sorted(map(tuple, after.collect())) == [(2, "d"), (3, "a"), (4, "c")]


def test_calendar_without_valid_dates_has_the_unknown_row_only(spark):
    none = spark.createDataFrame([(0,)], "date_key long")
    assert [r.date_key for r in star_schema.calendar(none, none.limit(0)).collect()] == [0]
    some = spark.createDataFrame([(20200228,), (20200301,)], "date_key long")
    days = sorted(r.date_key for r in star_schema.calendar(none, some).collect())
    assert days == [0, 20200228, 20200229, 20200301]


def test_wrong_keys_are_refused(spark):
    keys = spark.createDataFrame([(1,), (2,)], "restaurant_key long")
    others = {
        "dim_user": spark.createDataFrame([(0,)], "user_key long"),
        "dim_date": spark.createDataFrame([(0,)], "date_key long"),
    }
    star_schema.check_keys({"dim_restaurant": keys, "fact_checkin": keys.union(keys), **others})
    with pytest.raises(ValueError, match="lacks"):
        star_schema.check_keys({"dim_restaurant": keys.where("restaurant_key = 1"), "fact_checkin": keys, **others})
    with pytest.raises(ValueError, match="twice"):
        star_schema.check_keys({"dim_restaurant": keys.union(keys), **others})
