"""Physical plan shapes: pushdown, pruning, bounded top-k and single passes."""

from __future__ import annotations

import tempfile

import pytest

from dinewise import jobs
from dinewise.plans import warehouse
from dinewise.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_restaurant_filter_reaches_the_scan(spark, root):
    plan = _plan(jobs.restaurants(spark, f"{root}/sf0.01"))
    assert "PushedFilters: [Or(" in plan and "StringContains(categories,Pizza)" in plan


def test_review_counts_do_not_read_review_text(spark, root):
    plan = _plan(jobs.reviews_per_year(spark, f"{root}/sf0.01"))
    scans = [line for line in plan.splitlines() if "reviews.parquet" in line]
    assert scans and all("text:" not in line for line in scans)


def test_city_rankings_limit_rows_before_the_shuffle(spark, root):
    for job in (jobs.top_per_city, jobs.bottom_per_city):
        df = job(spark, f"{root}/sf0.01")
        assert "WindowGroupLimit" in _plan(df)


def test_elite_split_is_one_aggregate(spark, root):
    df = jobs.elite_split(spark, f"{root}/sf0.01")
    assert _optimized(df).count("Aggregate [") == 1
    assert _plan(df).count("user_accounts.parquet") == 1


def test_lexicon_is_broadcast(spark, root):
    plan = _plan(jobs.sentiment_labels(spark, f"{root}/sf0.01"))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_cleaners_do_not_shuffle(spark, root):
    for job in (jobs.clean_business, jobs.clean_users, jobs.clean_attributes, jobs.split_hours):
        assert "Exchange" not in _plan(job(spark, f"{root}/sf0.01"))


@pytest.fixture(scope="module")
def many_files(spark, root):
    """The tables with facts in many files, so that a shuffled key has several map outputs to split."""
    folder = tempfile.mkdtemp(prefix="dinewise-test-")
    t = Tables(spark, f"{root}/sf0.01")
    for name in ["business", "reviews", "tips", "checkins", "sentiment_lexicon"]:
        facts = getattr(t, name)
        parts = 16 if name in ("reviews", "tips", "checkins") else 1
        facts.repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return folder


SKEWED = {
    # No broadcasts, and partitions small enough for these tables to count as skewed.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.05",
    "spark.sql.files.openCostInBytes": "128m",
}


@pytest.mark.parametrize("job", [
    jobs.reviews_per_year, jobs.cuisine_rating_trend, jobs.rolling_rating, jobs.approx_distinct_reviewers,
    jobs.rating_consistency, jobs.peak_checkin_slot, jobs.restaurant_sentiment, jobs.restaurant_performance,
    jobs.sentiment_trend, jobs.tip_sentiment,
], ids=lambda job: job.__name__)
def test_a_popular_restaurant_is_split_over_tasks(spark, many_files, job):
    before = {k: spark.conf.get(k, None) for k in SKEWED}
    for k, v in SKEWED.items():
        spark.conf.set(k, v)
    try:
        df = job(spark, many_files)
        df.collect()
        assert "skew=true" in _plan(df)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_published_tables_join_by_business_without_a_shuffle(spark, root, scratch, monkeypatch):
    monkeypatch.setattr(warehouse, "BUSINESSES_PER_BUCKET", 10)
    path = f"{root}/sf0.001"
    warehouse.build_warehouse(spark, path, "wh_buckets", scratch)
    assert warehouse.buckets_of(spark, "wh_buckets.business") > 1
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        names = spark.table("wh_buckets.business_restaurant").select("business_id", "cuisine")
        joined = names.join(spark.table("wh_buckets.checkin_restaurant"), "business_id").groupBy("business_id").count()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        found = {r.business_id: r["count"] for r in joined.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    rows = jobs.restaurant_checkins(spark, path).groupBy("business_id").count()
    assert found == {r.business_id: r["count"] for r in rows.collect()}
    # Another number of buckets replaces the tables too.
    monkeypatch.setattr(warehouse, "BUSINESSES_PER_BUCKET", 250_000)
    warehouse.build_warehouse(spark, path, "wh_buckets", scratch)
    assert warehouse.buckets_of(spark, "wh_buckets.business") == 1
    assert spark.table("wh_buckets.business").count() == jobs.clean_business(spark, path).count()
