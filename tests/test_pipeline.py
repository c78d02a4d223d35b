"""The warehouse job, its restart, landing, validation, CSV export and the review upsert."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dinewise import jobs
from dinewise.operators import upsert
from dinewise.plans import deliveries, warehouse
from dinewise.sources.files import load_validated_sources, read_csv_exact, stage_raw_tables, write_csv
from dinewise.sources.tables import RAW_TABLES, Tables

from .oracle import connect, rows_of_spark


def bag(rows):
    return Counter(rows)


def _manifest(df):
    return dict((r.table_name, r.row_count) for r in df.collect())


def test_build_warehouse_publishes_fifteen_tables_and_reruns(spark, root, scratch):
    path = f"{root}/sf0.001"
    first = _manifest(warehouse.build_warehouse(spark, path, "wh_build", f"{scratch}/tables"))
    assert list(first) == warehouse.WAREHOUSE_TABLES
    assert first["top_per_city"] == jobs.top_per_city(spark, path).count()
    assert first["nlp_review"] == jobs.restaurant_sentiment(spark, path).count()
    before = bag(rows_of_spark(spark.table("wh_build.rating_per_year")))
    again = _manifest(warehouse.build_warehouse(spark, path, "wh_build", f"{scratch}/tables"))
    assert again == first
    assert bag(rows_of_spark(spark.table("wh_build.rating_per_year"))) == before
    assert bag(rows_of_spark(spark.table("wh_build.business"))) == bag(
        rows_of_spark(jobs.clean_business(spark, path))
    )


def test_restart_after_a_partial_run_gives_the_same_tables(spark, root, scratch):
    path = f"{root}/sf0.001"
    loc = f"{scratch}/tables"
    t = Tables(spark, path)
    builders = warehouse.table_builders(t, lambda: jobs.review_sentiment(spark, path))
    fp = warehouse.input_fingerprint(t)
    # A stopped run: three tables published, one half-written folder left behind.
    spark.sql("CREATE DATABASE IF NOT EXISTS wh_restart")
    for name in ["business", "top_per_city", "users_per_year"]:
        warehouse.publish(spark, builders[name](), f"wh_restart.{name}", f"{loc}/{name}/run={fp}-1")
    builders["rating_per_year"]().limit(3).write.parquet(f"{loc}/rating_per_year/run={fp}-1")
    manifest = _manifest(warehouse.warehouse_restart(spark, path, "wh_restart", loc))
    clean_run = _manifest(warehouse.build_warehouse(spark, path, "wh_clean", f"{scratch}/clean"))
    assert manifest == clean_run
    for name in warehouse.WAREHOUSE_TABLES:
        assert bag(rows_of_spark(spark.table(f"wh_restart.{name}"))) == bag(
            rows_of_spark(spark.table(f"wh_clean.{name}"))
        ), name


def test_stage_raw_tables_keeps_rows_and_text(spark, root, scratch):
    path = f"{root}/odd"
    t = Tables(spark, path)
    out = _manifest(stage_raw_tables(spark, {n: getattr(t, n) for n in RAW_TABLES}, f"{scratch}/land"))
    con = connect(path)
    for name, canonical in [("reviews", "review"), ("user_accounts", "user"), ("business", "business")]:
        assert out[canonical] == con.execute(f"SELECT count(*) FROM {name}").fetchall()[0][0]
    landed = spark.read.parquet(f"{scratch}/land/review")
    assert all(f.dataType.simpleString() == "string" for f in landed.schema.fields)
    # integers stay integers and nulls stay null
    votes = landed.where(F.col("useful").isNotNull()).select("useful").limit(50).collect()
    assert all("." not in r.useful for r in votes)
    assert landed.where(F.col("business_id").isNull()).count() == t.reviews.where(
        F.col("business_id").isNull()).count()
    again = _manifest(stage_raw_tables(spark, {n: getattr(t, n) for n in RAW_TABLES}, f"{scratch}/land"))
    assert again == out


def test_load_validated_sources_splits_rows(spark, root, scratch):
    path = f"{root}/odd"
    out = {r.table_name: r for r in load_validated_sources(spark, path, f"{scratch}/valid").collect()}
    con = connect(path)
    for name in RAW_TABLES:
        r = out[name]
        assert r.rows_read == con.execute(f"SELECT count(*) FROM {name}").fetchall()[0][0]
        assert r.rows_accepted + r.rows_quarantined == r.rows_read
    q = spark.read.parquet(f"{scratch}/valid/reviews").where("status = 'quarantined'")
    assert q.where(F.col("reason").isNull()).count() == 0
    assert out["reviews"].rows_quarantined == q.count()


def test_csv_export_round_trips_awkward_text(spark, scratch):
    # Made-up rows with commas, quotes, line breaks, spaces, empty and null text.
    rows = [("a,b", 1, 1.5), ('say "hi"', 2, None), ("two\nlines", None, 2.0), ("  padded  ", 4, 0.0),
            ("", 5, 1.0), (None, 6, 3.0)]
    df = spark.createDataFrame(rows, "name string, n int, x double")
    write_csv(df, f"{scratch}/csv")
    back = read_csv_exact(spark, f"{scratch}/csv", df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_export_report_csv_counts_rows(spark, root, scratch):
    path = f"{root}/sf0.001"
    tables = {"top_per_city": jobs.top_per_city(spark, path), "elite_split": jobs.elite_split(spark, path)}
    out = _manifest(warehouse.export_report_csv(spark, tables, f"{scratch}/exp"))
    assert out == {"top_per_city": tables["top_per_city"].count(), "elite_split": 1}
    assert os.path.isdir(f"{scratch}/exp/top_per_city")


def _brute_latest(rows):
    import datetime as dt

    def ts(d):
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
            try:
                if d is not None and len(d) == (19 if " " in fmt else 10):
                    return dt.datetime.strptime(d, fmt)
            except ValueError:
                pass
        return None

    def key(r):
        parts = [ts(r.date), r.stars, r.text, r.useful, r.funny, r.cool, r.date, r.user_id, r.business_id]
        return tuple((v is not None, v if v is not None else 0) for v in parts)

    best = {}
    for r in rows:
        if r.review_id not in best or key(r) > key(best[r.review_id]):
            best[r.review_id] = r
    return best


@pytest.mark.parametrize("folder", ["odd"])
def test_reviews_upsert_matches_brute_force_and_batches(spark, root, scratch, folder):
    reviews = Tables(spark, f"{root}/{folder}").reviews
    expected = _brute_latest(reviews.collect())
    got = {r.review_id: r for r in upsert.latest_versions(reviews).collect()}
    assert got.keys() == expected.keys()
    for k in expected:
        assert tuple(got[k]) == tuple(expected[k]), k
    # Applying the feed in three batches, then one batch again, gives the same table.
    parts = reviews.randomSplit([1.0, 1.0, 1.0], seed=7)
    table = f"{scratch}/current"
    for i, part in enumerate(parts + [parts[1]]):
        upsert.merge_into(part, table, i)
    upsert.merge_into(parts[2], table, 2)
    upsert.compact(spark, table, f"{scratch}/compacted")
    for folder in (table, f"{scratch}/compacted"):
        merged = {r.review_id: tuple(r) for r in upsert.read_current(spark, folder).collect()}
        assert merged == {k: tuple(v) for k, v in expected.items()}


def test_warehouse_from_reordered_csv_equals_the_one_from_raw_tables(spark, root, scratch):
    path = f"{root}/odd"
    t = Tables(spark, path)
    for name, table in [
        ("Business", t.business), ("Review", t.reviews), ("User", t.user_accounts), ("Checkin", t.checkins),
        ("Tip", t.tips), ("Business_attribute", t.business_attributes), ("Business_hours", t.opening_hours),
    ]:
        write_csv(table.select(*sorted(table.columns)), f"{scratch}/exports/{name}.csv")
    report = warehouse.warehouse_from_csv(
        spark, f"{scratch}/exports", t.sentiment_lexicon, "wh_csv", f"{scratch}/csv_tables"
    )
    warehouse.build_warehouse(spark, path, "wh_raw", f"{scratch}/raw_tables")
    for r in report.collect():
        ours, theirs = spark.table(f"wh_csv.{r.table_name}"), spark.table(f"wh_raw.{r.table_name}")
        assert ours.dtypes == theirs.dtypes
        rows = rows_of_spark(ours)
        assert bag(rows) == bag(rows_of_spark(theirs)), r.table_name
        assert (r.row_count, r.null_values) == (len(rows), sum(v is None for row in rows for v in row))


def test_replaced_input_and_changed_columns_are_published(spark, root, scratch):
    users = Tables(spark, f"{root}/odd").user_accounts
    users.write.parquet(f"{scratch}/in/user_accounts.parquet")
    t = Tables(spark, f"{scratch}/in")
    before = warehouse.input_fingerprint(t, ["user_accounts"])
    assert warehouse.input_fingerprint(t, ["user_accounts"]) == before
    users.limit(3).write.mode("overwrite").parquet(f"{scratch}/in/user_accounts.parquet")
    assert warehouse.input_fingerprint(t, ["user_accounts"]) != before
    spark.sql("CREATE DATABASE IF NOT EXISTS wh_columns")
    for i, df in enumerate([spark.range(2), spark.range(3), spark.range(4).selectExpr("id", "'x' AS extra")]):
        warehouse.publish(spark, df, "wh_columns.t", f"{scratch}/t/run={i}")
        assert spark.table("wh_columns.t").columns == df.columns
        assert spark.table("wh_columns.t").count() == df.count()


def test_refresh_publishes_late_rows_and_reports_them(spark, root, scratch):
    t = Tables(spark, f"{root}/odd")
    for name in [*RAW_TABLES, "sentiment_lexicon"]:
        rows = getattr(t, name)
        if name in ("reviews", "tips"):
            rows = rows.where("date < '2018' OR date IS NULL")
        rows.write.parquet(f"{scratch}/before/{name}.parquet")
    old = _manifest(warehouse.build_warehouse(spark, f"{scratch}/before", "wh_refresh", f"{scratch}/t"))
    kept = warehouse.location_of(spark, "wh_refresh.business")
    report = warehouse.warehouse_refresh(spark, f"{root}/odd", "wh_refresh", f"{scratch}/t").collect()
    assert warehouse.location_of(spark, "wh_refresh.business") == kept
    warehouse.build_warehouse(spark, f"{root}/odd", "wh_whole", f"{scratch}/whole")
    for r in report:
        assert old[r.table_name] + r.rows_added - r.rows_removed == r.row_count
        assert bag(rows_of_spark(spark.table(f"wh_refresh.{r.table_name}"))) == bag(
            rows_of_spark(spark.table(f"wh_whole.{r.table_name}"))), r.table_name
    assert {r.table_name for r in report if r.rows_added} >= {"tip_restaurant", "nlp_review", "elite_split"}
    again = warehouse.warehouse_refresh(spark, f"{root}/odd", "wh_refresh", f"{scratch}/t").collect()
    assert not any(r.rows_added or r.rows_removed for r in again)


def test_late_rows_reach_each_table_once(spark, root, scratch, monkeypatch):
    t = Tables(spark, f"{root}/odd")
    periods = {"before": "date < '2016' OR date IS NULL", "first": "date >= '2016' AND date < '2018'", "second": "date >= '2018'"}
    for period, rows in periods.items():
        for name in ("reviews", "tips"):
            getattr(t, name).where(rows).write.parquet(f"{scratch}/{period}/{name}.parquet")
    for name in {*RAW_TABLES, "sentiment_lexicon"} - {"reviews", "tips"}:
        getattr(t, name).write.parquet(f"{scratch}/before/{name}.parquet")
    old = _manifest(warehouse.build_warehouse(spark, f"{scratch}/before", "wh_late", f"{scratch}/t"))
    kept = warehouse.location_of(spark, "wh_late.business")

    def merge(period):
        return deliveries.merge_late_rows(spark, f"{scratch}/before", f"{scratch}/{period}", "wh_late").collect()

    for r in merge("first"):
        assert old[r.table_name] + r.rows_added - r.rows_removed == r.row_count
    switch = warehouse.switch_table

    def stops(spark, df, qualified, path):
        if qualified.endswith("rating_per_year"):
            raise RuntimeError("stopped")
        switch(spark, df, qualified, path)

    monkeypatch.setattr(warehouse, "switch_table", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        merge("second")
    monkeypatch.setattr(warehouse, "switch_table", switch)
    assert {r.table_name for r in merge("second") if r.rows_added} == {"rating_per_year", "elite_split"}
    for period in ("second", "first"):  # delivered again
        assert not any(r.rows_added or r.rows_removed for r in merge(period))
    assert warehouse.location_of(spark, "wh_late.business") == kept
    warehouse.build_warehouse(spark, f"{root}/odd", "wh_at_once", f"{scratch}/whole")
    for name in warehouse.WAREHOUSE_TABLES:
        assert bag(rows_of_spark(spark.table(f"wh_late.{name}"))) == bag(
            rows_of_spark(spark.table(f"wh_at_once.{name}"))), name
