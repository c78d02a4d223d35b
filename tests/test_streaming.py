"""Streaming jobs end with the same tables as their batch counterparts."""

from __future__ import annotations

import os
import time
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dinewise import jobs
from dinewise.sources.tables import Tables, read_table
from dinewise.streaming import reviews as S

from .oracle import rows_of_spark


def feed(spark, folder, table, out, parts=4):
    df = read_table(spark, folder, table).withColumn("_i", F.monotonically_increasing_id())
    df.repartitionByRange(parts, "_i").drop("_i").write.parquet(out)
    return out


def bag(df):
    return Counter(rows_of_spark(df))


def test_landing_holds_every_row_once(spark, root, scratch):
    path = f"{root}/odd"
    src = feed(spark, path, "reviews", f"{scratch}/feed")
    S.land_reviews(S.read_stream(spark, src, "reviews", 1), f"{scratch}/land", f"{scratch}/ck").awaitTermination()
    # A restart on the same input lands nothing twice.
    S.land_reviews(S.read_stream(spark, src, "reviews", 1), f"{scratch}/land", f"{scratch}/ck").awaitTermination()
    assert bag(spark.read.parquet(f"{scratch}/land")) == bag(Tables(spark, path).reviews)


def test_current_reviews_equal_the_batch_upsert(spark, root, scratch):
    path = f"{root}/odd"
    src = feed(spark, path, "reviews", f"{scratch}/feed")
    S.maintain_current_reviews(
        S.read_stream(spark, src, "reviews", 1), f"{scratch}/cur", f"{scratch}/ck"
    ).awaitTermination()
    assert bag(S.read_current_reviews(spark, f"{scratch}/cur")) == bag(jobs.reviews_upsert(spark, path))


def test_labels_and_restart_equal_the_batch_labels(spark, root, scratch):
    path = f"{root}/odd"
    src = feed(spark, path, "reviews", f"{scratch}/feed", parts=5)
    lex = Tables(spark, path).sentiment_lexicon
    out, ck = f"{scratch}/labels", f"{scratch}/ck"
    first = S.label_reviews(S.read_stream(spark, src, "reviews", 1), lex, out, ck,
                            trigger={"processingTime": "0 seconds"})
    while first.isActive and (first.lastProgress is None or first.lastProgress["batchId"] < 1):
        time.sleep(0.2)
    first.stop()
    # Made-up partial output of the batch that was being written when the job
    # stopped: the first batch id without a commit record.
    commits = os.path.join(ck, "commits")
    pending = max([int(n) for n in os.listdir(commits) if n.isdigit()], default=-1) + 1
    spark.read.parquet(out).limit(3).write.mode("overwrite").parquet(f"{out}/batch={pending}")
    S.label_reviews(S.read_stream(spark, src, "reviews", 1), lex, out, ck).awaitTermination()
    assert bag(S.read_labels(spark, out)) == bag(jobs.review_sentiment(spark, path))


def test_stream_aggregates_equal_batch_reports(spark, root, scratch):
    path = f"{root}/odd"
    rest = jobs.restaurants(spark, path)
    rv = feed(spark, path, "reviews", f"{scratch}/rv")
    ck = feed(spark, path, "checkins", f"{scratch}/ckins")
    S.maintain_reviews_per_year(S.read_stream(spark, rv, "reviews", 1), rest, f"{scratch}/a", f"{scratch}/c1").awaitTermination()
    S.maintain_checkin_totals(S.read_stream(spark, ck, "checkins", 1), rest, f"{scratch}/b", f"{scratch}/c2").awaitTermination()
    S.maintain_restaurant_rating(S.read_stream(spark, rv, "reviews", 1), rest, f"{scratch}/c", f"{scratch}/c3").awaitTermination()
    per_year = S.read_latest(spark, f"{scratch}/a", ["business_id", "name", "year"]).select("business_id", "name", "year", "total_count")
    assert bag(per_year) == bag(jobs.reviews_per_year(spark, path))
    totals = S.read_latest(spark, f"{scratch}/b", ["weekday", "hour"]).select("weekday", "hour", "total_checkins", "rows")
    assert bag(totals) == bag(jobs.checkin_distribution(spark, path))
    rating = S.read_latest(spark, f"{scratch}/c", ["business_id"]).select("business_id", "reviews", "avg_stars")
    expected = jobs.restaurant_performance(spark, path).where("reviews > 0").select(
        "business_id", "reviews", F.col("avg_review_stars").alias("avg_stars"))
    assert bag(rating) == bag(expected)


def test_monthly_volume_drops_reviews_after_the_lateness_allowance(spark, scratch):
    cols = "review_id string, user_id string, business_id string, stars float, date string, " \
           "text string, useful int, funny int, cool int"
    # Made-up feed: two batches of May/June 2019 reviews, then a review of
    # January 2015 that arrives far too late, then one of July 2019.
    batches = [
        [("r1", "u", "b", 5.0, "2019-05-03 10:00:00", "t", 0, 0, 0),
         ("r2", "u", "b", 4.0, "2019-05-20", "t", 0, 0, 0)],
        [("r3", "u", "b", 3.0, "2019-06-01 09:00:00", "t", 0, 0, 0),
         ("r4", "u", "b", 3.0, "not a date", "t", 0, 0, 0)],
        [("r5", "u", "b", 1.0, "2015-01-05 12:00:00", "t", 0, 0, 0)],
        [("r6", "u", "b", 2.0, "2019-07-09 12:00:00", "t", 0, 0, 0),
         ("r7", "u", "b", 2.0, "2019-09-09 12:00:00", "t", 0, 0, 0)],
    ]
    src = f"{scratch}/feed"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, cols).coalesce(1).write.mode("append").parquet(src)
        time.sleep(1.1)
    S.monthly_volume(S.read_stream(spark, src, "reviews", 1), f"{scratch}/m", f"{scratch}/ck").awaitTermination()
    got = {r.month.strftime("%Y-%m"): r.reviews for r in spark.read.parquet(f"{scratch}/m").collect()}
    assert got.get("2019-05") == 2
    assert got.get("2019-06") == 1
    assert "2015-01" not in got


def test_a_failed_batch_loses_nothing(spark, scratch):
    def batch(*rows):
        return spark.createDataFrame(rows, "key string, n long")

    def table():
        return {r.key: r.n for r in S.read_latest(spark, f"{scratch}/t", ["key"]).collect()}

    S.write_batch(batch(("a", 1), ("b", 1), (None, 1)), f"{scratch}/t", 0)
    broken = batch(("a", 2)).selectExpr("key", "n + CAST(raise_error('stopped') AS long) AS n")
    with pytest.raises(Exception, match="stopped"):
        S.write_batch(broken, f"{scratch}/t", 1)
    assert table() == {"a": 1, "b": 1, None: 1}
    for _ in range(2):  # a replay changes nothing
        S.write_batch(batch(("a", 2), ("c", 2)), f"{scratch}/t", 1)
        assert table() == {"a": 2, "b": 1, "c": 2, None: 1}


def test_bursts_do_not_depend_on_the_order_of_arrival(spark, scratch):
    # Made-up reviews: hours after the start, of which some arrive in a later file than their neighbours.
    hours = [0, 23, 47, 71, 80, 104.5, 300, 320, 343.99, 500, 900, 924, 947.99]
    start = datetime(2019, 3, 1)
    rows = [(f"r{i}", "u", b, None if i in (9, 10) else float(i % 5 + 1), str(start + timedelta(hours=h)), "2020-01-01 00:00:00")
            for b in ("b1", "b2") for i, h in enumerate(hours)]
    rows += [("d", "u", "b1", 2.0, "2019-06-01", "2020-01-01 00:00:00"), ("e", "u", "b1", 2.0, "2019-06-01 23:59:59", "2020-01-01 00:00:00")]
    odd = [("x", "u", "b1", 1.0, "n/a", "2020-01-01 00:00:00"), ("y", "u", "shop", 1.0, str(start), "2020-01-01 00:00:00"),
           ("z", "u", None, 1.0, str(start), "2020-01-01 00:00:00")]
    schema = "review_id string, user_id string, business_id string, stars float, date string, received_at string"
    for part in range(3):
        spark.createDataFrame((rows + odd)[part::3], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    places = spark.createDataFrame([("b1",), ("b2",)], "business_id string")
    for _ in range(2):  # a restart changes nothing
        stream = S.read_stream(spark, f"{scratch}/feed", "app_reviews", 1)
        S.maintain_review_bursts(stream, places, f"{scratch}/runs", f"{scratch}/ck").awaitTermination()
        got = {tuple(r) for r in S.read_review_bursts(spark, f"{scratch}/runs").collect()}
        expected = set()
        for b in ("b1", "b2"):
            dated = sorted((datetime.fromisoformat(r[4]), r[3]) for r in rows if r[2] == b and r[3] is not None)
            dated += [(datetime.fromisoformat(r[4]), None) for r in rows if r[2] == b and r[3] is None]
            runs = []
            for at, stars in sorted(dated, key=lambda x: x[0]):
                if not runs or at - runs[-1][-1][0] >= timedelta(days=1):
                    runs.append([])
                runs[-1].append((at, stars))
            for run in runs:
                rated = [stars for _, stars in run if stars is not None]
                if len(run) > 1:
                    expected.add((b, str(run[0][0]), str(run[-1][0]), len(run), sum(rated) / len(rated) if rated else None))
        assert got == expected


def test_a_batch_of_one_file_is_scored_by_several_tasks(spark, root, scratch, monkeypatch):
    path, tasks, score = f"{root}/odd", [], S.sentiment.review_sentiment

    def counted(rows, lexicon):
        tasks.append(rows.rdd.getNumPartitions())
        return score(rows, lexicon)

    monkeypatch.setattr(S.sentiment, "review_sentiment", counted)
    src = feed(spark, path, "reviews", f"{scratch}/feed", parts=1)
    stream = S.read_stream(spark, src, "reviews", 1)
    S.label_reviews(stream, Tables(spark, path).sentiment_lexicon, f"{scratch}/labels", f"{scratch}/ck").awaitTermination()
    assert tasks and min(tasks) >= spark.sparkContext.defaultParallelism
