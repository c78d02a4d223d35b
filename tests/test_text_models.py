"""Held-out quality of the text models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dinewise import jobs
from dinewise.operators.text_models import in_parts, is_held_out
from dinewise.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_prediction_beats_the_constant_baseline(spark, root, folder):
    path = f"{root}/{folder}"
    reviews = Tables(spark, path).reviews
    pred = jobs.star_prediction_from_text(spark, path)
    held = reviews.where(is_held_out())
    assert pred.count() == held.count()
    mean = reviews.where(~is_held_out() & F.col("stars").isNotNull() & F.col("text").isNotNull()).agg(
        F.avg("stars")).first()[0]
    rows = held.select("review_id", "stars", "text").distinct().join(pred.distinct(), "review_id")
    stats = rows.where(F.col("stars").isNotNull()).agg(
        F.avg(F.abs(F.col("predicted_stars") - F.col("stars"))).alias("mae"),
        F.avg(F.abs(F.lit(mean) - F.col("stars"))).alias("base"),
        F.min("predicted_stars").alias("lo"), F.max("predicted_stars").alias("hi"),
    ).first()
    assert stats.mae <= 0.8 * stats.base, (stats.mae, stats.base)
    assert 1.0 <= stats.lo and stats.hi <= 5.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_classifier_accuracy(spark, root, folder):
    out = jobs.text_sentiment_classifier(spark, f"{root}/{folder}")
    s = out.agg(
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("acc"),
        F.avg("label").alias("pos"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    majority = max(s.pos, 1 - s.pos)
    assert s.n > 0
    assert s.acc >= 0.85 and s.acc >= majority + 0.05, (s.acc, majority)


def test_tasks_keep_a_bounded_number_of_reviews(spark):
    reviews = spark.range(0, 1000, 1, 1)
    parts = in_parts(reviews, rows=100)
    assert parts.rdd.getNumPartitions() == 10 and parts.count() == 1000
    assert in_parts(reviews, rows=1000).rdd.getNumPartitions() == 1
