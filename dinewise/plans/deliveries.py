"""Late reviews and tips merged into the published warehouse tables.

Only the late rows are cleaned, labelled and joined.  Rows are added to the
tables that list them, and counts and sums to the reports; the raw reviews and
tips delivered earlier aren't read again.

A changed table gets a new version folder, which one ``SET LOCATION`` publishes.
What the next delivery needs to know about a version, the sums behind its means
and the deliveries it holds, lies in a folder named after that version.  So
rows, sums and deliveries switch together, and a delivery that broke off or is
repeated reaches each table once.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewise.operators import classify, clean, marts, reports, sentiment
from dinewise.plans import warehouse
from dinewise.plans.grouping import aggregate_by
from dinewise.plans.sizing import spread
from dinewise.sources.tables import Tables, with_row_key

# How the names of version folders made by a delivery begin.
DELIVERED = "run=late-"


def delivery_id(*tables: DataFrame) -> str:
    """Digest of the rows of ``tables``; their order and their files don't matter."""
    digests = [
        tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))).first())
        for rows in tables
    ]
    return hashlib.sha1(str(digests).encode()).hexdigest()[:16]


def _received(spark: SparkSession, current: str) -> DataFrame:
    """``delivery`` for each delivery that the version in ``current`` holds."""
    if current.rsplit("/", 1)[1].startswith(DELIVERED):
        return spark.read.parquet(warehouse.beside(current, "deliveries"))
    return spark.createDataFrame([], "delivery string")


def merge_late_rows(
    spark: SparkSession, root: str, late_root: str, database: str = warehouse.DEFAULT_DATABASE
) -> DataFrame:
    """Add the ``reviews`` and ``tips`` in ``late_root`` to the tables that ``build_warehouse`` published.

    ``root`` holds the other raw tables, unchanged since then (use
    ``warehouse_refresh`` where they changed).  Returns ``table_name, row_count,
    rows_added, rows_removed`` for all fifteen tables; a changed row is one
    removed and one added.  A delivery is known by its rows: merging equal rows
    again changes nothing.
    """
    t, late = Tables(spark, root), Tables(spark, late_root)
    delivery = delivery_id(late.reviews, late.tips)
    restaurants = classify.restaurants(clean.clean_business(t.business))
    reviews = marts.restaurant_reviews(restaurants, late.reviews)
    version = f"{DELIVERED}{delivery}-{int(time.time() * 1000)}"

    def listed(rows: DataFrame):
        return lambda old, current, path: old.unionByName(rows)

    def counted(old: DataFrame, current: str, path: str) -> DataFrame:
        keys = ["business_id", "name", "year"]
        both = old.unionByName(reports.reviews_per_year(reviews))
        return aggregate_by(both, keys, F.sum("total_count").alias("total_count"))

    def rated(old: DataFrame, current: str, path: str) -> DataFrame:
        sums = spark.read.parquet(warehouse.beside(current, "sums")).unionByName(reports.rating_sums(reviews))
        reports.merged_rating_sums(sums).write.parquet(warehouse.beside(path, "sums"))
        return reports.rating_from_sums(spark.read.parquet(warehouse.beside(path, "sums")))

    def split(old: DataFrame, current: str, path: str) -> DataFrame:
        new = reports.elite_split(marts.restaurant_reviewers(clean.clean_users(t.user_accounts), reviews))
        return old.unionByName(new).agg(*[F.sum(c).alias(c) for c in old.columns])

    labels = sentiment.review_sentiment(spread(with_row_key(late.reviews)), t.sentiment_lexicon)
    merges = {
        "tip_restaurant": listed(marts.restaurant_tips(restaurants, clean.clean_tips(late.tips))),
        "nlp_review": listed(marts.restaurant_sentiment(restaurants, labels)),
        "review_restaurant_counts": counted,
        "rating_per_year": rated,
        "elite_split": split,
    }
    out = []
    for name in warehouse.WAREHOUSE_TABLES:
        qualified = f"{database}.{name}"
        old, added, removed = spark.table(qualified), 0, 0
        current = warehouse.location_of(spark, qualified)
        if name in merges and _received(spark, current).where(F.col("delivery") == delivery).isEmpty():
            path = f"{current.rsplit('/', 1)[0]}/{version}"
            merges[name](old, current, path).write.parquet(path)
            new = spark.read.parquet(path)
            if name in ("tip_restaurant", "nlp_review"):
                added = new.count() - old.count()
            else:
                added, removed = warehouse.row_changes(old, new)
            # Sums can change where no rounded mean does.
            if added or removed or name == "rating_per_year":
                received = _received(spark, current).union(spark.createDataFrame([(delivery,)], "delivery string"))
                received.coalesce(1).write.parquet(warehouse.beside(path, "deliveries"))
                warehouse.switch_table(spark, new, qualified, path)
        out.append((name, spark.table(qualified).count(), added, removed))
    return spark.createDataFrame(out, "table_name string, row_count bigint, rows_added bigint, rows_removed bigint")
