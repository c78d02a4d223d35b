"""The star schema for reporting tools: three dimensions and three facts.

Facts hold keys and measures only; names, cities and join dates are looked up
in the dimensions.  Every key of a fact occurs exactly once in its dimension:
a missing user, or a missing or invalid date, refers to the dimension's
unknown row, so reports that join a fact with its dimensions lose no row.

An id keeps its key from one run to the next as long as it stays in its
dimension.  New ids get keys above all earlier ones, so bookmarked filters in
the reporting tool keep their meaning.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewise.functions.dates import valid_date
from dinewise.operators import classify, clean, marts
from dinewise.operators.upsert import latest_versions
from dinewise.plans.ordering import with_positions
from dinewise.plans.warehouse import switch_table
from dinewise.session import output_root
from dinewise.sources.tables import Tables

DEFAULT_DATABASE = "dinewise_star"

# Key of the unknown row in dim_user and dim_date.
UNKNOWN = 0

# The dimension that each key refers to.
DIMENSIONS = {"restaurant_key": "dim_restaurant", "user_key": "dim_user", "date_key": "dim_date"}


def with_keys(rows: DataFrame, id_column: str, key: str, earlier: DataFrame | None = None) -> DataFrame:
    """Add a unique integer ``key`` from 1 on to ``rows``, which hold each id once.

    Ids in ``earlier``, the dimension as last published, keep their keys.
    """
    def numbered(new: DataFrame, above: int) -> DataFrame:
        return with_positions(new, [F.col(id_column)], key).withColumn(key, F.col(key) + above + 1)

    if earlier is None:
        return numbered(rows, UNKNOWN).select(key, *rows.columns)
    held = rows.join(earlier.where(F.col(key) != UNKNOWN).select(id_column, key), id_column, "left")
    highest = earlier.agg(F.max(key)).first()[0] or UNKNOWN
    new = numbered(held.where(F.col(key).isNull()).drop(key), highest)
    return held.where(F.col(key).isNotNull()).unionByName(new).select(key, *rows.columns)


def date_key(column: str):
    """A valid date text as the number yyyymmdd, any other as the unknown key."""
    day = valid_date(column)
    return F.coalesce(F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day), F.lit(UNKNOWN)).cast("long")


def calendar(*facts: DataFrame) -> DataFrame:
    """One row per day from the first to the last ``date_key`` of ``facts``, and the unknown row."""
    spans = [f.where(F.col("date_key") != UNKNOWN).agg(F.min("date_key").alias("a"), F.max("date_key").alias("b"))
             for f in facts]
    span = spans[0]
    for other in spans[1:]:
        span = span.unionByName(other)
    days = span.selectExpr(
        "to_date(lpad(min(a), 8, '0'), 'yyyyMMdd') AS a", "to_date(lpad(max(b), 8, '0'), 'yyyyMMdd') AS b"
    ).selectExpr("explode(sequence(a, b)) AS date")
    unknown = facts[0].sparkSession.createDataFrame([(None,)], "date date")
    return days.unionByName(unknown).selectExpr(
        f"CAST(coalesce(year(date) * 10000 + month(date) * 100 + day(date), {UNKNOWN}) AS BIGINT) AS date_key",
        "date", "year(date) AS year", "quarter(date) AS quarter", "month(date) AS month",
        "date_format(date, 'EEEE') AS weekday",
    )


def check_keys(tables: dict[str, DataFrame]) -> None:
    """Raise ValueError unless every key in a fact occurs exactly once in its dimension."""
    for key, dimension in DIMENSIONS.items():
        keys = tables[dimension].select(key)
        if not keys.groupBy(key).count().where("count > 1").isEmpty():
            raise ValueError(f"{dimension} has a {key} twice")
        for name, rows in tables.items():
            if name.startswith("fact_") and key in rows.columns:
                if not rows.select(key).distinct().join(keys, key, "left_anti").isEmpty():
                    raise ValueError(f"{name} has a {key} that {dimension} lacks")


def publish_star_schema(
    spark: SparkSession, root: str, database: str = DEFAULT_DATABASE, location: str | None = None
) -> DataFrame:
    """Publish the six tables from the raw tables in ``root``.

    All six are written and their keys checked before the first one switches, so
    a run that breaks off or finds a wrong key leaves the published tables as they
    are.  Returns ``table_name, row_count, unknown_links``: rows, unknown ones
    included, and references to unknown rows.
    """
    t = Tables(spark, root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    location = (location or f"{output_root(spark)}/{database}_tables").rstrip("/")
    version = f"run={int(time.time() * 1000)}"
    tables: dict[str, DataFrame] = {}

    def write(name: str, rows: DataFrame) -> None:
        path = f"{location}/{name}/{version}"
        rows.write.parquet(path)
        tables[name] = spark.read.parquet(path)

    def published(name: str) -> DataFrame | None:
        qualified = f"{database}.{name}"
        return spark.table(qualified) if spark.catalog.tableExists(qualified) else None

    restaurants = classify.restaurant_cuisines(classify.restaurants(clean.clean_business(t.business)))
    write("dim_restaurant", with_keys(restaurants, "business_id", "restaurant_key", published("dim_restaurant")))
    users = with_keys(clean.clean_users(t.user_accounts), "user_id", "user_key", published("dim_user"))
    unknown = spark.createDataFrame([(UNKNOWN, "unknown", "Unknown")], "user_key long, user_id string, name string")
    write("dim_user", users.unionByName(unknown, allowMissingColumns=True))

    restaurant_keys = tables["dim_restaurant"].select("business_id", "restaurant_key")
    user_keys = tables["dim_user"].where(F.col("user_key") != UNKNOWN).select("user_id", "user_key")

    def fact(rows: DataFrame, *measures: str) -> DataFrame:
        return rows.join(restaurant_keys, "business_id").join(user_keys, "user_id", "left").select(
            "restaurant_key", F.coalesce("user_key", F.lit(UNKNOWN).cast("long")).alias("user_key"),
            date_key("date").alias("date_key"), *measures,
        )

    write("fact_review", fact(
        latest_versions(t.reviews), "review_id", "stars", "date", "text", "useful", "funny", "cool"
    ))
    write("fact_tip", fact(clean.clean_tips(t.tips), "text", "date", "likes"))
    write("fact_checkin", t.checkins.join(restaurant_keys, "business_id").select(
        "restaurant_key", "weekday", "hour", "checkins"
    ))
    write("dim_date", calendar(tables["fact_review"], tables["fact_tip"]))

    check_keys(tables)
    out = []
    for name, rows in sorted(tables.items()):  # dimensions before facts
        switch_table(spark, rows, f"{database}.{name}", f"{location}/{name}/{version}")
        links = [f"count_if({key} = {UNKNOWN})" for key in DIMENSIONS if name.startswith("fact_") and key in rows.columns]
        out.append((name, *rows.selectExpr("count(1)", " + ".join(links) or "0L").first()))
    return spark.createDataFrame(out, "table_name string, row_count bigint, unknown_links bigint")
