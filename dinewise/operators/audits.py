"""Data-quality audits of the raw tables.

Each audit is one or two aggregate passes.  Wide profiles are computed as a
single global aggregate per table and unpivoted with ``stack``; link checks
pre-aggregate the child keys before joining the parent ids, so a key that
holds a large share of the rows becomes one row before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinewise import rules
from dinewise.functions import sqlexpr
from dinewise.functions.dates import valid_timestamp_sql
from dinewise.functions.sqlexpr import ident, lit
from dinewise.operators.clean import recode_state_sql


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and empty strings of every column of every table."""
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = ["count(1) AS _rows"]
        for i, f in enumerate(fields):
            aggs.append(f"count_if({ident(f.name)} IS NULL) AS _n{i}")
            empty = (
                f"count_if({ident(f.name)} = '')" if isinstance(f.dataType, T.StringType) else "CAST(0 AS BIGINT)"
            )
            aggs.append(f"{empty} AS _e{i}")
        stacked = ", ".join(f"{lit(f.name)}, _n{i}, _e{i}" for i, f in enumerate(fields))
        frames.append(
            df.selectExpr(*aggs).selectExpr(
                f"{lit(name)} AS table_name",
                f"stack({len(fields)}, {stacked}) AS (column_name, nulls, empty_strings)",
                "_rows AS rows",
            ).select("table_name", "column_name", "rows", "nulls", "empty_strings")
        )
    return _union_all(frames)


def link_check(
    child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_table: str,
    parent_column: str,
) -> DataFrame:
    """Checked, orphan and null rows and orphan keys of one reference column."""
    keys = child.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    ids = parent.select(F.col(parent_column).alias("_k"), F.lit(True).alias("_found")).distinct()
    joined = keys.join(ids, "_k", "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull(), F.col("_n"))), F.lit(0)).cast("long").alias("checked_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_found").isNull(), F.col("_n"))), F.lit(0))
        .cast("long").alias("orphan_rows"),
        F.count_if(F.col("_k").isNotNull() & F.col("_found").isNull()).alias("orphan_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
    ).select(
        F.lit(child_table).alias("child_table"),
        F.lit(column).alias("child_column"),
        F.lit(parent_table).alias("parent_table"),
        "checked_rows", "orphan_rows", "orphan_keys", "null_rows",
    )


ORPHAN_LINKS = [
    ("reviews", "business_id", "business", "business_id"),
    ("tips", "business_id", "business", "business_id"),
    ("checkins", "business_id", "business", "business_id"),
    ("opening_hours", "business_id", "business", "business_id"),
    ("business_attributes", "business_id", "business", "business_id"),
    ("reviews", "user_id", "user_accounts", "user_id"),
    ("tips", "user_id", "user_accounts", "user_id"),
]


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per checked reference column."""
    return _union_all([
        link_check(tables[c], c, col, tables[p], p, pcol) for c, col, p, pcol in ORPHAN_LINKS
    ])


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Review ids delivered more than once, their distinct versions and latest valid date.

    The first pass counts rows per review_id (one narrow row per id crosses the
    shuffle); only rows of repeated ids are then grouped on all nine columns.
    """
    repeated = (
        reviews.groupBy("review_id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    )
    dup_rows = reviews.join(repeated.select("review_id"), "review_id", "left_semi")
    versions = dup_rows.groupBy(*reviews.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.expr(f"CASE WHEN {valid_timestamp_sql('date')} IS NOT NULL THEN date END")).alias("latest_date"),
    )
    return repeated.join(per_id, "review_id").select("review_id", "rows", "versions", "latest_date")


DATE_AUDIT_COLUMNS = [("reviews", "date"), ("tips", "date"), ("user_accounts", "member_since")]


def date_audit(df: DataFrame, table_name: str, column: str) -> DataFrame:
    c = ident(column)
    ts = valid_timestamp_sql(c)
    return df.selectExpr(
        f"{lit(table_name)} AS table_name",
        f"{lit(column)} AS column_name",
        "count(1) AS rows",
        f"count_if({c} IS NULL) AS null_values",
        f"count_if({c} IS NOT NULL AND {ts} IS NULL) AS invalid_values",
        f"count_if({ts} IS NOT NULL AND length({c}) = 10) AS date_only",
        f"min(to_date({ts})) AS min_date",
        f"max(to_date({ts})) AS max_date",
    )


def invalid_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls, invalid texts, date-only values and valid range of the three date columns."""
    return _union_all([date_audit(tables[t], t, c) for t, c in DATE_AUDIT_COLUMNS])


def state_code_audit(business: DataFrame) -> DataFrame:
    """Each raw state value, what the business cleaning turns it into, and its rows."""
    fill = lit(rules.BUSINESS_FILLS["state"])
    return business.groupBy(F.col("state").alias("raw_state")).agg(
        F.count(F.lit(1)).alias("businesses")
    ).selectExpr(
        "raw_state",
        f"{recode_state_sql(f'coalesce(raw_state, {fill})')} AS clean_state",
        "businesses",
    )


def category_vocabulary(business: DataFrame, keywords=rules.RESTAURANT_KEYWORDS) -> DataFrame:
    """Every category piece with its businesses and restaurants."""
    is_restaurant = f"coalesce({sqlexpr.contains_any('categories', keywords)}, false)"
    pieces = business.selectExpr(
        "business_id",
        f"{is_restaurant} AS _rest",
        "explode(split(categories, ';', -1)) AS category",
    ).where(F.col("category") != "").distinct()
    return pieces.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count_if(F.col("_rest")).alias("restaurants"),
    )


def city_name_variants(business: DataFrame) -> DataFrame:
    """Cities written in several spellings that differ only in case or surrounding spaces."""
    per_spelling = business.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("_n")
    )
    keyed = per_spelling.withColumn(
        "city_key", F.lower(F.regexp_replace("city", r"(?U)^\s+|\s+$", ""))
    )
    return keyed.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_n").cast("long").alias("businesses"),
        F.min_by("city", F.struct((-F.col("_n")).alias("n"), F.col("city").alias("c"))).alias("main_spelling"),
    ).where(F.col("spellings") >= 2)


def friend_pieces_sql(column: str = "friends") -> str:
    """SQL: friend ids listed in a friends text, without white space around them, empties or None."""
    trimmed = r"regexp_replace(x, '(?U)^\\s+|\\s+$', '')"
    return f"filter(transform(split({column}, ',', -1), x -> {trimmed}), x -> x <> '' AND x <> 'None')"


def friend_list_stats(users: DataFrame) -> DataFrame:
    """Per user: listed friend ids, distinct ones, unknown ones and self listing."""
    lists = users.selectExpr("user_id", f"{friend_pieces_sql()} AS _pieces")
    distinct_pieces = lists.selectExpr("user_id", "explode(array_distinct(_pieces)) AS _friend")
    known = users.select(F.col("user_id").alias("_friend"))
    unknown = (
        distinct_pieces.join(known, "_friend", "left_anti")
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("_unknown"))
    )
    return lists.join(unknown, "user_id", "left").selectExpr(
        "user_id",
        "CAST(IF(_pieces IS NULL, 0, size(_pieces)) AS INT) AS listed",
        "CAST(IF(_pieces IS NULL, 0, size(array_distinct(_pieces))) AS INT) AS distinct_friends",
        "CAST(coalesce(_unknown, 0) AS INT) AS unknown_friends",
        "coalesce(array_contains(_pieces, user_id), false) AS self_listed",
    )


def attribute_value_vocabulary(attributes: DataFrame) -> DataFrame:
    """Raw values of every attribute column with their row counts."""
    cols = [c for c in attributes.columns if c != "business_id"]
    stacked = ", ".join(f"{lit(c)}, {ident(c)}" for c in cols)
    return attributes.selectExpr(f"stack({len(cols)}, {stacked}) AS (attribute, value)").groupBy(
        "attribute", "value"
    ).agg(F.count(F.lit(1)).alias("businesses"))


def review_count_reconciliation(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Stated review count against distinct delivered review ids, per business."""
    observed = (
        reviews.where(F.col("business_id").isNotNull())
        .select("business_id", "review_id").distinct()
        .groupBy("business_id").agg(F.count(F.lit(1)).alias("_observed"))
    )
    return business.select("business_id", F.col("review_count").alias("stated")).join(
        observed, "business_id", "left"
    ).select(
        "business_id",
        "stated",
        F.coalesce(F.col("_observed"), F.lit(0)).cast("long").alias("observed"),
        (F.coalesce(F.col("_observed"), F.lit(0)) - F.col("stated")).cast("long").alias("difference"),
    )
