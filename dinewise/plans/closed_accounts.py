"""Erasing what closed accounts left behind.

An account is closed when its id still occurs in reviews, tips, app reviews or
friend lists, but no longer in ``user_accounts``.  The raw tables stay as they
are: the job writes purged copies and publishes the report tables from them.

Earlier versions of published tables and the raw tables themselves still hold
the erased rows until the storage's retention policy removes them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewise.operators.audits import friend_pieces_sql
from dinewise.plans import warehouse
from dinewise.session import ensure_checkpoint_dir, output_root
from dinewise.sources.tables import Tables, table_path

DEFAULT_DATABASE = "dinewise_purged"

# Tables whose rows belong to the account in ``user_id``.
OWNED = ["reviews", "tips", "app_reviews"]


def listed_friends(users: DataFrame) -> DataFrame:
    """``owner, user_id``: each id that a user lists as a friend, once per row of ``users``."""
    return users.selectExpr("user_id AS owner", f"explode(array_distinct({friend_pieces_sql()})) AS user_id")


def closed_accounts(users: DataFrame, *owned: DataFrame) -> DataFrame:
    """The ids (``user_id``) that ``owned`` tables or friend lists name and ``users`` lacks."""
    named = listed_friends(users).select("user_id")
    for rows in owned:
        named = named.unionByName(rows.select("user_id"))
    return named.where(F.col("user_id").isNotNull()).distinct().join(users.select("user_id"), "user_id", "left_anti")


def closed_friends(users: DataFrame, closed: DataFrame) -> DataFrame:
    """``user_id, closed_friends`` for each user who lists closed accounts; as long as the list at most."""
    return listed_friends(users).join(closed, "user_id").groupBy(F.col("owner").alias("user_id")).agg(
        F.collect_set(F.col("user_id")).alias("closed_friends")
    )


def without_friends(users: DataFrame, gone: DataFrame) -> DataFrame:
    """Take ``closed_friends`` out of the friend lists; the others keep their order, and other lists their text."""
    kept = f"filter({friend_pieces_sql()}, x -> NOT array_contains(closed_friends, x))"
    friends = f"IF(closed_friends IS NULL, friends, IF(size({kept}) = 0, 'None', array_join({kept}, ', ')))"
    return users.join(gone, "user_id", "left").selectExpr(
        *[f"{friends} AS friends" if c == "friends" else c for c in users.columns]
    )


def purge_closed_accounts(
    spark: SparkSession, root: str, database: str = DEFAULT_DATABASE, location: str | None = None
) -> DataFrame:
    """Write purged copies of four raw tables and publish the report tables from them.

    The copies lie in a new folder ``<location>/_purged/run=<time>``, named like
    the raw tables.  A table is published only once it is found free of closed
    accounts.  Returns ``table_name, rows_before, rows_removed, rows_changed`` for
    each copy.
    """
    t = Tables(spark, root)
    ensure_checkpoint_dir(spark)
    location = (location or f"{output_root(spark)}/{database}_tables").rstrip("/")
    copies = f"{location}/_purged/run={int(time.time() * 1000)}"
    # Checkpoints, not tables: the list of erased ids shouldn't outlast the job.
    closed = closed_accounts(t.user_accounts, *[getattr(t, name) for name in OWNED]).checkpoint()
    gone = closed_friends(t.user_accounts, closed).checkpoint()

    def check(name: str, ids: DataFrame) -> None:
        if not ids.join(closed, "user_id", "left_semi").isEmpty():
            raise RuntimeError(f"{name} still names closed accounts")

    for name in OWNED:
        getattr(t, name).join(closed, "user_id", "left_anti").select(*getattr(t, name).columns).write.parquet(
            table_path(copies, name)
        )
    without_friends(t.user_accounts, gone).write.parquet(table_path(copies, "user_accounts"))

    purged = Tables(spark, copies)
    out = []
    for name in [*OWNED, "user_accounts"]:
        rows, changed = getattr(purged, name), 0
        if name == "user_accounts":
            check(name, listed_friends(rows))
            changed = t.user_accounts.join(gone, "user_id", "left_semi").count()
        check(name, rows)
        before = getattr(t, name).count()
        out.append((name, before, before - rows.count(), changed))

    def publish_checked(spark: SparkSession, df: DataFrame, qualified: str, path: str, buckets: int) -> None:
        warehouse.write_rows(df, qualified, path, buckets)
        if "user_id" in df.columns:
            check(qualified, spark.read.parquet(path))
        warehouse.switch_table(spark, df, qualified, path, buckets)

    warehouse.build_warehouse(
        spark, root, database, location, publisher=publish_checked,
        elsewhere={name: copies for name in ("reviews", "tips", "user_accounts")},
    )
    return spark.createDataFrame(
        out, "table_name string, rows_before bigint, rows_removed bigint, rows_changed bigint"
    )
