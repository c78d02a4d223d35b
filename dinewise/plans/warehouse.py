"""The warehouse job: raw tables in, fifteen published report tables out.

Publishing is atomic per table.  Each table is written to a new versioned
folder ``<location>/<table>/run=<inputs>-<stamp>``; only after that write has
committed is the catalog table created or switched to the new folder with one
``ALTER TABLE ... SET LOCATION``.  A reader therefore sees either the previous
complete version or the new complete one, and a run that stops part-way
leaves only unreferenced folders behind.

``resume=True`` (the restart of a stopped run) skips tables whose published
version was built from the same input files and rebuilds every other table
whole.  Earlier version folders are kept; removing them is left to the
storage's retention policy, since the job only deletes what it wrote itself.

The tables in ``BUCKETED`` are stored in buckets by ``business_id``, so joins
and groupings of them by business need no shuffle.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewise.functions.sqlexpr import ident
from dinewise.operators import classify, clean, marts, reports, sentiment
from dinewise.plans.sizing import spread
from dinewise.session import output_root
from dinewise.sources.files import import_csv_exports
from dinewise.sources.tables import RAW_TABLES, Tables, table_path, with_row_key

DEFAULT_DATABASE = "dinewise"

# Published tables, in manifest order.
WAREHOUSE_TABLES = [
    "business", "business_restaurant", "checkin_restaurant", "hours_restaurant",
    "hours_restaurant_split", "tip_restaurant", "attribute_restaurant", "nlp_review",
    "review_restaurant_counts", "rating_per_year", "businesses_per_sector", "top_per_city",
    "bottom_per_city", "elite_split", "users_per_year",
]

REPORT_TABLES = [
    "rating_per_year", "businesses_per_sector", "top_per_city", "bottom_per_city", "elite_split",
    "users_per_year", "review_restaurant_counts",
]

# Tables with one row or a week of hours per business.  Tips and labels aren't
# among them: a very popular restaurant would make one bucket far larger than the
# others, and a join without a shuffle can't split it.
BUCKETED = {
    "business", "business_restaurant", "checkin_restaurant", "hours_restaurant",
    "hours_restaurant_split", "attribute_restaurant",
}
BUSINESSES_PER_BUCKET = 250_000

# Tables that aggregate the restaurant review rows.
REVIEW_TABLES = {"review_restaurant_counts", "rating_per_year", "elite_split"}


def input_fingerprint(t: Tables, names=RAW_TABLES + ["sentiment_lexicon"]) -> str:
    """Short digest of the paths, sizes and modification times of the raw tables' files."""
    paths = [t.path(name) for name in names]
    files = t.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    # Only the listing is read, not the files' content.
    digest = files.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))
    ).first()
    return hashlib.sha1(str(tuple(digest)).encode()).hexdigest()[:16]


def table_builders(
    t: Tables, labels: Callable[[], DataFrame], reviews: Callable[[], DataFrame] | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the fifteen tables from the raw tables and the label output.

    ``reviews`` gives restaurant review rows that are already stored; without
    it each table that needs them joins them anew.
    """
    rest = classify.restaurants(clean.clean_business(t.business))
    users = clean.clean_users(t.user_accounts)

    rr = reviews or (lambda: marts.restaurant_reviews(rest, t.reviews))

    return {
        "business": lambda: clean.clean_business(t.business),
        "business_restaurant": lambda: classify.restaurant_cuisines(rest),
        "checkin_restaurant": lambda: marts.restaurant_checkins(rest, t.checkins),
        "hours_restaurant": lambda: marts.restaurant_hours(rest, clean.clean_hours(t.opening_hours)),
        "hours_restaurant_split": lambda: marts.restaurant_hours_split(
            rest, clean.split_hours(clean.clean_hours(t.opening_hours))
        ),
        "tip_restaurant": lambda: marts.restaurant_tips(rest, clean.clean_tips(t.tips)),
        "attribute_restaurant": lambda: marts.restaurant_attributes(
            rest, clean.clean_attributes(t.business_attributes)
        ),
        "nlp_review": lambda: marts.restaurant_sentiment(rest, labels()),
        "review_restaurant_counts": lambda: reports.reviews_per_year(rr()),
        "rating_per_year": lambda: reports.rating_per_year(rr()),
        "businesses_per_sector": lambda: reports.businesses_per_sector(
            classify.business_sectors(clean.clean_business(t.business))
        ),
        "top_per_city": lambda: reports.top_per_city(rest),
        "bottom_per_city": lambda: reports.bottom_per_city(rest),
        "elite_split": lambda: reports.elite_split(marts.restaurant_reviewers(users, rr())),
        "users_per_year": lambda: reports.users_per_year(users),
    }


def location_of(spark: SparkSession, qualified: str) -> str | None:
    if not spark.catalog.tableExists(qualified):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'").collect()
    return rows[0].data_type if rows else None


def beside(version: str, kind: str) -> str:
    """Folder for what belongs to the table version in folder ``version`` but isn't one of its rows."""
    location, table, run = version.rsplit("/", 2)
    return f"{location}/_{table}_{kind}/{run}"


def bucket_count(businesses: int) -> int:
    """Buckets for tables over so many businesses: a power of two, so older and newer tables still fit together."""
    return 1 << max(0, -(-businesses // BUSINESSES_PER_BUCKET) - 1).bit_length()


def write_rows(df: DataFrame, qualified: str, path: str, buckets: int = 0) -> None:
    """Write the rows of a version of table ``qualified`` to ``path``, in buckets by business if asked for."""
    if not buckets:
        df.write.mode("overwrite").parquet(path)
        return
    # Spark writes buckets only for a catalog table: one that exists until its files are complete.
    written = f"{qualified}_{uuid.uuid4().hex}"
    df.repartition(buckets, "business_id").write.bucketBy(buckets, "business_id").sortBy("business_id").option(
        "path", path
    ).mode("overwrite").saveAsTable(written)
    df.sparkSession.sql(f"DROP TABLE {written}")


def publish(spark: SparkSession, df: DataFrame, qualified: str, path: str, buckets: int = 0) -> None:
    """Write ``df`` to a fresh folder, then point the catalog table at it."""
    write_rows(df, qualified, path, buckets)
    switch_table(spark, df, qualified, path, buckets)


def buckets_of(spark: SparkSession, qualified: str) -> int:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Num Buckets'").collect()
    return int(rows[0].data_type) if rows else 0


def switch_table(spark: SparkSession, df: DataFrame, qualified: str, path: str, buckets: int = 0) -> None:
    """Point the catalog table at ``path``, where the rows of ``df`` are written.

    A table whose columns or number of buckets changed is registered anew; its
    files stay.
    """
    if spark.catalog.tableExists(qualified):
        columns = [(c.name, c.dataType) for c in spark.catalog.listColumns(qualified)]
        if columns == df.dtypes and buckets_of(spark, qualified) == buckets:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            spark.catalog.refreshTable(qualified)
            return
        if spark.catalog.getTable(qualified).tableType != "EXTERNAL":
            raise ValueError(f"{qualified} has other columns and was not published by this job")
        spark.sql(f"DROP TABLE {qualified}")
    if buckets:
        columns = ", ".join(f"{ident(name)} {kind}" for name, kind in df.dtypes)
        spark.sql(
            f"CREATE TABLE {qualified} ({columns}) USING parquet "
            f"CLUSTERED BY (business_id) SORTED BY (business_id) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
    else:
        spark.catalog.createTable(qualified, path=path, source="parquet")


def build_warehouse(
    spark: SparkSession,
    root: str,
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
    resume: bool = False,
    parallel: int = 4,
    publisher: Callable[[SparkSession, DataFrame, str, str, int], None] = publish,
    elsewhere: dict[str, str] | None = None,
) -> DataFrame:
    """Run the warehouse job over the raw tables in ``root``; return the manifest.

    Two inputs of several tables are stored first: the labels of all reviews,
    as the labelling job writes them, and the restaurant review rows without
    their texts.  The sums behind the yearly mean ratings are kept too, so that
    late rows can be added to them.  ``elsewhere`` names the folder of each raw
    table that isn't in ``root``.
    """
    t = Tables(spark, root, elsewhere)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    location = (location or f"{output_root(spark)}/{database}_tables").rstrip("/")
    fingerprint = input_fingerprint(t)
    stamp = f"{fingerprint}-{int(time.time() * 1000)}"

    stored: dict[str, DataFrame] = {}

    def store(name: str, rows: DataFrame) -> None:
        path = f"{location}/_{name}/run={stamp}"
        rows.write.mode("overwrite").parquet(path)
        stored[name] = spark.read.parquet(path)

    builders = table_builders(t, lambda: stored["review_labels"], lambda: stored["restaurant_reviews"])
    todo = []
    for name in WAREHOUSE_TABLES:
        qualified = f"{database}.{name}"
        current = location_of(spark, qualified)
        if resume and current and f"/run={fingerprint}-" in current:
            continue
        todo.append(name)

    if "nlp_review" in todo:
        store("review_labels", sentiment.review_sentiment(spread(with_row_key(t.reviews)), t.sentiment_lexicon))
    if REVIEW_TABLES & set(todo):
        restaurants = classify.restaurants(clean.clean_business(t.business))
        store("restaurant_reviews", marts.restaurant_reviews(restaurants, t.reviews).select(
            "business_id", "name", "user_id", "stars", "date"
        ))
    if "rating_per_year" in todo:
        sums = beside(f"{location}/rating_per_year/run={stamp}", "sums")
        reports.rating_sums(stored["restaurant_reviews"]).write.mode("overwrite").parquet(sums)
        builders["rating_per_year"] = lambda: reports.rating_from_sums(spark.read.parquet(sums))

    buckets = bucket_count(t.business.count())

    def run(name: str) -> None:
        path = f"{location}/{name}/run={stamp}"
        publisher(spark, builders[name](), f"{database}.{name}", path, buckets if name in BUCKETED else 0)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(run, todo))

    rows = [(name, spark.table(f"{database}.{name}").count()) for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def warehouse_restart(
    spark: SparkSession, root: str, database: str = DEFAULT_DATABASE, location: str | None = None
) -> DataFrame:
    """Finish a stopped warehouse run: keep complete tables, rebuild the rest whole."""
    return build_warehouse(spark, root, database, location, resume=True)


def row_changes(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """Rows that only ``new`` and only ``old`` has; repeated rows count each time."""
    sides = old.withColumn("_side", F.lit(-1)).unionByName(new.withColumn("_side", F.lit(1)))
    net = sides.groupBy(*old.columns).agg(F.sum("_side").alias("_net"))
    added, removed = net.selectExpr(
        "coalesce(sum(greatest(_net, 0)), 0)", "coalesce(sum(greatest(-_net, 0)), 0)"
    ).first()
    return added, removed


def warehouse_refresh(
    spark: SparkSession, root: str, database: str = DEFAULT_DATABASE, location: str | None = None
) -> DataFrame:
    """Bring the published tables up to date with ``root``; report the changes of each.

    Every table is computed from the inputs as they are now and compared with
    its published rows.  Tables without changes stay as they are; the others
    switch whole.  Repeating a refresh, also one that broke off, ends with the
    same tables and reports what was still to change.
    """
    changes: dict[str, tuple[int, int]] = {}

    def publish_changes(spark: SparkSession, df: DataFrame, qualified: str, path: str, buckets: int) -> None:
        write_rows(df, qualified, path, buckets)
        changes[qualified] = row_changes(spark.table(qualified), spark.read.parquet(path))
        if any(changes[qualified]):
            switch_table(spark, df, qualified, path, buckets)

    counts = build_warehouse(spark, root, database, location, publisher=publish_changes).collect()
    return spark.createDataFrame(
        [(name, n, *changes[f"{database}.{name}"]) for name, n in counts],
        "table_name string, row_count bigint, rows_added bigint, rows_removed bigint",
    )


def warehouse_from_csv(
    spark: SparkSession, source_dir: str, lexicon: DataFrame,
    database: str = DEFAULT_DATABASE, location: str | None = None,
) -> DataFrame:
    """Publish the fifteen tables from the seven raw CSV exports in ``source_dir``.

    The exports are first turned into typed Parquet tables, which stay beside
    the published ones.  Returns ``table_name, row_count, null_values``, the
    last over all columns together.
    """
    location = (location or f"{output_root(spark)}/{database}_tables").rstrip("/")
    root = f"{location}/raw_tables/{int(time.time() * 1000)}"
    import_csv_exports(spark, source_dir, root)
    lexicon.write.parquet(table_path(root, "sentiment_lexicon"))
    build_warehouse(spark, root, database, location)
    rows = []
    for name in WAREHOUSE_TABLES:
        table = spark.table(f"{database}.{name}")
        nulls = " + ".join(f"count_if({ident(c)} IS NULL)" for c in table.columns)
        rows.append((name, *table.selectExpr("count(1)", nulls).first()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, null_values bigint")


def export_report_csv(
    spark: SparkSession, tables: dict[str, DataFrame], out_dir: str
) -> DataFrame:
    """Write each report table as a header CSV folder; return data rows per table.

    Fields with commas, quotes or line breaks are quoted with inner quotes
    doubled, spaces are kept, null is an empty unquoted field and '' is a
    quoted empty field, so reading back with ``read_csv_exact`` gives
    the rows exactly.
    """
    from dinewise.sources.files import read_csv_exact, write_csv

    rows = []
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv(df, path)
        rows.append((name, read_csv_exact(spark, path, df.schema).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def report_tables(spark: SparkSession, database: str = DEFAULT_DATABASE) -> dict[str, DataFrame]:
    """The published report tables of a warehouse database."""
    return {name: spark.table(f"{database}.{name}") for name in REPORT_TABLES}
