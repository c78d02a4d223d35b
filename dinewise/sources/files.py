"""File sources and sinks: CSV readers for raw exports, CSV report files,
the landing area and validated loads.

CSV on a data lake is read with a declared schema (bound by header name)
whenever the columns are known, because schema inference costs an extra pass
and guesses types from whatever the first rows hold.  Multi-line CSV cannot
be split, so every raw file is one task: land it once as Parquet and read
that afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinewise import rules
from dinewise.functions.dates import valid_timestamp_sql
from dinewise.functions.sqlexpr import ident
from dinewise.plans.sizing import spread
from dinewise.sources.tables import DATE_COLUMNS, RAW_TABLES, REQUIRED_KEYS, SCHEMAS, Tables, table_path

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with inferred column types (an extra pass over the data)."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def scan_csv_quoted(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with doubled-quote escaping and inferred types."""
    return scan_csv_inferred(spark, path)


def scan_csv_multiline(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Header CSV whose quoted fields may hold line breaks, bound to ``schema`` by name."""
    return bind_columns(scan_csv_strings(spark, path), schema)


def bind_columns(texts: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from a table of texts, found by name and cast to their types.

    Letter case does not matter and a hyphen counts as an underscore.  Text that
    is no value of its type becomes null; whole numbers may be written ``3.0``.
    A column that the table lacks is an error.
    """
    names = {c.lower().replace("-", "_"): ident(c) for c in texts.columns}
    missing = [f.name for f in schema if f.name.lower() not in names]
    if missing:
        raise ValueError(f"columns missing from the header: {', '.join(missing)}")
    typed = []
    for f in schema:
        value = names[f.name.lower()]
        if isinstance(f.dataType, T.IntegerType):
            value = f"try_cast({value} AS DOUBLE)"
        typed.append(f"try_cast({value} AS {f.dataType.simpleString()}) AS {ident(f.name)}")
    return texts.selectExpr(*typed)


def scan_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Multi-line header CSV with every column read as text."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV, no index column; quotes, commas and newlines survive.

    Null is written as an empty unquoted field and '' as a quoted empty field.
    """
    (
        df.write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


# The CSV parser hands an unquoted empty field to Spark as the null marker
# and a quoted empty field as the empty value.  Reading with a control
# character as the null marker keeps the two apart: unquoted empty becomes
# null, "" becomes ''.  (A field holding exactly that character would read as
# null.)
READ_NULL_MARKER = "\u0001"


def read_csv_exact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by :func:`write_csv` with its schema."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", READ_NULL_MARKER)
        .option("emptyValue", "")
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to its text form; nulls stay null."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def stage_raw_tables(
    spark: SparkSession, tables: dict[str, DataFrame], landing: str, names=rules.LANDING_NAMES
) -> DataFrame:
    """Land each raw table under its canonical name with every value as text.

    Returns ``table_name, row_count`` counted from the landed copies.  A rerun
    replaces the earlier copies.
    """
    rows = []
    for source, df in tables.items():
        target = f"{landing.rstrip('/')}/{names[source]}"
        as_text(df).write.mode("overwrite").parquet(target)
        rows.append((names[source], spark.read.parquet(target).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def quarantine_reason(table: str) -> str:
    """SQL: why a row of ``table`` is quarantined, or null when it is accepted."""
    whens = [f"WHEN {ident(k)} IS NULL THEN 'null {k}'" for k in REQUIRED_KEYS[table]]
    for c in DATE_COLUMNS.get(table, []):
        col = ident(c)
        whens.append(f"WHEN {col} IS NOT NULL AND {valid_timestamp_sql(col)} IS NULL THEN 'invalid {c}'")
    return "CASE " + " ".join(whens) + " END"


def load_validated_sources(
    spark: SparkSession, root: str, out_dir: str, names=RAW_TABLES
) -> DataFrame:
    """Validate each raw table and write it once, partitioned into accepted and quarantined.

    Rows land under ``<out_dir>/<table>/status=accepted`` with their declared
    types, or under ``status=quarantined`` with a ``reason``.  One write per
    table is one pass over its rows; the counts are read back from the result.
    """
    t = Tables(spark, root)
    rows = []
    for name in names:
        df = getattr(t, name)
        target = f"{out_dir.rstrip('/')}/{name}"
        flagged = df.withColumn("reason", F.expr(quarantine_reason(name))).withColumn(
            "status", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
        )
        flagged.write.mode("overwrite").partitionBy("status").parquet(target)
        counts = dict(
            spark.read.schema(flagged.schema).parquet(target).groupBy("status").count().collect()
        )  # at most two rows
        accepted, quarantined = counts.get("accepted", 0), counts.get("quarantined", 0)
        rows.append((name, accepted + quarantined, accepted, quarantined))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_accepted bigint, rows_quarantined bigint"
    )


def write_labels(labels: DataFrame, path: str) -> None:
    """Write the labelling output (review_id, business_id, response) to a new folder."""
    labels.select("review_id", "business_id", "response").write.parquet(path)


# Raw tables by the names of their CSV exports, in lower case.
EXPORT_NAMES = {
    "business": "business",
    "review": "reviews",
    "user": "user_accounts",
    "checkin": "checkins",
    "tip": "tips",
    "business_attribute": "business_attributes",
    "business_hours": "opening_hours",
}


def csv_exports(spark: SparkSession, source_dir: str, tables: Sequence[str] = RAW_TABLES) -> dict[str, str]:
    """The CSV export of each of ``tables`` in ``source_dir``: a file or a folder of part files.

    Names match :data:`EXPORT_NAMES` in any letter case.  The folder is listed
    by Spark, so it may be in any store that Spark reads.  A missing export is
    an error.
    """
    export = r"(?i)^(.*?/([^/]+)\.csv)(/.*)?$"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_dir)
    found = files.select(
        F.lower(F.regexp_extract("path", export, 2)).alias("name"),
        F.regexp_extract("path", export, 1).alias("path"),
    ).where(F.col("name").isin(*EXPORT_NAMES)).distinct().collect()  # one row per export
    paths = {EXPORT_NAMES[r["name"]]: r["path"] for r in found}
    missing = [t for t in tables if t not in paths]
    if missing:
        raise FileNotFoundError(f"no CSV export in {source_dir} for: {', '.join(missing)}")
    return {t: paths[t] for t in tables}


def land_raw_csv(
    spark: SparkSession, source_dir: str, landing: str, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Land CSV exports as text-only Parquet under their canonical names.

    Quoted fields may hold line breaks, so a raw file cannot be split and is
    read by one task.  Landing pays that once and spreads the rows, so every
    later job reads them in parallel.  Returns ``table_name, row_count`` of the
    landed copies; a rerun replaces them.
    """
    texts = {t: spread(scan_csv_strings(spark, p)) for t, p in csv_exports(spark, source_dir, tables).items()}
    return stage_raw_tables(spark, texts, landing)


def import_csv_exports(spark: SparkSession, source_dir: str, root: str) -> None:
    """Turn the seven CSV exports into the typed raw tables that the jobs read from ``root``.

    An unquoted empty field is null and a quoted one is empty text.
    """
    for table, path in csv_exports(spark, source_dir).items():
        texts = (
            spark.read.options(**CSV_OPTIONS)
            .option("multiLine", "true")
            .option("nullValue", READ_NULL_MARKER)
            .option("emptyValue", "")
            .csv(path)
        )
        spread(bind_columns(texts, SCHEMAS[table])).write.mode("overwrite").parquet(table_path(root, table))
