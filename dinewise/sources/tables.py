"""Declared schemas of the raw tables and readers that bind columns by name.

The raw tables arrive as one Parquet dataset per table under a data folder
(``<root>/<name>.parquet``).  Reading with a declared schema binds every column
by name and fixes its type, so a file with extra or reordered columns still
reads the same way and the optimizer prunes unread columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dinewise import rules

S, I, D, F = T.StringType(), T.IntegerType(), T.DoubleType(), T.FloatType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COMPLIMENTS = [
    "hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny",
    "writer", "photos",
]

SCHEMAS: dict[str, T.StructType] = {
    "business": _schema(
        ("business_id", S), ("name", S), ("neighborhood", S), ("address", S),
        ("city", S), ("state", S), ("postal_code", S), ("latitude", D),
        ("longitude", D), ("stars", D), ("review_count", I), ("is_open", I),
        ("categories", S),
    ),
    "reviews": _schema(
        ("review_id", S), ("user_id", S), ("business_id", S), ("stars", F),
        ("date", S), ("text", S), ("useful", I), ("funny", I), ("cool", I),
    ),
    "user_accounts": _schema(
        ("user_id", S), ("name", S), ("review_count", I), ("member_since", S),
        ("useful", I), ("funny", I), ("cool", I), ("elite", S), ("friends", S),
        ("fans", I), ("average_stars", D),
        *[(f"compliment_{c}", I) for c in COMPLIMENTS],
    ),
    "tips": _schema(
        ("text", S), ("date", S), ("likes", I), ("business_id", S), ("user_id", S),
    ),
    "checkins": _schema(
        ("business_id", S), ("weekday", S), ("hour", S), ("checkins", I),
    ),
    "opening_hours": _schema(("business_id", S), *[(d, S) for d in rules.DAY_COLUMNS]),
    "business_attributes": _schema(
        ("business_id", S), *[(a, S) for a in rules.ALL_ATTRIBUTES]
    ),
    "sentiment_lexicon": _schema(("token", S), ("valence", D)),
    "app_reviews": _schema(
        ("review_id", S), ("user_id", S), ("business_id", S), ("stars", F), ("date", S), ("received_at", S),
    ),
    "scorer_lexicon": _schema(("token", S), ("valence", D)),
    "scorer_terms": _schema(("term", S), ("role", S), ("weight", D)),
}

RAW_TABLES = [
    "business", "reviews", "user_accounts", "tips", "checkins", "opening_hours",
    "business_attributes",
]

# Key columns that must not be null for a row to be usable, per raw table.
REQUIRED_KEYS = {
    "business": ["business_id"],
    "reviews": ["review_id", "user_id"],
    "user_accounts": ["user_id"],
    "tips": ["business_id"],
    "checkins": ["business_id"],
    "opening_hours": ["business_id"],
    "business_attributes": ["business_id"],
}

# Text columns that hold dates, per raw table.
DATE_COLUMNS = {
    "reviews": ["date"],
    "tips": ["date"],
    "user_accounts": ["member_since"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the raw tables of one data folder.

    ``elsewhere`` names the data folder of each table that isn't read from ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, elsewhere: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.elsewhere = elsewhere or {}

    def path(self, name: str) -> str:
        return table_path(self.elsewhere.get(name, self.root), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.elsewhere.get(name, self.root), name)


# A stable identity for each input row: the file it was read from (as a
# 64-bit hash of its path, so the key stays two longs) and its position in
# that file.  Unlike a generated id it does not depend on task order, so a
# task re-run after an executor loss gives every row the same key.  Two rows
# share a key only if two input paths share a 64-bit hash and the rows share
# a position.
ROW_KEY = "_row_key"


def with_row_key(df: DataFrame, name: str = ROW_KEY) -> DataFrame:
    """Add ``name`` = struct(file path hash, row index) from the file source's metadata.

    Call it on a file scan (projections and filters in between are fine);
    it raises an analysis error for inputs that are not read from files.
    """
    from pyspark.sql import functions as F

    return df.select(
        "*",
        F.struct(
            F.xxhash64(F.col("_metadata.file_path")).alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias(name),
    )


def carried_key(df: DataFrame) -> list[str]:
    """``[ROW_KEY]`` when ``df`` carries the row key, else ``[]``."""
    return [ROW_KEY] if ROW_KEY in df.columns else []
