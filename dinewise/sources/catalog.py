"""Catalog helpers: output namespace, temporary views and saved tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the output namespace if it does not exist (reruns are no-ops)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def register_views(tables: dict[str, DataFrame]) -> None:
    """Name DataFrames so SQL can query them (session-scoped temporary views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def save_table(df: DataFrame, name: str, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Persist ``df`` as catalog table ``name`` stored at ``path``.

    An explicit path makes the table external, so a rerun with ``overwrite``
    replaces it even when the folder already exists.  For readers that must
    never see a partial table use :func:`dinewise.plans.warehouse.publish`.
    """
    writer = df.write.mode(mode).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
