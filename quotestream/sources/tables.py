"""Read the input tables of a folder with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestream import schemas
from quotestream.session import ensure_utc


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) under ``tables_dir``."""
    sep = "" if tables_dir.endswith("/") else "/"
    return f"{tables_dir}{sep}{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema.

    Column pruning and filters reach the Parquet scan, so a query that needs
    two columns reads only those.
    """
    ensure_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))
