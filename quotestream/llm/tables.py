"""Read the corpus tables; only the named columns are scanned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestream.session import ship_package
from quotestream.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Columns of a Parquet table under ``tables_dir``."""
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)
