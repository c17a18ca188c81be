"""Tables of a running consumer that are cut into stretches of record time.

A batch reads and replaces only the stretches that its records fall in, so its
cost depends on the batch and not on the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestream.streaming.partials import consumer_folder, matching


def own_folder(spark: SparkSession, out: str) -> str:
    """The folder of the streaming query whose batch is running; batches outside a query share one."""
    return (consumer_folder(spark, out, spark.sparkContext.getLocalProperty("sql.streaming.queryId"))
            or consumer_folder(spark, out, "batches"))


def read_stretches(spark: SparkSession, table: str, wanted: list[int], schema: str) -> DataFrame:
    """Rows of the wanted stretches of a table, as far as it has them."""
    names = {f"stretch={s}" for s in wanted}
    there = [p for p in matching(spark, f"{table}/stretch=*") if p.rpartition("/")[2] in names]
    if not there:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*there)


def replace_stretches(rows: DataFrame, table: str, *by: str) -> None:
    """Write rows in place of those in the same folders of a table; other folders stay."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(table))


def read_latest(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """A whole table of the consumer under ``out`` that started last."""
    folder = consumer_folder(spark, out)
    there = folder and matching(spark, f"{folder}/{name}")
    return spark.read.schema(schema).parquet(f"{folder}/{name}") if there else spark.createDataFrame([], schema)
