"""Relational tables over JDBC, written so that a repeated export adds nothing.

Rows go first to a staging table written by Spark's JDBC writer in parallel
(each task commits its partition in one transaction).  One transaction on
the database then deletes the target rows whose keys are staged and inserts
one staged row per key; only those two statements travel from the Spark
driver, never the data.  Exporting the same rows again, or retrying part of
an export, therefore leaves one row per key.

Connection settings come from configuration: the session settings
``spark.quotestream.jdbc.url``, ``.user``, ``.password`` and ``.driver``.

Some databases (Derby among them) cannot store NaN or infinite doubles.
Double columns are therefore written as a nullable number plus a
``<column>_nonfinite`` text column holding ``NaN``, ``Infinity`` or
``-Infinity``; reading the table back restores the value.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

CONF_PREFIX = "spark.quotestream.jdbc."
NONFINITE_SUFFIX = "_nonfinite"


@dataclass
class JdbcSettings:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    #: Longest text that the database's VARCHAR holds; a longer one fails the export.
    text_length: int = 32672

    @classmethod
    def from_conf(cls, spark: SparkSession) -> "JdbcSettings":
        url = spark.conf.get(CONF_PREFIX + "url", None)
        if not url:
            raise ValueError(f"set {CONF_PREFIX}url to the results database")
        return cls(url=url,
                   user=spark.conf.get(CONF_PREFIX + "user", None),
                   password=spark.conf.get(CONF_PREFIX + "password", None),
                   driver=spark.conf.get(CONF_PREFIX + "driver", None),
                   text_length=int(spark.conf.get(CONF_PREFIX + "textLength", "32672")))

    def options(self) -> dict[str, str]:
        opts = {"url": self.url}
        if self.user:
            opts["user"] = self.user
        if self.password:
            opts["password"] = self.password
        if self.driver:
            opts["driver"] = self.driver
        return opts


def _split_nonfinite(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.col(f.name)
            special = (F.when(F.isnan(c), F.lit("NaN"))
                       .when(c == F.lit(float("inf")), F.lit("Infinity"))
                       .when(c == F.lit(float("-inf")), F.lit("-Infinity")))
            cols.append(F.when(special.isNull(), c).alias(f.name))
            cols.append(F.coalesce(special, F.lit("")).alias(f.name + NONFINITE_SUFFIX))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _join_nonfinite(df: DataFrame) -> DataFrame:
    names = {c.lower(): c for c in df.columns}
    out = []
    for c in df.columns:
        if c.lower().endswith(NONFINITE_SUFFIX):
            continue
        marker = names.get(c.lower() + NONFINITE_SUFFIX)
        if marker:
            special = F.when(F.col(marker) != F.lit(""), F.col(marker).cast("double"))
            out.append(F.coalesce(special, F.col(c)).alias(c.lower()))
        else:
            out.append(F.col(c).alias(c.lower()))
    return df.select(*out)


def _column_types(df: DataFrame, text_columns: list[str], text_length: int) -> str:
    return ", ".join(f"{f.name} VARCHAR({text_length})" for f in df.schema.fields
                     if isinstance(f.dataType, StringType) and f.name in text_columns)


def _execute(spark: SparkSession, settings: JdbcSettings, statements: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k in ("user", "password"):
        v = getattr(settings, k)
        if v:
            props.setProperty(k, v)
    if settings.driver:
        jvm.java.lang.Class.forName(settings.driver)
    conn = jvm.java.sql.DriverManager.getConnection(settings.url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for s in statements:
                stmt.executeUpdate(s)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def upsert_table(df: DataFrame, settings: JdbcSettings, table: str, keys: list[str],
                 text_columns: list[str] = (), index_keys: bool = False) -> None:
    """Replace the target rows sharing ``keys`` with ``df``'s rows; add the rest.

    String keys and ``text_columns`` must never be null; they are stored as
    ``VARCHAR`` so they can be compared.  Other text is stored as the
    database's large-text type.  ``index_keys`` indexes the staged keys, which
    must then be short enough for an index.
    """
    spark = df.sparkSession
    out = _split_nonfinite(df)
    strings = [f.name for f in out.schema.fields if isinstance(f.dataType, StringType)]
    varchar = [c for c in strings
               if c in keys or c in text_columns or c.endswith(NONFINITE_SUFFIX)]
    types = _column_types(out, varchar, settings.text_length)
    base = {**settings.options()}
    writer_opts = dict(base, createTableColumnTypes=types) if types else base
    # Creates the target with the right columns when it does not exist yet.
    (out.limit(0).write.format("jdbc").options(**writer_opts)
     .option("dbtable", table).mode("append").save())
    stage = f"{table}_stage_{uuid.uuid4().hex[:12]}"
    # A task that commits and then runs again stages its rows twice.  The ids
    # tell such copies apart, so that one of each key is taken.
    staged_types = ", ".join(x for x in (types, "stage_id VARCHAR(36)") if x)
    (out.withColumn("stage_id", F.expr("uuid()")).write.format("jdbc")
     .options(**dict(base, createTableColumnTypes=staged_types))
     .option("dbtable", stage).mode("overwrite").save())
    cols = ", ".join(f'"{c}"' for c in out.columns)
    match = " AND ".join(f's."{k}" = {table}."{k}"' for k in keys)
    by_key = ", ".join(f'"{k}"' for k in keys)
    staged = ", ".join(f's."{c}"' for c in out.columns)
    # Without an index, a database may compare every staged row with every other.
    indexes = [f'CREATE INDEX {stage}_i ON {stage} ("stage_id")']
    if index_keys:
        indexes.append(f"CREATE INDEX {stage}_k ON {stage} ({by_key})")
    try:
        _execute(spark, settings, indexes)
        _execute(spark, settings, [
            f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {stage} s WHERE {match})",
            f"INSERT INTO {table} ({cols}) SELECT {staged} FROM {stage} s JOIN "
            f'(SELECT MIN("stage_id") AS one FROM {stage} GROUP BY {by_key}) k ON s."stage_id" = k.one',
        ])
    finally:
        _execute(spark, settings, [f"DROP TABLE {stage}"])


def read_table(spark: SparkSession, settings: JdbcSettings, table: str,
               split_on: str | None = None, parts: int = 8) -> DataFrame:
    """A table written by ``upsert_table``, with non-finite doubles restored.

    ``split_on`` names an integer column; its range is read in ``parts`` tasks.
    """
    reader = spark.read.format("jdbc").options(**settings.options())
    if split_on:
        bounds = f'(SELECT MIN("{split_on}") AS low, MAX("{split_on}") AS high FROM {table}) bounds'
        low, high = reader.option("dbtable", bounds).load().first()
        if low is not None and low < high:
            reader = reader.options(partitionColumn=f'"{split_on}"', lowerBound=low, upperBound=high,
                                    numPartitions=parts)
    return _join_nonfinite(reader.option("dbtable", table).load())
