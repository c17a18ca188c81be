"""Send numpy columns between Spark tasks as packed blocks, one row per block.

Word-level joins move billions of small records.  As single rows each would
cost several times its size; here a task sorts its records by target part and
sends one row per part, whose binary columns hold the values in byte planes, a
layout that Spark's shuffle compression shrinks well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def part_count(spark: SparkSession) -> int:
    """Parts to deal records into: two to each shuffle partition.

    More would keep parts smaller, but the number of blocks sent grows with its square.
    """
    return min(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), 65535)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Part of each 64-bit hash, from its upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.uint16)


def part_of_id(ids: np.ndarray, parts: int) -> np.ndarray:
    """Part of each integer id."""
    return np.mod(ids, parts).astype(np.uint16)


def id_part(column: str, parts: int):
    """The same part as ``part_of_id``, as a Spark column."""
    return F.pmod(F.col(column), F.lit(parts)).cast("int").alias("part")


def spark_schema(*columns: str) -> str:
    return ", ".join(["part int", *(f"{c} binary" for c in columns)])


def pack(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per part present, with the values of its records in input order."""
    order = np.argsort(part, kind="stable")
    found, first = np.unique(part[order], return_index=True)
    bounds = [*first.tolist(), len(part)]
    made = [pa.array(found.astype(np.int32))]
    for values in columns.values():
        sorted_bytes = values.astype(np.int64 if values.dtype != np.uint64 else np.uint64,
                                     copy=False)[order].view(np.uint8).reshape(-1, 8)
        made.append(pa.array([sorted_bytes[a:b].T.tobytes() for a, b in zip(bounds, bounds[1:])],
                             pa.binary()))
    return pa.RecordBatch.from_arrays(made, names=["part", *columns])


def unpack(blocks: pa.ChunkedArray, dtype=np.int64) -> np.ndarray:
    """The values of all blocks, one after the other."""
    found = [np.frombuffer(b.as_buffer(), np.uint8).reshape(8, -1).T for b in blocks
             if b.is_valid]
    if not found:
        return np.empty(0, dtype)
    return np.ascontiguousarray(np.concatenate(found)).reshape(-1).view(dtype)


def regroup(blocks: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` (Arrow table to Arrow table) to all blocks of each part."""
    return blocks.groupBy("part").applyInArrow(function, schema)
