"""Reading and writing tables as Parquet.

Paths are passed straight to Spark, so any Hadoop file system URI works
(``file://``, ``hdfs://``, ``s3a://``, ``gs://``, ...).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tarmac.session import run_stamp


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table back; its schema travels with the files."""
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at a new ``path``; by default an existing path is an error."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_snapshot(df: DataFrame, root: str, prefix: str = "snapshot", run_id: str | None = None,
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new folder named ``<prefix>_<yyyyMMdd_HHmmss_micros>`` and return its path.

    The write fails instead of replacing anything if the folder exists, so
    earlier snapshots are never overwritten.
    """
    path = f"{root.rstrip('/')}/{prefix}_{run_id or run_stamp()}"
    return write_table(df, path, partition_by=partition_by, mode="errorifexists")


def schema_listing(df: DataFrame) -> DataFrame:
    """Columns of ``df`` in order: position (from 1), column_name and data_type."""
    spark = df.sparkSession
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


@contextmanager
def materialized(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for the actions inside the block and release it after.

    Use it when a few actions (a count and a write, say) read the same rows,
    so the source is read and cleaned once; the rows spill to disk rather
    than being recomputed if memory runs short.
    """
    cached = df.persist(level)
    try:
        yield cached
    finally:
        cached.unpersist()


@contextmanager
def bucketed(df: DataFrame, key: str, path: str, change: Callable[[DataFrame], DataFrame], rows: int = 500_000) -> Iterator[DataFrame]:
    """Store ``change(df)`` at a new ``path`` in buckets of ``key`` and give it for the block.

    A join on ``key`` inside the block then shuffles the other table alone, and
    so does ``change`` no more than once. The files stay; the name that the
    buckets need in the session's catalog is dropped after the block.
    """
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    buckets = max(spark.sparkContext.defaultParallelism, -(-df.count() // rows))
    dealt = change(df.repartition(buckets, key))
    dealt.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
