"""Intermediate tables of the corpus operators, kept in the session's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.joins import broadcast_if_small
from tarmac.session import work_folder
from tarmac.sources.tables import write_table


# Bytes of rows that Python workers get at a time.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send rows to Python workers in batches of about ``BATCH_BYTES`` inside the block.

    By default a batch is limited by its number of rows, and up to tens of megabytes of long texts
    are then held by the executor and by each worker, in more than one copy.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can reach, so a
    lost executor costs a re-read instead of the work before it.
    """
    with small_batches(df.sparkSession):
        path = write_table(df, work_folder(df.sparkSession, job))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def content_key(text: Column) -> Column:
    """A number that tells rows of one id apart by their texts."""
    return F.xxhash64(text)


def kept_rows(docs: DataFrame, verdicts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``verdicts`` keeps, with all their columns.

    ``verdicts`` has ``id``, ``content`` and ``kept`` for every row. The few rows to
    drop are sought among all, not the many to keep, so that up to the
    broadcast bound no text is shuffled, and beyond it each one once. Of
    repeated rows that are kept, one stays.
    """
    seen = verdicts.groupBy("id", "content").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    special = broadcast_if_small(stored(seen.where("n > 1 or not kept").select("id", "content", "kept"), "special-rows"))
    rows = docs.select(F.col(id_col).alias("id"), content_key(F.col(text_col)).alias("content"), F.struct("*").alias("row"))
    same = rows["id"].eqNullSafe(special["id"]) & (rows["content"] == special["content"])
    marked = rows.join(special, same, "left").select(rows["id"], rows["content"], "row", "kept")
    repeated = marked.where("kept").dropDuplicates(["id", "content"])
    return marked.where("kept is null").select("row.*").union(repeated.select("row.*"))
