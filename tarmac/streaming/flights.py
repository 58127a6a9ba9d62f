"""Structured Streaming jobs over flight rows and their corrections.

Sources are folders (or glob patterns) of Parquet files that grow as rows
are loaded; each job keeps its progress in a checkpoint folder, so it can
be stopped and restarted any number of times without losing or repeating
rows. A batch that is tried again changes nothing: the Parquet file sink has a
commit log, and the other sinks only add rows whose repetition readers or the
next write see. Nothing written earlier is replaced or deleted.

``trigger_once=True`` (the default) processes everything available and
stops, which suits scheduled runs; pass ``False`` for a query that keeps
running and polls for new files.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from tarmac.functions.rules import passes_cleaning
from tarmac.operators.cleaning import conformed_columns
from tarmac.operators.merge import apply_changes, latest_changes
from tarmac.spec import TableSpec

FINISHED_SCHEMA = "finished_at string, batch_id bigint, attempt string"
# The first day of the month by which a deduplicating stream stores its output.
LOAD_DATE = "_load_date"
# The batch that wrote a window's counts.
BATCH = "_batch"
CHANGE_ORDER = ("changed_at", "update_id")


def read_stream(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(writer, trigger_once: bool, path: str | None = None) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start(path) if path else writer.start()


def clean_stream(stream: DataFrame, spec: TableSpec) -> DataFrame:
    """Each row cleaned on its own, with the same rules and casts as the batch cleaning."""
    return stream.where(passes_cleaning(stream, spec)).select(*conformed_columns(stream, spec))


def run_cleaning(spark: SparkSession, source: str, schema: StructType, spec: TableSpec, sink: str,
                 checkpoint: str, trigger_once: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append cleaned rows to a Parquet table as rows arrive."""
    cleaned = clean_stream(read_stream(spark, source, schema, max_files_per_trigger), spec)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
                     .option("checkpointLocation", checkpoint))
    return _start(writer, trigger_once, sink)


def run_delay_counts(spark: SparkSession, source: str, schema: StructType, spec: TableSpec, sink: str,
                     checkpoint: str, month: str = "MONTH", trigger_once: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running counts of cleaned rows and delayed rows per month 1..12.

    The counts live in the query's state store (in the checkpoint), so they
    survive restarts. After each batch the full current table is written to
    a new folder ``<sink>/counts/<id>``, which is recorded in ``<sink>/finished``
    once it is complete; nothing is replaced. Read the latest counts with
    :func:`latest_counts`.
    """
    cleaned = clean_stream(read_stream(spark, source, schema, max_files_per_trigger), spec)
    counts = (cleaned.where(F.col(month).between(1, 12))
                     .groupBy(month)
                     .agg(F.count(F.lit(1)).alias("flights"),
                          F.count_if(F.col(spec.label) == 1).alias("delayed")))

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(f"{sink}/counts/{attempt}")
        now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
        finished = spark.createDataFrame([(now, batch_id, attempt)], FINISHED_SCHEMA)
        finished.coalesce(1).write.mode("append").parquet(f"{sink}/finished")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
                    .option("checkpointLocation", checkpoint))
    return _start(writer, trigger_once)


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The counts that were completed last; a write that broke off is never read."""
    finished = spark.read.schema(FINISHED_SCHEMA).parquet(f"{sink}/finished")
    attempt = finished.agg(F.max_by("attempt", F.struct("finished_at", "batch_id"))).first()[0]
    return spark.read.parquet(f"{sink}/counts/{attempt}")


def run_dedup(spark: SparkSession, source: str, schema: StructType, key: str, event_time: str, sink: str,
              checkpoint: str, trigger_once: bool = True,
              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit each key once, in whatever order the files arrive.

    Copies of a row share ``event_time``, so the output is stored by its month
    and a batch is compared only with what was emitted for the months it
    holds. By single days, each task would write hundreds of small files. There is no watermark and so no row is too late. A batch that is
    tried again finds its own rows there and adds nothing. Read the rows with
    :func:`emitted`.
    """
    stream = read_stream(spark, source, schema, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.to_date(event_time), F.lit("1970-01-01").cast("date"))
        month = F.trunc(day, "month").alias(LOAD_DATE)
        months = [row[0] for row in batch.select(month).distinct().collect()]
        fresh = batch.dropDuplicates([key]).select("*", month)
        try:
            before = spark.read.schema(fresh.schema).parquet(sink).where(F.trunc(LOAD_DATE, "month").isin(months))
            known = before.select(F.col(key).alias("_known"))
            fresh = fresh.join(known, F.col(key).eqNullSafe(F.col("_known")), "left_anti")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        fresh.write.mode("append").partitionBy(LOAD_DATE).parquet(sink)

    return _start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger_once)


def emitted(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The rows a deduplicating stream has emitted."""
    return spark.read.schema(StructType([*schema.fields, StructField(LOAD_DATE, DateType())])).parquet(sink).drop(LOAD_DATE)


def scheduled_departure(date: str = "FL_DATE", hhmm: str = "CRS_DEP_TIME") -> Column:
    """Scheduled departure as a timestamp: the flight date plus the hhmm time (2400 is midnight next day)."""
    seconds = (F.unix_date(F.col(date)).cast("bigint") * 86400
               + F.floor(F.col(hhmm) / 100).cast("bigint") * 3600
               + (F.col(hhmm) % 100).cast("bigint") * 60)
    return F.timestamp_seconds(seconds)


def run_windowed_delays(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                        group: str = "ORIGIN_AIRPORT_ID", label: str = "DEP_DEL15", window: str = "1 hour",
                        delay: str = "2 days", trigger_once: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Flights and delayed departures per group in windows of scheduled departure time.

    Rows whose scheduled departure is older than the watermark (the latest
    departure seen minus ``delay``) are dropped. Each batch adds the new counts
    of the windows it changed, those still open included; a window never changes
    once the watermark has passed its end. Read the counts with
    :func:`latest_windows`.
    """
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    timed = (stream.where(F.col(group).isNotNull() & F.col("FL_DATE").isNotNull()
                          & F.col("CRS_DEP_TIME").isNotNull())
                   .withColumn("departure", scheduled_departure()))
    counts = (timed.withWatermark("departure", delay)
                   .groupBy(F.col(group), F.window("departure", window))
                   .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col(label) == 1).alias("delayed")))
    out = counts.select(F.col(group), F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"), "flights", "delayed")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink)

    writer = out.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger_once)


def latest_windows(spark: SparkSession, sink: str, group: str = "ORIGIN_AIRPORT_ID") -> DataFrame:
    """Every window with its largest counts: they only grow, also where a new checkpoint started to count again."""
    return (spark.read.parquet(sink).groupBy(group, "window_start", "window_end")
                 .agg(F.max(F.struct("flights", "delayed")).alias("last"))
                 .select(group, "window_start", "window_end", "last.flights", "last.delayed"))


def init_current(base: DataFrame, path: str) -> str:
    """Store ``base`` (one row per key) as the current table of a new folder.

    The folder holds the base, which never changes, and the changes applied to
    it since, which are only ever added to.
    """
    base.write.mode("errorifexists").parquet(f"{path}/base")
    return path


def upsert_batch(changes: DataFrame, path: str, key: str, order: tuple[str, ...] = CHANGE_ORDER) -> None:
    """Add one batch of changes to a current table: the latest of each key, and nothing else, is written.

    Which change holds is settled by ``order`` when the table is read, so late
    deliveries, repeated batches and new checkpoints all end in the same table.
    """
    latest_changes(changes, key, list(order)).write.mode("append").parquet(f"{path}/changes")


def stored_changes(spark: SparkSession, path: str, key: str, order: tuple[str, ...] = CHANGE_ORDER) -> DataFrame | None:
    """The latest stored change of each key; None if no batch has come yet."""
    try:
        return latest_changes(spark.read.parquet(f"{path}/changes"), key, list(order))
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_current(spark: SparkSession, path: str, key: str, values: list[str]) -> DataFrame:
    """The current rows: the base with the latest change of each key applied."""
    base, changes = spark.read.parquet(f"{path}/base"), stored_changes(spark, path, key)
    return base if changes is None else apply_changes(base, changes, key, values)


def compact_current(spark: SparkSession, path: str, target: str, key: str) -> str:
    """Copy a current table to the new folder ``target`` with one change a key.

    Run it when a table has gathered many changes, between two runs of the
    stream, and let the next run go on in ``target``.
    """
    init_current(spark.read.parquet(f"{path}/base"), target)
    changes = stored_changes(spark, path, key)
    if changes is not None:
        changes.write.mode("errorifexists").parquet(f"{target}/changes")
    return target


def run_upserts(spark: SparkSession, source: str, schema: StructType, path: str, checkpoint: str, key: str,
                trigger_once: bool = True,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Apply corrections to the stored current table as they arrive."""
    stream = read_stream(spark, source, schema, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, path, key)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _start(writer, trigger_once)
