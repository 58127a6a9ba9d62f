from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators.cleaning import clean, dedup_by_key
from tarmac.plans.corrections import CORRECTED, merge_updates
from tarmac.spec import FLIGHTS
from tarmac.streaming import flights as streams


def _slices(df, column, parts):
    """Rows split into ``parts`` slices in ``column`` order (ties kept together)."""
    ranked = df.withColumn("__r", F.dense_rank().over(Window.orderBy(column)))
    top = ranked.agg(F.max("__r")).first()[0]
    bounds = [round(top * i / parts) for i in range(parts + 1)]
    return [ranked.where((F.col("__r") > lo) & (F.col("__r") <= hi)).drop("__r")
            for lo, hi in zip(bounds, bounds[1:])]


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "flights.parquet"))


def _arrive(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_cleaning_stream_resumes_without_loss_or_repeats(spark, raw):
    root = tempfile.mkdtemp(prefix="tarmac-stream-")
    landing, sink, ck = f"{root}/landing", f"{root}/out", f"{root}/ck"
    slices = _slices(raw, "ingested_at", 4)
    for i, part in enumerate(slices[:2]):
        _arrive(part, landing, f"part{i}")
    streams.run_cleaning(spark, f"{landing}/*", raw.schema, FLIGHTS, sink, ck,
                         max_files_per_trigger=1).awaitTermination()
    for i, part in enumerate(slices[2:], start=2):
        _arrive(part, landing, f"part{i}")
    # A restart over the same checkpoint, and one more run with nothing new.
    streams.run_cleaning(spark, f"{landing}/*", raw.schema, FLIGHTS, sink, ck).awaitTermination()
    streams.run_cleaning(spark, f"{landing}/*", raw.schema, FLIGHTS, sink, ck).awaitTermination()
    got = spark.read.parquet(sink)
    expected = clean(raw, FLIGHTS)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_delay_counts_survive_restarts(spark, raw):
    root = tempfile.mkdtemp(prefix="tarmac-stream-")
    landing, sink, ck = f"{root}/landing", f"{root}/out", f"{root}/ck"
    slices = _slices(raw, "ingested_at", 3)
    for i, part in enumerate(slices):
        _arrive(part, landing, f"part{i}")
        streams.run_delay_counts(spark, f"{landing}/*", raw.schema, FLIGHTS, sink, ck).awaitTermination()
    got = {r["MONTH"]: (r["flights"], r["delayed"]) for r in streams.latest_counts(spark, sink).collect()}
    cleaned = clean(raw, FLIGHTS).where(F.col("MONTH").between(1, 12))
    expected = {r["MONTH"]: (r["f"], r["d"]) for r in cleaned.groupBy("MONTH").agg(
        F.count("*").alias("f"), F.count_if(F.col("DEP_DEL15") == 1).alias("d")).collect()}
    assert got == expected


def test_dedup_stream_emits_each_flight_once(spark, raw):
    root = tempfile.mkdtemp(prefix="tarmac-stream-")
    landing, sink, ck = f"{root}/landing", f"{root}/out", f"{root}/ck"
    for i, part in enumerate(_slices(raw, "ingested_at", 3)):
        _arrive(part, landing, f"part{i}")
        streams.run_dedup(spark, f"{landing}/*", raw.schema, "flight_id", "ingested_at", sink, ck).awaitTermination()
    got = streams.emitted(spark, sink, raw.schema)
    assert got.count() == raw.select("flight_id").distinct().count()
    assert got.groupBy("flight_id").count().where("count > 1").count() == 0


def test_upserts_match_the_batch_merge_with_late_changes(spark, sf0001, raw):
    updates = spark.read.parquet(os.path.join(sf0001, "flight_updates.parquet"))
    root = tempfile.mkdtemp(prefix="tarmac-stream-")
    landing, current, ck = f"{root}/landing", f"{root}/current", f"{root}/ck"
    base = dedup_by_key(raw, "flight_id")
    streams.init_current(base, current)
    # Changes arrive by received time, so a change can come after a newer one.
    # The last part is read with a new checkpoint, which counts batches from 0 again.
    for i, part in enumerate(_slices(updates, "received_at", 3)):
        _arrive(part, landing, f"part{i}")
        streams.run_upserts(spark, f"{landing}/*", updates.schema, current, f"{ck}{i // 2}", "flight_id").awaitTermination()
    expected = sorted(merge_updates(base, updates).collect())
    assert sorted(streams.read_current(spark, current, "flight_id", CORRECTED).select(*raw.columns).collect()) == expected
    # Applying every change once more leaves the table unchanged, and so does compacting it.
    streams.upsert_batch(updates, current, "flight_id")
    compacted = streams.compact_current(spark, current, f"{root}/compacted", "flight_id")
    assert spark.read.parquet(f"{compacted}/changes").count() == updates.select("flight_id").distinct().count()
    for path in (current, compacted):
        assert sorted(streams.read_current(spark, path, "flight_id", CORRECTED).select(*raw.columns).collect()) == expected


def test_a_batch_of_changes_writes_only_its_changes(spark, raw):
    root = tempfile.mkdtemp(prefix="tarmac-stream-")
    schema = "flight_id long, update_id long, changed_at timestamp, change_type string, DEP_DELAY double, DEP_DEL15 double, CANCELLED double, AIR_TIME double"
    flight = raw.where("flight_id is not null").first()["flight_id"]
    rows = [(flight, i, datetime.datetime(2019, 1, 1 + i % 3), "update", float(i), 0.0, 0.0, 9.0) for i in range(9)]
    streams.init_current(dedup_by_key(raw, "flight_id"), root + "/current")
    streams.upsert_batch(spark.createDataFrame(rows, schema), root + "/current", "flight_id")
    assert spark.read.parquet(root + "/current/changes").count() == 1
    row, = streams.read_current(spark, root + "/current", "flight_id", CORRECTED).where(F.col("flight_id") == flight).collect()
    assert row["DEP_DELAY"] == 8.0


def test_dedup_keeps_new_flights_that_arrive_late(spark):
    root = tempfile.mkdtemp(prefix="tarmac-stream-")
    schema = "flight_id long, ingested_at timestamp"
    day = lambda n: datetime.datetime(2019, 1, n)
    for i, rows in enumerate([[(1, day(10))], [(2, day(5)), (3, day(11)), (1, day(10))], [(2, day(5)), (4, None)]]):
        part = spark.createDataFrame(rows, schema)
        _arrive(part, f"{root}/landing", f"part{i}")
        streams.run_dedup(spark, f"{root}/landing/*", part.schema, "flight_id", "ingested_at", f"{root}/out", f"{root}/ck").awaitTermination()
    assert sorted(row.flight_id for row in streams.emitted(spark, f"{root}/out", part.schema).collect()) == [1, 2, 3, 4]


def test_dedup_writes_few_files_for_many_days(spark):
    root = tempfile.mkdtemp(prefix="tarmac-stream-")
    rows = [(i, datetime.datetime(2019, 1, 1) + datetime.timedelta(days=i % 59)) for i in range(590)]
    part = spark.createDataFrame(rows, "flight_id long, ingested_at timestamp")
    for name in ("first", "again"):
        _arrive(part, f"{root}/landing", name)
        streams.run_dedup(spark, f"{root}/landing/*", part.schema, "flight_id", "ingested_at", f"{root}/out", f"{root}/ck").awaitTermination()
    found = streams.emitted(spark, f"{root}/out", part.schema)
    assert sorted(map(tuple, found.collect())) == sorted(rows)
    # Two months, each written by at most eight tasks.
    assert len(found.inputFiles()) <= 16


def test_counts_of_an_unfinished_write_are_not_read(spark, raw):
    root = tempfile.mkdtemp(prefix="tarmac-stream-")
    _arrive(raw, f"{root}/landing", "all")
    streams.run_delay_counts(spark, f"{root}/landing/*", raw.schema, FLIGHTS, f"{root}/out", f"{root}/ck").awaitTermination()
    expected = sorted(streams.latest_counts(spark, f"{root}/out").collect())
    spark.createDataFrame([(1, 1, 1)], "MONTH int, flights long, delayed long").write.parquet(f"{root}/out/counts/{'f' * 32}")
    assert sorted(streams.latest_counts(spark, f"{root}/out").collect()) == expected and len(expected) > 1


def test_windowed_delays_drop_rows_behind_the_watermark(spark):
    root = tempfile.mkdtemp(prefix="tarmac-stream-")
    landing, sink, ck = f"{root}/landing", f"{root}/out", f"{root}/ck"
    schema = "ORIGIN_AIRPORT_ID bigint, FL_DATE date, CRS_DEP_TIME int, DEP_DEL15 double"
    first = spark.createDataFrame([(1, datetime.date(2019, 3, 1), 905, 1.0),
                                   (1, datetime.date(2019, 3, 1), 950, 0.0),
                                   (2, datetime.date(2019, 3, 10), 2400, 1.0)], schema)
    late = spark.createDataFrame([(1, datetime.date(2019, 3, 1), 915, 1.0),
                                  (2, datetime.date(2019, 3, 20), 100, 1.0)], schema)
    _arrive(first, landing, "a")
    streams.run_windowed_delays(spark, f"{landing}/*", first.schema, sink, ck).awaitTermination()
    _arrive(late, landing, "b")
    streams.run_windowed_delays(spark, f"{landing}/*", first.schema, sink, ck).awaitTermination()
    rows = {(r["ORIGIN_AIRPORT_ID"], str(r["window_start"])): (r["flights"], r["delayed"])
            for r in spark.read.parquet(sink).collect()}
    # The 09:15 row of 1 March came after the watermark had passed 8 March.
    assert rows[(1, "2019-03-01 09:00:00")] == (2, 1)
    assert rows[(2, "2019-03-11 00:00:00")] == (1, 1)


def test_windows_still_open_are_counted_once(spark):
    root = tempfile.mkdtemp(prefix="tarmac-stream-")
    schema = "ORIGIN_AIRPORT_ID bigint, FL_DATE date, CRS_DEP_TIME int, DEP_DEL15 double"
    for name, rows in (("a", [(905, 1.0), (950, 0.0), (1000, 0.0)]), ("b", [(915, 1.0), (1100, 1.0)])):
        part = spark.createDataFrame([(1, datetime.date(2019, 3, 1), *row) for row in rows], schema)
        _arrive(part, f"{root}/landing", name)
        streams.run_windowed_delays(spark, f"{root}/landing/*", part.schema, f"{root}/out", f"{root}/ck").awaitTermination()
    rows = streams.latest_windows(spark, f"{root}/out").collect()
    assert sorted((r["window_start"].hour, r["flights"], r["delayed"]) for r in rows) == [(9, 3, 2), (10, 1, 0), (11, 1, 1)]


def test_windows_survive_a_new_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="tarmac-stream-")
    schema = "ORIGIN_AIRPORT_ID bigint, FL_DATE date, CRS_DEP_TIME int, DEP_DEL15 double"
    for name, checkpoint in (("a", "old"), ("b", "old"), ("c", "new")):
        part = spark.createDataFrame([(1, datetime.date(2019, 3, 1), 905, 1.0)], schema)
        _arrive(part, f"{root}/landing", name)
        streams.run_windowed_delays(spark, f"{root}/landing/*", part.schema, f"{root}/out", f"{root}/{checkpoint}").awaitTermination()
    assert [(r["flights"], r["delayed"]) for r in streams.latest_windows(spark, f"{root}/out").collect()] == [(3, 3)]


def test_windowed_stream_matches_batch_windows(spark, sf0001, raw):
    from tarmac.plans.streams import streaming_windowed_delays

    rows = streaming_windowed_delays(spark, sf0001).collect()
    got = {(r["ORIGIN_AIRPORT_ID"], r["window_start"]): (r["flights"], r["delayed"]) for r in rows}
    timed = (raw.where(F.col("ORIGIN_AIRPORT_ID").isNotNull() & F.col("FL_DATE").isNotNull()
                       & F.col("CRS_DEP_TIME").isNotNull())
                .withColumn("departure", streams.scheduled_departure()))
    batch = (timed.groupBy("ORIGIN_AIRPORT_ID", F.window("departure", "1 hour"))
                  .agg(F.count("*").alias("flights"), F.count_if(F.col("DEP_DEL15") == 1).alias("delayed")))
    expected = {(r["ORIGIN_AIRPORT_ID"], r["window"]["start"]): (r["flights"], r["delayed"]) for r in batch.collect()}
    assert got == expected
    assert sum(r["flights"] for r in rows) == timed.count()
