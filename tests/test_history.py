"""Versions of records, and reports brought up to date by corrections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tarmac.operators.history import as_of, version_history
from tarmac.plans.corrections import CORRECTED, delay_report, merge_updates, report_corrections
from tarmac.plans.common import flights
from tarmac.sources.tables import read_named


def day(n: int) -> datetime:
    return datetime(2019, 5, n)


def test_versions_of_made_up_records(spark):
    base = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None)], "k int, v string")
    changes = [(10, 1, "update", day(3), "c"), (11, 1, "update", day(2), "d"), (11, 1, "update", day(2), "d"), (12, 1, "update", day(2), "e"),
               (13, 2, "delete", day(1), None), (14, 2, "delete", day(2), None), (15, 2, "update", day(4), "f"), (16, 9, "update", day(1), "g"),
               (17, 3, "update", None, "h")]
    changes = spark.createDataFrame(changes, "update_id int, k int, change_type string, changed_at timestamp, v string")
    history = version_history(base, changes, "k", ["v"])
    assert sorted(tuple(r) for r in history.collect() if r["k"] != 3) == [
        (1, 1, None, day(2), None, "a"), (1, 2, day(2), day(3), 12, "e"), (1, 3, day(3), None, 10, "c"),
        (2, 1, None, day(1), None, "b"), (2, 2, day(4), None, 15, "f")]
    assert [tuple(r) for r in history.where("k = 3").collect()] == [(3, 1, None, None, None, None)]

    def valid(moment):
        return {r["k"]: r["v"] for r in as_of(history, moment).where("k <> 3").collect()}

    assert valid(datetime(2000, 1, 1)) == {1: "a", 2: "b"} and valid(day(1)) == {1: "a"}
    assert valid(day(2)) == {1: "e"} and valid(day(9)) == {1: "c", 2: "f"}


def test_open_versions_are_the_merged_flights(spark, sf001):
    base, updates = flights(spark, sf001), read_named(spark, sf001, "flight_updates")
    latest = version_history(base, updates, "flight_id", CORRECTED).where("valid_to is null").select("flight_id", *CORRECTED)
    merged = merge_updates(base.dropDuplicates(["flight_id"]), updates).select("flight_id", *CORRECTED)
    assert latest.exceptAll(merged).count() == merged.exceptAll(latest).count() == 0


def test_signed_changes_bring_a_report_up_to_date(spark, sf001):
    base, updates = flights(spark, sf001).dropDuplicates(["flight_id"]).cache(), read_named(spark, sf001, "flight_updates")
    added = report_corrections(base, updates).select("MONTH", "flights", "delayed")
    summed = delay_report(base).union(added).groupBy("MONTH").agg(F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"))
    assert sorted(summed.collect()) == sorted(delay_report(merge_updates(base, updates)).collect())
