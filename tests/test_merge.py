from __future__ import annotations

from datetime import datetime

from tarmac.operators.cleaning import dedup_by_key
from tarmac.plans.corrections import merge_updates
from tarmac.session import work_folder
from tarmac.sources.tables import bucketed

BASE = "flight_id bigint, DEP_DELAY double, DEP_DEL15 double, CANCELLED double, AIR_TIME double, TAIL_NUM string"
CHANGES = ("update_id bigint, flight_id bigint, change_type string, changed_at timestamp, received_at timestamp, "
           "DEP_DELAY double, DEP_DEL15 double, CANCELLED double, AIR_TIME double")


def t(h):
    return datetime(2019, 3, 1, h)


def test_latest_change_wins_and_merge_is_idempotent(spark):
    base = spark.createDataFrame([
        (1, 5.0, 0.0, 0.0, 60.0, "A"), (2, 30.0, 1.0, 0.0, 70.0, "B"),
        (3, 0.0, 0.0, 0.0, 80.0, "C"), (4, 1.0, 0.0, 0.0, 90.0, "D"),
    ], BASE)
    changes = spark.createDataFrame([
        # Flight 1: a newer update received before an older one; the newer wins.
        (10, 1, "update", t(5), t(6), 20.0, 1.0, 0.0, 61.0),
        (11, 1, "update", t(4), t(9), 2.0, 0.0, 0.0, 62.0),
        # Flight 2: two changes at the same time; the larger change key wins (a delete).
        (20, 2, "update", t(3), t(3), 1.0, 0.0, 0.0, 71.0),
        (21, 2, "delete", t(3), t(4), None, None, None, None),
        # Flight 3: an update with nulls sets nulls; delivered twice.
        (30, 3, "update", t(2), t(2), None, None, 1.0, None),
        (30, 3, "update", t(2), t(2), None, None, 1.0, None),
        # A change for a flight that is not in the table.
        (40, 99, "update", t(1), t(1), 1.0, 0.0, 0.0, 10.0),
    ], CHANGES)
    merged = merge_updates(base, changes)
    rows = {r["flight_id"]: r for r in merged.collect()}
    assert set(rows) == {1, 3, 4}
    assert (rows[1]["DEP_DELAY"], rows[1]["AIR_TIME"], rows[1]["TAIL_NUM"]) == (20.0, 61.0, "A")
    assert rows[3]["DEP_DELAY"] is None and rows[3]["CANCELLED"] == 1.0
    assert rows[4]["DEP_DELAY"] == 1.0
    again = merge_updates(merged, changes)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_a_bucketed_table_is_not_shuffled_for_a_join(spark):
    rows = spark.range(100).selectExpr("id % 50 as key", "id % 50 as value").union(spark.createDataFrame([(None, 1)], "key long, value long"))
    path, names = work_folder(spark, "test-bucketed"), {t.name for t in spark.catalog.listTables()}
    with bucketed(rows, "key", path, lambda dealt: dedup_by_key(dealt, "key")) as base:
        joined = base.join(spark.range(0, 50, 5).withColumnRenamed("id", "key").hint("merge"), "key")
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert sorted(row.key for row in joined.collect()) == list(range(0, 50, 5))
    assert spark.read.parquet(path).count() == 51
    assert {t.name for t in spark.catalog.listTables()} == names
