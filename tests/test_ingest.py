from __future__ import annotations

import tempfile

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tarmac.operators.cleaning import clean
from tarmac.sources import csv_files
from tarmac.spec import TableSpec

# A made-up export with one case per line: a missing label, a label of 2,
# zero air time, negative distance, a missing carrier, month 13, a null
# month, a short line, a long line and a repeated header.
DIRTY_CSV = """ID,YEAR,MONTH,DAY_OF_MONTH,DAY_OF_WEEK,OP_UNIQUE_CARRIER,ORIGIN_AIRPORT_ID,DEST_AIRPORT_ID,AIR_TIME,DISTANCE,DEP_DEL15
1,2019,1,7,1,AA,10001,10002,60.00,400.00,1.00
2,2019,1,8,2,AA,10002,10001,65.00,400.00,0.00
3,2019,2,3,7,BB,10001,10003,120.00,800.00,1.00
4,2018,2,4,7,BB,10001,10003,120.00,800.00,1.00
5,2019,2,5,2,BB,10001,10003,120.00,800.00,
6,2019,2,6,3,BB,10001,10003,120.00,800.00,2.00
7,2019,3,1,5,CC,10003,10001,0.00,800.00,0.00
8,2019,3,2,6,CC,10003,10001,90.00,-1.00,0.00
9,2019,3,3,7,,10003,10001,90.00,800.00,0.00
10,2019,13,4,1,CC,10003,10001,90.00,900.00,1.00
11,2019,,5,2,CC,10003,10001,90.00,900.00,0.00
12,2019,3
13,2019,3,6,3,CC,10003,10001,90.00,800.00,0.00,extra
ID,YEAR,MONTH,DAY_OF_MONTH,DAY_OF_WEEK,OP_UNIQUE_CARRIER,ORIGIN_AIRPORT_ID,DEST_AIRPORT_ID,AIR_TIME,DISTANCE,DEP_DEL15
"""

DIRTY_SCHEMA = StructType([StructField("ID", IntegerType())] + [
    StructField(n, t) for n, t in [
        ("YEAR", IntegerType()), ("MONTH", IntegerType()), ("DAY_OF_MONTH", IntegerType()),
        ("DAY_OF_WEEK", IntegerType()), ("OP_UNIQUE_CARRIER", StringType()),
        ("ORIGIN_AIRPORT_ID", IntegerType()), ("DEST_AIRPORT_ID", IntegerType()), ("AIR_TIME", DoubleType()),
        ("DISTANCE", DoubleType()), ("DEP_DEL15", DoubleType())]])

SPEC = TableSpec(key="ID", label="DEP_DEL15", guard=("YEAR", 2019),
                 calendar=("MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK"),
                 categorical=("OP_UNIQUE_CARRIER", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"),
                 measures=("AIR_TIME", "DISTANCE"), scaled=("DISTANCE", "AIR_TIME"))


@pytest.fixture(scope="module")
def dirty_path():
    folder = tempfile.mkdtemp(prefix="tarmac-csv-")
    path = f"{folder}/export.csv"
    with open(path, "w") as f:
        f.write(DIRTY_CSV)
    return path


def test_malformed_records_dropped_the_same_for_every_query(spark, dirty_path):
    df = csv_files.read_csv(spark, dirty_path, DIRTY_SCHEMA)
    assert df.count() == 11
    assert len(df.collect()) == 11
    assert df.select("ID").count() == 11
    assert sorted(r["ID"] for r in df.select("ID").collect()) == list(range(1, 12))


def test_cleaning_the_dirty_export(spark, dirty_path):
    df = csv_files.read_csv(spark, dirty_path, DIRTY_SCHEMA)
    kept = clean(df, SPEC)
    assert sorted(r["ID"] for r in kept.collect()) == [1, 2, 3, 10, 11]
    row = kept.where("ID = 1").first()
    assert row["ORIGIN_AIRPORT_ID"] == "10001" and row["DEP_DEL15"] == 1


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
GOOD = "2019,1,5,6,2019-01-05,QX,12,T1,10001,AAA,10002,BBB,930,5.00,0.00,0.00,60.00,400.00"
