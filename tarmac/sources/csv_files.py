"""Reading CSV files with a header and a declared schema.

Records that do not parse are dropped, or kept apart with their raw text.
Spark's DROPMALFORMED mode decides per query which records are malformed,
because column pruning changes how much of each record is parsed, so a
count and a collect can disagree. Here records are read in PERMISSIVE mode
with a corrupt-record column, which forces every field of every record to
be parsed, and the malformed ones are filtered out afterwards: every query
sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarmac.session import work_folder
from tarmac.sources.tables import read_table, write_table

CORRUPT = "_corrupt_record"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name``, without its folder, and ``line`` for every line but each file's first and blank ones.

    ``path`` names a file, a folder or a pattern. The CSV reader drops each
    file's header, however the file is split among tasks; a separator and quotes
    that text doesn't hold keep every other line as it is.
    """
    options = {"header": "true", "sep": "\u0001", "quote": "\u0000", "escape": "\u0000", "lineSep": "\n", "nullValue": "\u0002"}
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return spark.read.options(**options).schema("line string").csv(path).select(name.alias("file_name"), "line")


def read_csv_records(spark: SparkSession, path: str, schema: StructType | None = None,
                     sep: str = ",") -> DataFrame:
    """All records with a ``_corrupt_record`` column holding the raw text of malformed ones.

    Without a schema the types are inferred, which costs an extra pass.
    """
    reader = spark.read.option("header", "true").option("sep", sep).option("mode", "PERMISSIVE")
    if schema is None:
        inferred = reader.option("inferSchema", "true").csv(path).schema
        schema = StructType(inferred.fields)
    full = StructType([*schema.fields, StructField(CORRUPT, StringType())])
    return (reader.schema(full).option("columnNameOfCorruptRecord", CORRUPT)
                  .option("enforceSchema", "true").csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ",",
             malformed: str = "drop") -> DataFrame:
    """Rows of well-formed records; ``malformed="keep"`` keeps the corrupt-record column.

    The records are parsed once, in full, and stored as Parquet, so that
    whatever columns later queries select, they see the same rows.
    """
    records = read_table(spark, write_table(read_csv_records(spark, path, schema, sep), work_folder(spark, "csv-records")))
    if malformed == "keep":
        return records
    return records.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
