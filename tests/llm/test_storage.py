"""Storing intermediate tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from tarmac.llm.storage import stored


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    found = stored(texts.mapInArrow(sizes, "rows long, size long"), "batch-sizes").collect()
    assert sum(row.rows for row in found) == 300
    assert max(row.size for row in found) < 8 << 20
    assert spark.conf.get(setting, None) == before
