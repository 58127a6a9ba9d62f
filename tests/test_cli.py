from __future__ import annotations
from tarmac.sources.tables import materialized


def test_materialized_releases_the_cache(spark):
    df = spark.range(100)
    with materialized(df) as cached:
        assert cached.count() == 100
        assert cached.is_cached
    assert not df.is_cached
