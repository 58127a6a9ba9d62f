"""Each query with reference SQL beside it gives the same rows as DuckDB."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import tarmac.plans
from tests.reference import assert_same_rows, run_sql


def _pairs():
    found = []
    for info in pkgutil.iter_modules(tarmac.plans.__path__):
        module = importlib.import_module(f"tarmac.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_") and attr != "CLEANED_FLIGHTS_SQL":
                name = attr[: -len("_SQL")].lower()
                fn = getattr(module, name, None)
                if callable(fn):
                    found.append(pytest.param(fn, getattr(module, attr), id=name))
    return found


@pytest.mark.parametrize("query, sql", _pairs())
def test_query_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), run_sql(sf001, sql))


@pytest.mark.parametrize("query, sql", _pairs())
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), run_sql(odd_dir, sql))
