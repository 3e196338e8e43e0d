"""Tests that each query with a reference SQL statement matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from churnlake.cli.reports import QUERIES
from tests.support import assert_matches_sql

STATEMENTS = {
    name.lower(): statement
    for package in ("plans", "quality", "incremental", "analytics", "streaming")
    for name, statement in vars(import_module(f"churnlake.{package}.sql")).items()
    if name.lower() in QUERIES
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, name, sample_dir, odd_dir, empty_dir):
    """Check the datasets concurrently, which also verifies that runs are isolated."""

    def check_dataset(data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, [sample_dir, odd_dir, empty_dir]))
