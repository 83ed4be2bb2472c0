"""Every job with a DuckDB statement returns the same rows as DuckDB does."""

import pytest

from shoplens.testing import duckdb_frame, frames_match
from tests.registry import STATED


@pytest.mark.parametrize("name", sorted(STATED))
def test_matches_duckdb_at_small_scale(spark, sf001, name):
    job, sql = STATED[name]
    ok, message = frames_match(job(spark, sf001).toPandas(), duckdb_frame(sql, sf001))
    assert ok, message


@pytest.mark.parametrize("name", sorted(STATED))
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    job, sql = STATED[name]
    ok, message = frames_match(job(spark, odd).toPandas(), duckdb_frame(sql, odd))
    assert ok, message


@pytest.mark.parametrize("name", sorted(STATED))
def test_statements_do_not_depend_on_the_time_zone(sf0001, name):
    _, sql = STATED[name]
    ok, message = frames_match(duckdb_frame(sql, sf0001), duckdb_frame(sql, sf0001, "America/New_York"))
    assert ok, message
