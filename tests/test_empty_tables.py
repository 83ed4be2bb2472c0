"""Every job with a DuckDB statement also runs on empty tables and agrees with DuckDB."""

import os

import pyarrow.parquet as pq
import pytest

from shoplens.schema import TABLE_SCHEMAS
from shoplens.testing import duckdb_frame, frames_match
from tests.registry import STATED


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLE_SCHEMAS.items():
        table = spark.createDataFrame([], schema).toArrow()
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(STATED))
def test_empty_tables(spark, empty_dir, name):
    job, sql = STATED[name]
    ok, message = frames_match(job(spark, empty_dir).toPandas(), duckdb_frame(sql, empty_dir))
    assert ok, message
