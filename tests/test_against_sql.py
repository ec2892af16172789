"""Check that every job with a SQL equivalent returns the same rows, column names and types as DuckDB."""

from pathlib import Path

import duckdb
import pytest

from mailcellar.plans import get_jobs, get_sql_statements
from tests.compare import assert_rows

STATEMENTS = get_sql_statements()
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(spark, data_dir, name)


def assert_matches_sql(spark, data_dir, job_name):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        relation = connection.sql(STATEMENTS[job_name])
        spark_types = [
            SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in relation.types
        ]
        expected_schema = list(zip(relation.columns, spark_types))
        expected_rows = relation.fetchall()

    result_df = get_jobs()[job_name](spark, data_dir)

    assert expected_rows
    assert result_df.dtypes == expected_schema
    assert_rows(result_df, expected_rows)
