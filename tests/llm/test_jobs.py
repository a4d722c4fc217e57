"""Test the jobs against their equivalent DuckDB queries on the sample tables."""

import pytest

from tests.support import assert_same_rows, query
from wardlake.duckdb_sql import render_statement
from wardlake.llm import jobs


@pytest.mark.parametrize(
    "job",
    [jobs.contamination_report, jobs.embedding_duplicates, jobs.near_duplicate_groups],
)
def test_job_matches_duckdb_query(spark, sample_dir, job):
    expected = query(
        sample_dir,
        render_statement(job.__name__),
        ("documents", "benchmark", "embeddings"),
    )
    assert_same_rows(job(spark, sample_dir), expected)
