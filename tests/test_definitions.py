"""Every job that has an SQL definition returns exactly the rows of that definition."""

import inspect
from pathlib import Path

import pytest

import lotwatch
from lotwatch.jobs import JOBS_BY_NAME
from tests.support import assert_matches_sql_definition

SQL_FILES = sorted(Path(lotwatch.__file__).parent.glob("*/**/*.sql"))
JOBS = [JOBS_BY_NAME[path.stem] for path in SQL_FILES]


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_on_sample_tables(spark, sample, job):
    assert_matches_sql_definition(job(spark, sample), job, sample)


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_on_edge_case_tables_without_broadcasts(cluster_like, odd, job):
    assert_matches_sql_definition(job(cluster_like, odd), job, odd)


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_on_empty_tables(spark, empty, job):
    assert_matches_sql_definition(job(spark, empty), job, empty)


def test_each_sql_file_is_in_its_job_directory():
    for path in SQL_FILES:
        assert Path(inspect.getfile(JOBS_BY_NAME[path.stem])).parent == path.parent
