"""Check that every job with an exact result matches its reference SQL."""

import pytest

from growthlens.jobs.catalog import discover_jobs, get_reference_sql
from tests.support import assert_matches_sql_definition, precompute_in_threads

JOBS_WITH_SQL_DEFINITION = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir, empty_dir):
    data_dirs = {
        "sample": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def compare(name: str, tables: str) -> None:
        job = JOBS_WITH_SQL_DEFINITION[name]
        assert_matches_sql_definition(
            job, job(spark, data_dirs[tables]), data_dirs[tables]
        )

    yield from precompute_in_threads(request, compare)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons(name, tables)
