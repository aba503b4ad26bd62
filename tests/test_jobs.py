"""Tests that every job runs on sample, edge-case and empty tables and exactly matches its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom.plans import examples
from riskloom.plans.catalog import get_all_jobs
from riskloom.schemas import INPUT_TABLES
from tests.awkward import make_edge_case_tables
from tests.building import store
from tests.comparing import assert_matches_sql, get_reference_sql

JOBS = get_all_jobs()


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, tmp_path_factory):
    """Yield futures for the selected checks, run concurrently because one small job leaves most cores idle."""
    input_dirs = {
        "sample": sample_dir,
        "awkward": store(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
        ),
        "empty": store(
            tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_TABLES}
        ),
    }

    def check_job(name: str, tables: str) -> None:
        result = getattr(examples, name, JOBS[name])(spark, input_dirs[tables])
        if reference_sql := get_reference_sql(JOBS[name]):
            assert_matches_sql(result, reference_sql, input_dirs[tables])
        else:
            assert (result.toArrow().num_rows == 0) == (tables == "empty")

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(check_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job(checks, name, tables):
    checks[name, tables].result()
