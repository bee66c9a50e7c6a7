"""Check that every job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from termgrid.catalog import JOBS
from termgrid.statements import sql_statements
from tests.tables import to_multiset, connect

STATEMENTS = sql_statements(without_ids=True)


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected jobs concurrently, since query planning dominates on small tables."""

    def run_job(name, input_dir):
        return JOBS[name](spark, input_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_job_matches_reference_sql(results, request, tables, name):
    expected = connect(request.getfixturevalue(tables)).sql(STATEMENTS[name])
    result = results[name, tables].result()
    assert len(result) > 0, "the tables should give the job something to find"
    assert to_multiset(result.select(expected.columns).to_pylist()) == to_multiset(
        expected.fetchall()
    )
    for generated_ids in result.drop_columns(expected.columns).columns:
        assert generated_ids.null_count == 0 and len(generated_ids.unique()) == len(
            result
        )
