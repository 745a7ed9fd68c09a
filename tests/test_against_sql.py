"""Tests that queries and jobs match their reference SQL, where available, and that all handle empty tables.

Query planning dominates the runtime on small data, so the selected cases run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spindlebook.catalog import JOBS, QUERIES, STREAMS
from spindlebook.sql_statements import list_statement_names
from tests.support import (
    SMALL_HOT_GROUPS,
    assert_tables_equal,
    run_reference_sql,
    write_tables,
)

ALL_ENTRY_POINTS = {**QUERIES, **JOBS, **STREAMS}
NAMES_WITH_SQL = [name for name in ALL_ENTRY_POINTS if name in list_statement_names()]
# Sketch and k-means results may depend on partitioning.
DETERMINISTIC_WITHOUT_SQL = sorted(
    ALL_ENTRY_POINTS.keys()
    - {*NAMES_WITH_SQL, "approx_setup_quantiles", "machine_profile_clusters"}
)


@pytest.fixture(scope="module")
def data_dirs(medium_dir, rough_dir, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), enterprises=[], machines=[]
    )
    return {
        "ordinary": medium_dir,
        "rough": rough_dir,
        "rough_with_hot_groups": rough_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def result_of(request, spark, data_dirs):
    skew_session = spark.newSession()
    for key, value in SMALL_HOT_GROUPS.items():
        skew_session.conf.set(key, value)

    def run_case(name, dataset):
        return ALL_ENTRY_POINTS[name](
            skew_session if dataset == "rough_with_hot_groups" else spark,
            data_dirs[dataset],
        ).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    # PySpark initializes its first batch handler without a lock, so streaming cases run serially.
    cases = [
        (case["name"], case["data"])
        for case in selected_params
        if case["name"] not in STREAMS
    ]
    pool = ThreadPoolExecutor(4)
    futures = {case: pool.submit(run_case, *case) for case in cases}
    yield lambda *case: futures[case].result() if case in futures else run_case(*case)
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", NAMES_WITH_SQL)
@pytest.mark.parametrize("data", ["ordinary", "rough", "rough_with_hot_groups"])
def test_result_matches_reference_sql(result_of, data_dirs, data, name):
    assert_tables_equal(result_of(name, data), run_reference_sql(name, data_dirs[data]))


@pytest.mark.parametrize("name", DETERMINISTIC_WITHOUT_SQL)
@pytest.mark.parametrize("data", ["rough_with_hot_groups"])
def test_hot_group_splitting_preserves_results_without_reference_sql(
    result_of, data, name
):
    assert_tables_equal(result_of(name, data), result_of(name, "rough"))


@pytest.mark.parametrize("name", ALL_ENTRY_POINTS)
@pytest.mark.parametrize("data", ["empty"])
def test_empty_input_returns_no_rows(result_of, data, name):
    assert result_of(name, data).num_rows == 0
