"""Check every query against its reference SQL on the sample and edge-case tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward_tables import EdgeCaseTableGenerator
from tests.building import write_tables
from tests.comparing import assert_matches_sql, sample_dir
from tests.definitions import REFERENCE_SQL


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark, tmp_path_factory) -> Iterator[dict[object, Future]]:
    """Yield a comparison future per selected query, run concurrently since small jobs mostly wait."""
    if request.param == "sample":
        data_dir = sample_dir("sf0.01")
    else:
        data_dir = write_tables(
            tmp_path_factory.mktemp("awkward"), **EdgeCaseTableGenerator(seed=1).all()
        )

    def compare(query) -> int:
        return assert_matches_sql(
            query(spark, data_dir), REFERENCE_SQL[query], data_dir
        )

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    selected_queries = dict.fromkeys(
        test.callspec.params["query"] for test in module_tests
    )
    pool = ThreadPoolExecutor(5)
    yield {query: pool.submit(compare, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    assert comparisons[query].result() > 0
