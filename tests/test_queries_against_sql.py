"""Compare each query with its SQL equivalent, if any, on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hoopstar.queries import sql
from hoopstar.queries.catalog import QUERIES
from tests.support.compare import assert_matches_sql
from tests.support.plans import assert_scalable, before_every_write

CASES = [
    (name, data)
    for name in QUERIES
    if name in sql.names()
    for data in ("small_dir", "awkward_dir", "empty_dir")
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since one query on small tables leaves most cores idle."""

    def check_query(name: str, data_dir: str) -> None:
        result = QUERIES[name](spark, data_dir)
        assert_scalable(result)
        assert_matches_sql(result, data_dir, name)

    selected_cases = [
        i.callspec.params for i in request.session.items if i.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    with before_every_write(assert_scalable):
        yield {
            (case["name"], case["data"]): pool.submit(
                check_query, case["name"], request.getfixturevalue(case["data"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
