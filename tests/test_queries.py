"""Tests for standard queries against their reference SQL, where available, and for all queries on empty tables."""

from functools import partial

import pytest

from clicktide.plans.catalog import QUERIES, get_reference_sql
from tests.support import assert_matches_sql, run_checks_concurrently

QUERIES_WITH_SQL = sorted(name for name in QUERIES if get_reference_sql(name))
CASES = [
    *[pytest.param(name, "awkward_shop") for name in QUERIES_WITH_SQL],
    *[
        pytest.param(name, "medium_shop", marks=pytest.mark.thorough)
        for name in QUERIES_WITH_SQL
    ],
    *[
        pytest.param(name, "empty_shop", marks=pytest.mark.thorough)
        for name in sorted(QUERIES)
    ],
]


def compare(name, data_dir, spark):
    result_df = QUERIES[name](spark, data_dir)
    if get_reference_sql(name):
        assert_matches_sql(result_df, get_reference_sql(name), data_dir)
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def comparisons(request):
    yield from run_checks_concurrently(
        request,
        lambda name, shop: partial(compare, name, request.getfixturevalue(shop)),
    )


@pytest.mark.parametrize(("name", "shop"), CASES)
def test_query_returns_expected_result(request, comparisons, name, shop):
    comparisons[request.node.nodeid].result()
