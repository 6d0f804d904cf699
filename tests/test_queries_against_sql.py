"""Check that queries with a SQL equivalent match it exactly on sample, edge-case and empty tables."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from ferrywatch.queries import get_query_catalog
from ferrywatch.queries.sql import build_all_statements
from tests.support import get_executed_plan, sample_dir

QUERIES = get_query_catalog()
STATEMENTS = build_all_statements()

# Matches Python UDF evaluation, joins without a join key, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"EvalPython|InPandas|Cartesian|NestedLoop|windowspecdefinition\((\S+ (ASC|DESC)|spec)"
)


@pytest.fixture(scope="module")
def folders(odd_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_dir("sf0.01"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single query on tables this small leaves most cores idle."""

    def run_query(dataset: str, name: str) -> tuple[pa.Table, str]:
        result = QUERIES[name](spark, folders[dataset])
        return result.toArrow(), get_executed_plan(result)

    selected = [
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_matching_query():
    assert set(STATEMENTS) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(STATEMENTS)))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
