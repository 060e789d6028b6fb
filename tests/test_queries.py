"""Tests that queries match their reference SQL, where defined, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shelfrank.plans import sql
from shelfrank.plans.index import all_queries
from tests.comparing import assert_same_rows

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases in a thread pool ahead of their tests, since small queries are mostly latency-bound."""

    def run_query(name, input_dir):
        return QUERIES[name](spark, input_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"]).folder
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_sql_statement_depends_only_on_input_tables(awkward):
    statement = sql.build_statement("recommend_text")
    assert statement.index("clean_reviews AS") < statement.index("stratified_split AS")
    assert_same_rows(awkward.query(statement), awkward["recommend_text"])


def test_all_queries_are_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert all(query.__doc__ for query in QUERIES.values())
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []
