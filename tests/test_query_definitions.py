"""Test every query against its SQL definition.

A single small query leaves most cores idle, so each class runs its queries concurrently before checking the results.
"""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from candlework.operators.segments import SEGMENT_ROWS_SETTING
from candlework.queries.catalog import SQL_DEFINITIONS, QUERIES
from candlework.session import configured, get_target_parallelism
from tests.comparison import assert_same_rows, run_sql

QUERY_GUIDE_PATH = Path(__file__).parents[1] / "docs" / "queries.md"
LARGE_SCALE_SETTINGS = {
    SEGMENT_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Shanghai",
}


def run_selected_queries(request, spark, data_dir: str) -> dict[str, Future[pa.Table]]:
    """Run the queries for the class's selected tests concurrently. Each error is deferred to that query's own test."""
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    }
    with ThreadPoolExecutor(get_target_parallelism(spark)) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, sample_dir):
        return run_selected_queries(request, spark, sample_dir)

    @pytest.mark.parametrize("name", SQL_DEFINITIONS)
    def test_query(self, results, sample_dir, name):
        expected = run_sql(SQL_DEFINITIONS[name], sample_dir)
        assert expected.num_rows
        assert_same_rows(results[name].result(), expected)


class TestEdgeCasesWithLargeScalePlans:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, odd_dir):
        with configured(spark, LARGE_SCALE_SETTINGS):
            return run_selected_queries(request, spark, odd_dir)

    @pytest.mark.parametrize("name", SQL_DEFINITIONS)
    def test_query(self, results, odd_dir, name):
        assert_same_rows(
            results[name].result(), run_sql(SQL_DEFINITIONS[name], odd_dir)
        )


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, empty_dir):
        return run_selected_queries(request, spark, empty_dir)

    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, results, empty_dir, name):
        if name in SQL_DEFINITIONS:
            assert_same_rows(
                results[name].result(), run_sql(SQL_DEFINITIONS[name], empty_dir)
            )
        else:
            assert results[name].result().num_rows == 0

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_guide_lists_output_columns(self, results, name):
        (entry,) = (
            line
            for line in QUERY_GUIDE_PATH.read_text().splitlines()
            if line.startswith(f"| `{name}` |")
        )
        assert entry.endswith(f"| {', '.join(results[name].result().column_names)} |")
