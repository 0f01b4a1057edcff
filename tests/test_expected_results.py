"""Compare every query that can be expressed in SQL against its reference SQL, run in DuckDB."""

import json
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from promolake import expected
from promolake.queries import all_queries
from tests.helpers import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    get_expected_result,
    settings,
    run_cases_concurrently,
)

QUERIES = all_queries()
QUERIES_WITH_EXPECTED_SQL = [name for name in QUERIES if name in expected.names()]
EXPECTED_COLUMNS = json.loads(
    Path(__file__).with_name("result_columns.json").read_text("utf-8")
)


def run_queries(request, spark, data_dir: str):
    return run_cases_concurrently(
        request, lambda name: QUERIES[name](spark, data_dir).toArrow()
    )


@pytest.fixture(scope="module")
def typical_results(request, spark, small_dir):
    return run_queries(request, spark, small_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        return run_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_reference_on_typical_data(typical_results, small_dir, name):
    assert_same_rows(
        typical_results[name].result(), get_expected_result(name, small_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_reference_on_edge_cases_without_broadcasts(
    awkward_results, awkward_dir, name
):
    expected_result = get_expected_result(name, awkward_dir)
    assert expected_result.num_rows
    assert_same_rows(awkward_results[name].result(), expected_result)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(empty_results, empty_dir, name):
    expected_result = (
        get_expected_result(name, empty_dir)
        if name in QUERIES_WITH_EXPECTED_SQL
        else []
    )
    result = empty_results[name].result()
    has_row_per_column = name in ("approx_column_profile", "warehouse_data_dictionary")
    assert_same_rows(
        result.filter(pc.field("n_rows") > 0) if has_row_per_column else result,
        expected_result,
    )


@pytest.mark.parametrize("name", EXPECTED_COLUMNS)
def test_query_returns_expected_schema(empty_results, name):
    schema = from_arrow_schema(empty_results[name].result().schema)
    assert (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        == EXPECTED_COLUMNS[name]
    )
