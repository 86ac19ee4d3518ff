"""Tests that queries handle empty input tables, as on a salon chain's first day."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import write_table
from tillcast.plans.catalog import QUERIES
from tillcast.sources.tables import SCHEMAS

# Expected row counts for the queries that return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {"arrival_delay_profile": 7, "stream_online_learning": 1}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


def test_queries_return_expected_row_counts_on_empty_input(spark, empty_dir):
    def count_query_rows(name: str) -> int:
        return len(QUERIES[name](spark.newSession(), empty_dir).collect())

    query_names = [name for name in QUERIES if name != "backfill_forecasts"]
    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(count_query_rows, name) for name in query_names}
    assert {
        name: repr(future.exception())
        for name, future in futures.items()
        if future.exception()
    } == {}
    assert {
        name: future.result() for name, future in futures.items() if future.result()
    } == EMPTY_INPUT_ROW_COUNTS


def test_backfill_raises_without_usable_model_release(spark, empty_dir):
    with pytest.raises(LookupError, match="no usable model release"):
        QUERIES["backfill_forecasts"](spark, empty_dir)
