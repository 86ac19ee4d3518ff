"""Test that each query with reference SQL returns the same rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tillcast.plans import sql
from tillcast.plans.catalog import QUERIES
from tillcast.sources import files
from tillcast.sources.tables import table_path
from tillcast.sources.topics import BATCH_BYTES_SETTING


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the comparisons for one dataset concurrently, since each spends most of its time waiting.

    The edge-case ("awkward") tables are streamed one file per batch, so rows arrive out of order.
    """
    data_dir, batch_bytes = sample_dir, None
    if request.param == "awkward":
        data_dir = awkward_dir
        batch_bytes = files.size(spark, table_path(data_dir, "forecast_messages")) // 2

    def compare_query(name: str) -> None:
        session = spark.newSession()
        if batch_bytes:
            session.conf.set(BATCH_BYTES_SETTING, batch_bytes)
        assert_matches_sql(
            QUERIES[name](session, data_dir), sql.load_statement(name), data_dir
        )

    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_params = (item.callspec.params for item in test_items)
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare_query, name) for name in query_names}


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
