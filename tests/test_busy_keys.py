"""Tests that order-dependent queries stay exact under skew, with a third of rows on one key."""

import pyarrow.parquet as pq
import pytest

from tests.builders import naive_utc, forecast, make_sale_payload, write_table
from tests.compare import assert_matches_sql, collect_rows
from tillcast.operators import ordering
from tillcast.plans import sql
from tillcast.plans.catalog import QUERIES
from tillcast.sources.tables import SCHEMAS, table_path

HOT_KEY = ("salon_001", naive_utc("2025-04-20 09:00"))

# Per-table transforms applied to every third row to assign the hot key or a duplicate payload.
SKEW_TRANSFORMS = {
    "salon_receipts": lambda row: (*HOT_KEY, *row[2:]),
    "forecast_log": lambda row: (*row[:2], *HOT_KEY, *row[4:]),
    "sale_messages": lambda row: (
        *row[:3],
        make_sale_payload("salon_001", "2025-07-20 09:00:00", 5.0),
    ),
    "forecast_messages": lambda row: (
        row[0] + 10,
        *row[1:3],
        forecast("salon_001", "2025-07-20", 10.0 ** (row[1] % 3)),
    ),
}


@pytest.fixture(scope="module")
def crowded_dir(awkward_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("crowded")
    for name in SCHEMAS:
        rows = collect_rows(pq.read_table(table_path(awkward_dir, name)))
        if name in SKEW_TRANSFORMS:
            rows[::3] = map(SKEW_TRANSFORMS[name], rows[::3])
        write_table(data_dir, name, rows, files=4)
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "resent_messages",
        "forecast_latency",
        "placeholder_forecast_audit",
        "stream_forecast_jumps",
    ],
)
def test_hot_key_splitting_preserves_results(spark, crowded_dir, monkeypatch, name):
    fold_calls = []

    def spy_on_fold(*args, original=ordering._fold_in_chunks):
        fold_calls.append(args)
        return original(*args)

    monkeypatch.setattr(ordering, "MIN_SPLIT_ROWS", 1)
    monkeypatch.setattr(ordering, "_fold_in_chunks", spy_on_fold)
    assert_matches_sql(
        QUERIES[name](spark, crowded_dir), sql.load_statement(name), crowded_dir
    )
    assert fold_calls
