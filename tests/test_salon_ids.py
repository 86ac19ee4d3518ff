"""Tests for merging the totals of misspelt salon IDs."""

import pytest

from tests.builders import make_df, read_payloads, make_sales_df
from tests.compare import assert_rows_equal
from tillcast.batch import salon_ids
from tillcast.batch.daily_totals import DailyTotals
from tillcast.models.basic import MultiplierModel
from tillcast.sources.topics import FolderTopic
from tillcast.sources.versioned_table import VersionedTable

FIRST, SECOND = "2024-03-01", "2024-03-02"


@pytest.mark.parametrize(
    "crash_in", [(VersionedTable, "replace"), (salon_ids, "publish_once")]
)
def test_totals_are_merged_and_published_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, crash_in
):
    salons_df = make_df(spark, [("a",), ("b",), ("B",), ("é",)], "id_salon STRING")
    unaffected_sales = [
        ("B", FIRST, 1.0),
        ("É", FIRST, 1.0),
        ("\ta", FIRST, 1.0),
        ("a", "2024-05-01", 1.0),
    ]
    sales_to_merge = [
        ("a", FIRST, 10.0),
        (" A", FIRST, 20.0),
        ("a ", FIRST, 40.0),
        ("A", SECOND, 0.0),
    ]
    totals = DailyTotals(spark, f"{tmp_path}/totals")
    topic = FolderTopic(f"{tmp_path}/topic")
    totals.load_archive(make_sales_df(spark, unaffected_sales + sales_to_merge))

    def run_merge() -> int:
        return salon_ids.merge_ids(
            totals.table, salons_df, topic, MultiplierModel(2, 1)
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(*crash_in, lambda *_, **__: 1 / 0)
        run_merge()
    assert totals.read().groupBy().sum("total").first()[0] == 74
    assert run_merge() == 5
    version = totals.table.current()
    assert (run_merge(), totals.table.current()) == (0, version)

    expected = [(salon, 1, 1.0) for salon, _, _ in unaffected_sales] + [
        ("a", 3, 70.0),
        ("a", 1, 0.0),
    ]
    assert_rows_equal(totals.read().select("id_salon", "sale_count", "total"), expected)
    retractions = [(salon, day, None, None) for salon, day, _ in sales_to_merge[1:]]
    assert_rows_equal(
        [tuple(message.values()) for message in read_payloads(spark, topic)],
        [*retractions, ("a", FIRST, 140.0, 70.0), ("a", SECOND, 0.0, 0.0)],
    )
    retractions_df = salon_ids.read_corrections(totals.table).where(
        "action = 'withdrawn'"
    )
    assert_rows_equal(
        retractions_df.select("id_salon", "merged_into"),
        [(row[0], "a") for row in retractions],
    )
