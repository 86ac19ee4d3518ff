"""Tests for table storage under batch replays, interrupted writes and concurrent writers."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    naive_utc,
    make_df,
    make_sale_payload,
    make_sales_df,
    aware_utc,
)
from tests.compare import assert_rows_equal, collect_rows
from tillcast.batch import upkeep
from tillcast.batch.backfill import backfill, forecast_table
from tillcast.batch.daily_totals import DailyTotals
from tillcast.models.basic import MultiplierModel
from tillcast.sources.batch_log import BatchId, BatchLog
from tillcast.sources.scratch import scratch_folder, scratch_scope
from tillcast.sources.topics import FolderTopic
from tillcast.sources.versioned_table import VersionedTable

KEY_VALUE_SCHEMA = "part_key INT, value BIGINT"


def add_values(rows):
    return rows.groupBy("part_key").agg(F.sum("value").alias("value"))


def failing(rows):
    return rows.where(F.raise_error(F.lit("the executor is gone")).isNull())


def inject_commit_failure(monkeypatch):
    """Make a commit fail after writing its data but before creating the version file."""

    def raise_os_error(*_):
        raise OSError("interrupted")

    monkeypatch.setattr("tillcast.sources.files.create_file", raise_os_error)


def test_scratch_folder_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    with scratch_scope():
        outer_dir = Path(scratch_folder(spark, "outer").path)
        with scratch_scope():
            inner_dir = Path(scratch_folder(spark, "inner").path)
        assert outer_dir.exists() and not inner_dir.exists()
    unscoped_dir = Path(scratch_folder(spark, "lasting").path)
    assert unscoped_dir.exists() and not outer_dir.exists()
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = Mock(conf={}, sparkContext=spark_context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "rows")


def test_batch_log_append_is_idempotent_and_atomic(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    log.append(make_df(spark, [(1, 10), (2, 5)], KEY_VALUE_SCHEMA), BatchId("job", 0))
    replayed_df = log.append(
        make_df(spark, [(1, 99)], KEY_VALUE_SCHEMA), BatchId("job", 0)
    )
    with pytest.raises(PySparkException):
        log.append(
            failing(make_df(spark, [(1, 77)], KEY_VALUE_SCHEMA)), BatchId("job", 1)
        )
    log.append(make_df(spark, [(1, None)], KEY_VALUE_SCHEMA), BatchId("job", 1))

    assert_rows_equal(replayed_df, [(1, 10), (2, 5)])
    assert_rows_equal(log.read(), [(1, 10, 0), (2, 5, 0), (1, None, 1)])
    assert_rows_equal(log.latest(["part_key"]), [(1, None), (2, 5)])


def test_batch_from_another_job_is_not_treated_as_replay(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    log.append(make_df(spark, [(1, 10)], KEY_VALUE_SCHEMA), BatchId("job", 0))
    with pytest.raises(ValueError, match="another progress folder"):
        log.append(make_df(spark, [(1, 10)], KEY_VALUE_SCHEMA), BatchId("other", 0))


def test_folder_topic_raises_on_write_conflict(spark, tmp_path, monkeypatch):
    topic = FolderTopic(str(tmp_path))
    message_df = spark.range(1).select(F.lit("{}").alias("payload"))
    topic.write(message_df)
    topic.write(message_df)
    assert (
        topic.read(spark).select("msg_partition", "msg_offset").distinct().count() == 2
    )

    monkeypatch.setattr(BatchLog, "batch_numbers", lambda log: [0])
    with pytest.raises(FileExistsError):
        topic.write(message_df)


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), F.col("part_key"))
    table.merge_batch(
        make_df(spark, [(1, 1), (2, 2), (None, 3)], KEY_VALUE_SCHEMA),
        add_values,
        BatchId("j", 0),
    )
    old_folders = table.current().folders
    for _ in range(2):
        table.merge_batch(
            make_df(spark, [(2, 5), (4, 4)], KEY_VALUE_SCHEMA),
            add_values,
            BatchId("j", 1),
        )

    assert_rows_equal(table.read(), [(1, 1), (2, 7), (None, 3), (4, 4)])
    assert {
        name
        for name in old_folders
        if table.current().folders[name] != old_folders[name]
    } == {"2"}
    assert table.unused_folders() == [f"{tmp_path}/{old_folders['2']}"]


def test_current_returns_latest_version_after_each_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for next_version in range(9):
        assert table.current().number == next_version - 1
        table.replace(spark.range(1))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(make_df(spark, [(1, 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(failing(table.read()))
    assert_rows_equal(table.read(), [(1, 1)])


def test_commit_from_stale_version_fails(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(make_df(spark, [(1, 1)], KEY_VALUE_SCHEMA))
    stale_version = table.current()
    table.replace(make_df(spark, [(1, 2)], KEY_VALUE_SCHEMA))
    with pytest.raises(FileExistsError):
        table.replace(make_df(spark, [(1, 3)], KEY_VALUE_SCHEMA), base=stale_version)
    assert_rows_equal(table.read(), [(1, 2)])
    assert len(table.unused_folders()) == 2


def test_daily_totals_merge_each_message_exactly_once_in_any_order(
    spark, tmp_path, monkeypatch
):
    def make_messages_df(*offsets):
        payload = make_sale_payload("a", "2025-01-31 10:00:00", 1.0)
        return make_df(
            spark,
            [(0, n, naive_utc("2025-02-01"), payload) for n in offsets],
            "sale_messages",
        )

    totals = DailyTotals(spark, str(tmp_path))
    totals.load_archive(
        make_sales_df(spark, [("a", "2025-01-31", 100.0), ("a", "2025-02-01", 7.0)])
    )
    assert totals.merge(make_messages_df(63, 64, 64, 5000)) == 3
    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        inject_commit_failure(patch)
        totals.merge(make_messages_df(1, 2))
    assert totals.read().agg(F.sum("total")).first()[0] == 110.0

    assert totals.merge(make_messages_df(0, 1, 63, 127, 5000)) == 3
    assert totals.merge(make_messages_df(0, 1, 63, 64, 127, 5000)) == 0
    assert_rows_equal(
        totals.read(),
        [
            ("a", date(2025, 1, 31), 7, 106.0, "updated"),
            ("a", date(2025, 2, 1), 1, 7.0, "kept"),
        ],
    )


def test_backfill_overwrites_only_requested_date_range(spark, tmp_path):
    days = ["2025-01-31", "2025-02-01", "2025-02-02", "2025-02-03", "2025-02-04"]
    sales = [("a", f"{day} 23:59:59", 1.0) for day in days]
    backfill(make_sales_df(spark, sales), str(tmp_path), MultiplierModel(10, 1))
    corrected_df = make_sales_df(spark, sales[:2] + sales[3:])
    backfill(
        corrected_df,
        str(tmp_path),
        MultiplierModel(20, 1),
        date(2025, 2, 2),
        date(2025, 2, 3),
    )

    stored_df = (
        forecast_table(spark, str(tmp_path))
        .read()
        .select("date_predict", "revenue_month")
    )
    assert_rows_equal(
        stored_df, [(days[0], 10.0), (days[1], 10.0), (days[3], 20.0), (days[4], 10.0)]
    )


def test_compaction_is_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    write_times = {
        1: naive_utc("2025-05-01"),
        2: naive_utc("2025-05-02"),
        3: naive_utc("2025-05-18"),
    }
    rows = [
        (n, write_times[n], None, None, None, float("nan"), None)
        for n in (1, 2, 2, 3, 3)
    ]
    log_df = make_df(spark, rows, "forecast_log")
    cutoff = aware_utc("2025-05-18")
    table = VersionedTable(spark, str(tmp_path))
    table.replace(log_df)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        inject_commit_failure(patch)
        upkeep.compact_history(table, cutoff)
    assert_rows_equal(table.read(), rows)

    for additions_df in (None, None, log_df):
        upkeep.compact_history(table, cutoff, additions_df)
        assert_rows_equal(table.read(), [rows[1], rows[3]])


def test_daily_summaries_are_overwritten_by_date_range(spark, tmp_path):
    sales_df = make_sales_df(
        spark, [("a", "2025-01-01", 1.0), ("a", "2025-01-02", 1.0)]
    )
    upkeep.summarize_days(sales_df, str(tmp_path))
    upkeep.summarize_days(
        sales_df.union(sales_df), str(tmp_path), first=date(2025, 1, 2)
    )
    stored_df = upkeep.read_day_summaries(spark, str(tmp_path)).select(
        "sale_date", "sale_count"
    )
    assert sorted(collect_rows(stored_df)) == [
        (date(2025, 1, 1), 1),
        (date(2025, 1, 2), 2),
    ]
