"""Tests for inspecting and repartitioning the state of a stopped forecast job."""

import math
from datetime import timedelta

import pytest

from tests.builders import (
    FakeTopic,
    naive_utc,
    drop_last_commit,
    read_payloads,
    make_sale_payload,
)
from tests.compare import assert_rows_equal
from tillcast.batch.resizing import reconcile_state_sums, resize_job
from tillcast.models.basic import MultiplierModel
from tillcast.operators.sales import Grain
from tillcast.session import SHUFFLE_PARTITIONS
from tillcast.sources import files
from tillcast.sources.topics import FolderTopic
from tillcast.streaming.forecasting import ForecastSink, start_forecasts
from tillcast.streaming.runner import RunConfig
from tillcast.streaming.saved_state import SavedState
from tillcast.streaming.totals import LatenessPolicy

DAY = "2024-03-01"


class ResizeHarness:
    """Runs forecast jobs on a shared input topic, each with its own checkpoint and output."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.feed = FakeTopic(base_dir / "the input")

    def catch_up(self, name, **rules):
        output_topic = FolderTopic(f"{self.folder}/{name}-out")
        run_config = RunConfig(f"{self.folder}/{name}", True)
        job_args = (
            self.feed.topic,
            ForecastSink(output_topic),
            run_config,
            MultiplierModel(1, 1),
        )
        start_forecasts(self.spark, *job_args, **rules).awaitTermination()
        return [
            (payload["Id_salon"], payload["revenue_month"])
            for payload in read_payloads(self.spark, output_topic)
        ]

    def resize(self, source_name, target_name, partitions, **rules):
        checkpoint_dirs = (
            f"{self.folder}/{source_name}",
            f"{self.folder}/{target_name}",
        )
        return resize_job(
            self.spark, self.feed.topic, *checkpoint_dirs, partitions, **rules
        ).collect()

    def state(self, name):
        return SavedState(self.spark, RunConfig(f"{self.folder}/{name}"))


@pytest.fixture
def jobs(spark, tmp_path):
    return ResizeHarness(spark, tmp_path)


def test_resized_job_resumes_from_saved_state_and_offsets(jobs):
    other_sales = [make_sale_payload(f"s{n}", DAY, n) for n in range(60)]
    jobs.feed.send(
        make_sale_payload("a", DAY, 1),
        make_sale_payload("a", DAY, 2),
        make_sale_payload("b", DAY, math.nan),
        None,
        *other_sales,
    )
    jobs.catch_up("old")
    jobs.feed.send(make_sale_payload("a", DAY, 10))
    jobs.catch_up("old")
    drop_last_commit(jobs.folder / "old")

    assert jobs.resize("old", "new", 7) == []
    assert jobs.catch_up("new") == [("a", 13)]
    assert jobs.state("new").rows().select("partition_id").distinct().count() == 7
    jobs.feed.send(make_sale_payload("a", DAY, 100))
    assert jobs.catch_up("new") == [("a", 13), ("a", 113)]
    assert jobs.catch_up("old")[-1] == ("a", 113)

    assert jobs.resize("new", "newer", 1) == []
    edge_case_rows = [
        ("a", naive_utc(DAY), 4, 113.0),
        ("b", naive_utc(DAY), 1, math.nan),
        (None, None, 1, None),
    ]
    unchanged_rows = [(f"s{n}", naive_utc(DAY), 1, 1.0 * n) for n in range(60)]
    assert_rows_equal(jobs.state("newer").sums(), edge_case_rows + unchanged_rows)
    with pytest.raises(FileExistsError):
        jobs.state("old").resize(jobs.state("new").run, 2)


def test_watermark_is_preserved_across_interrupted_resize(jobs, monkeypatch):
    rules = {"grain": Grain.DAY, "lateness": LatenessPolicy(timedelta(days=2))}
    jobs.feed.send(make_sale_payload("a", DAY, 1), arrived=DAY)
    jobs.feed.send(
        make_sale_payload("a", "2024-03-20 08:00:00", 2), arrived="2024-03-20"
    )
    jobs.catch_up("old", **rules)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "copy", lambda *_: 1 / 0)
        jobs.state("old").resize(jobs.state("new").run, 2)
    assert jobs.resize("old", "new", 2, **rules) == []

    jobs.feed.deliver((1, 0, DAY, make_sale_payload("a", DAY, 5)))
    jobs.feed.send(
        make_sale_payload("a", "2024-03-20 09:00:00", 4), arrived="2024-03-20"
    )
    assert jobs.catch_up("new", **rules) == [("a", 6)]


def test_reconciliation_reports_all_mismatches_between_state_and_messages(
    jobs, tmp_path, caplog
):
    jobs.feed.send(
        make_sale_payload("same", DAY, 1),
        make_sale_payload("changed", DAY, 2),
        make_sale_payload("gone", DAY, 3),
    )
    jobs.catch_up("old")
    rewritten_topic = FakeTopic(tmp_path / "rewritten")
    rewritten_topic.send(
        make_sale_payload("same", DAY, 1),
        make_sale_payload("changed", DAY, 2.000001),
        make_sale_payload(None, DAY, 4),
    )
    (tmp_path / "the input/0.parquet").write_bytes(
        (tmp_path / "rewritten/0.parquet").read_bytes()
    )
    jobs.feed.send(make_sale_payload("not read yet", DAY, 5))

    mismatches_df = reconcile_state_sums(
        jobs.spark, jobs.feed.topic, f"{tmp_path}/old"
    ).drop("create_date")
    unmatched_rows = [("gone", 1, 3.0, 0, None), (None, 0, None, 1, 4.0)]
    assert_rows_equal(
        mismatches_df, [("changed", 1, 2.0, 1, 2.000001), *unmatched_rows]
    )
    assert "3 sums saved in" in caplog.text


def test_resize_preserves_state_when_session_forces_partition_count(
    jobs, monkeypatch, caplog
):
    conf_class = type(jobs.spark.conf)
    original_set = conf_class.set

    def set_unless_shuffle_partitions(conf, key, value):
        if key != SHUFFLE_PARTITIONS:
            original_set(conf, key, value)

    monkeypatch.setattr(conf_class, "set", set_unless_shuffle_partitions)
    sales = [make_sale_payload(f"s{n}", DAY, n) for n in range(60)]
    jobs.feed.send(*sales)
    jobs.catch_up("old")
    assert jobs.resize("old", "new", 7) == []
    assert "imposes 4 state partitions, not 7" in caplog.text
    jobs.feed.send(*sales)
    assert dict(jobs.catch_up("new")) == {f"s{n}": 2 * n for n in range(60)}
