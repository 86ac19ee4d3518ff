"""End-to-end CLI tests, from publishing receipts to compacting the forecast history."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import naive_utc, make_df, read_payloads
from tillcast.cli import main
from tillcast.models.basic import MID_RANGE_MODEL
from tillcast.models.store import save_model
from tillcast.operators.messages import read_sales
from tillcast.operators.sales import daily_revenue
from tillcast.plans.catalog import QUERIES
from tillcast.plans.inputs import read_archived_sales
from tillcast.sources.topics import FolderTopic


@pytest.fixture
def run(spark, data_root, tmp_path):
    """Return a CLI runner that expands `{name}` placeholders to directory and sample table paths."""
    data_dir = data_root / "sf0.001"
    paths = {
        "here": tmp_path,
        "data": data_dir,
        "sales": data_dir / "sale_messages.parquet",
        "forecasts": data_dir / "forecast_messages.parquet",
        "receipts": data_dir / "salon_receipts.parquet",
    }

    def run_command(line: str) -> None:
        main([arg.format(**paths) for arg in line.split()])

    return run_command


def test_forecast_pipeline_end_to_end(spark, run, data_root, tmp_path, capsys):
    run("send-sales {receipts} {here}/in --set-aside {here}/unsent")
    run("train {receipts} {here}/model.pkl --through 2025-04-30")
    run(
        "forecast {here}/in {here}/out --model {here}/model.pkl --grain day "
        "--history {here}/log --progress {here}/job --catch-up"
    )
    run(
        "current-forecasts {here}/out {here}/current --progress {here}/reader --catch-up"
    )
    run("read-table {here}/current --output {here}/export")
    run("compact {here}/log {here}/kept --keep-revisions-from 2025-01-01")
    run("unused-folders {here}/kept")
    run("read-topic {here}/out --rows 1")

    sales_df = read_archived_sales(spark, str(data_root / "sf0.001"))
    rejected_df = spark.read.parquet(str(tmp_path / "unsent"))
    receipts_df = spark.read.parquet(
        str(data_root / "sf0.001" / "salon_receipts.parquet")
    )
    assert (
        sales_df.count() + rejected_df.where(F.col("reason").isNotNull()).count()
        == receipts_df.count()
    )
    sent_df = FolderTopic(str(tmp_path / "in")).read(spark)
    assert sent_df.where(F.col("message_key").isNull()).count() == sales_df.count()
    salon_day_count = daily_revenue(sales_df).count()
    assert (
        len(read_payloads(spark, FolderTopic(str(tmp_path / "out")))) == salon_day_count
    )
    assert spark.read.parquet(str(tmp_path / "export")).count() == salon_day_count
    assert '"revenue_month":' in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        'history {forecasts} {here}/out --start {{"0":5}} --once-per-record {once}',
        "ingest {sales} {here}/out {here}/bad {once}",
        "closed-days {sales} {here}/out {here}/aside --lateness-days 2 {once}",
        "unanswered-alerts {sales} {forecasts} {here}/out {once}",
        "forecast {sales} {here}/topic --archive {receipts} --history {here}/out {once}",
        "forecast-tiered {sales} {here}/topic {here}/out --idle-hours 24 {once}",
        "exact-totals {here}/out --add {receipts} --period year",
        "merge-totals {sales} {here}/out --archive {receipts}",
        "backfill {receipts} {here}/out {here}/model.pkl --first 2025-06-01",
        "send-forecasts {data}/forecast_log.parquet {here}/out",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_populates_output_table(spark, run, tmp_path, line):
    save_model(spark, MID_RANGE_MODEL, str(tmp_path / "model.pkl"))
    run(line.replace("{once}", "--progress {here}/job --catch-up"))
    run("read-table {here}/out --output {here}/export")
    assert spark.read.parquet(str(tmp_path / "export")).count() > 0


def test_rollover_scores_with_model_released_by_learn_command(spark, run, tmp_path):
    run("learn {receipts} {here}/learnt --progress {here}/learner --catch-up")
    run(
        "rollover {receipts} {here}/learnt {here}/out --history {here}/log "
        "--progress {here}/job --catch-up"
    )
    release_ids_df = (
        spark.read.parquet(str(tmp_path / "log")).select("release_id").distinct()
    )
    assert {row.release_id for row in release_ids_df.collect()} == {None, 0}


def test_backlog_and_maintenance_commands_end_to_end(spark, run, tmp_path):
    def run_and_count_rows(line: str) -> int:
        output = tmp_path / line.split()[0]
        run(f"{line} --output {output}")
        return spark.read.parquet(str(output)).count()

    run("stage-backlog {sales} {here}/in --batch-messages 600")
    run(
        "forecast {here}/in {here}/out --history {here}/log --figures {here}/figures "
        "--batch-messages 600 --progress {here}/job --catch-up"
    )
    run("merge-history {here}/log")
    run("resend {here}/job/refusals {here}/out")
    assert run_and_count_rows("read-figures {here}/figures") >= 2
    assert run_and_count_rows("resize {here}/in {here}/job {here}/larger 6") == 0
    assert (
        0
        < run_and_count_rows("look-up {here}/log --salon salon_001")
        < run_and_count_rows("read-state {here}/larger")
    )
    assert run_and_count_rows("audit-delivery {here}/log {here}/out") == 0
    assert run_and_count_rows("downsample {here}/log --points 10") == 20


def test_raises_when_required_model_is_missing(run):
    with pytest.raises(FileNotFoundError):
        run(
            "forecast {sales} {here}/out --progress {here}/job --require-model --model {here}/none"
        )


def test_repaired_sales_are_accepted_when_resent(spark, run, tmp_path):
    run("ingest {sales} {here}/sales {here}/bad --progress {here}/job --catch-up")
    run("send-repaired {here}/bad {here}/again")
    resent_df = FolderTopic(str(tmp_path / "again")).read(spark)
    assert read_sales(resent_df).count() == resent_df.count() > 0


def test_retrain_is_idempotent(spark, run, tmp_path):
    registry = str(tmp_path / "releases")
    inaccurate_release = (1, naive_utc("2025-01-01"), 0.0, 1.0, 0.0, 1.0, [1.0] * 7)
    make_df(spark, [inaccurate_release], "model_releases").write.parquet(registry)
    for _ in range(2):
        run("retrain {receipts} {here}/releases --since 2025-07-01")
    assert sorted(row.release_id for row in spark.read.parquet(registry).collect()) == [
        1,
        2,
    ]


def test_queries_can_be_listed_and_run(run, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    run("query topic_offset_audit {data}")
    assert "reversal_count" in capsys.readouterr().out


@pytest.mark.parametrize("document", ["README.md", "docs/queries.md"])
def test_docs_list_every_query(document):
    text = (Path(__file__).parent.parent / document).read_text()
    assert [name for name in QUERIES if f"`{name}`" not in text] == []
