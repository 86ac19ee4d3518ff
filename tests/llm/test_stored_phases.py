"""Tests for checkpointing phases to shared storage, so task or executor loss only needs a retry."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpus import documents, random_text
from tillcast.llm import frames, tasks
from tillcast.llm.substring_dedup import remove_repeated_passages


@frames.stored
def doubled_twice(rows, fail=False):
    intermediate_df = frames.store(rows.withColumn("id", F.col("id") * 2))
    if fail:
        raise RuntimeError("the phase failed")
    return intermediate_df.withColumn("id", F.col("id") * 2)


def test_phase_retains_only_final_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    result_df = doubled_twice(spark.range(3))
    [result_dir] = set(checkpoint_dir.iterdir()) - paths_before
    assert all(result_dir.name in path for path in result_df.inputFiles())
    assert sorted(row.id for row in result_df.collect()) == [0, 4, 8]


def test_failed_phase_cleans_up_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.rglob("*.parquet"))
    with pytest.raises(RuntimeError):
        doubled_twice(spark.range(3), fail=True)
    assert set(checkpoint_dir.rglob("*.parquet")) == paths_before


def test_ensure_deterministic_materializes_only_nondeterministic_plans(spark):
    source_df = frames.store(spark.range(20))
    scan_df = source_df.where("id > 3").select((F.col("id") * 2).alias("id"))
    assert frames.ensure_deterministic(scan_df) is scan_df
    for df in (
        scan_df.repartition(3, "id"),
        scan_df.withColumn("draw", F.rand()),
        scan_df.distinct(),
    ):
        result_df = frames.ensure_deterministic(df)
        assert result_df.inputFiles() and not set(result_df.inputFiles()) & set(
            source_df.inputFiles()
        )
        assert sorted(row.id for row in result_df.collect()) == list(range(8, 40, 2))


@pytest.mark.parametrize("shuffled", [False, True])
def test_read_task_retries_do_not_change_results(spark, shuffled):
    def fail_first_attempt(strings):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task was lost on purpose")
        return {"text": strings}

    docs_df = frames.store(
        documents(
            spark, [f"{random_text(i, 20)} {random_text(99, 60)}" for i in range(30)]
        )
    )
    docs_df = docs_df.repartition(3, "doc_id") if shuffled else docs_df
    flaky_df = tasks.add_columns(
        docs_df, fail_first_attempt, [F.col("text")], "text STRING"
    )
    rows = remove_repeated_passages(flaky_df).orderBy("doc_id").collect()
    assert [row.n_removed for row in rows] == [0] + [60] * 29
