"""Tests that KeyFilter has no false negatives and keeps unmatched documents out of join shuffles."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, random_text
from tillcast.llm import frames
from tillcast.llm.key_filter import DEFAULT_NUM_WORDS, KeyFilter
from tillcast.llm.near_duplicates import drop_near_duplicates


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize(
    ("words", "strangers"), [(DEFAULT_NUM_WORDS, 0), (200, 300), (1, 19_000)]
)
def test_no_false_negatives_at_any_filter_size(spark, words, strangers):
    df = spark.range(-10_000, 10_000)
    key_filter = KeyFilter(df.where("id % 20 = 0"), words)
    passing = ids(key_filter.passing(df, F.col("id")))
    failing = ids(key_filter.failing(df, F.col("id")))
    assert sorted(passing + failing) == list(range(-10_000, 10_000))
    assert all(row_id % 20 for row_id in failing)
    assert len(passing) <= 1000 + strangers


def test_handles_nulls_duplicates_narrower_types_and_column_name_collisions(spark):
    keys_df = spark.sql("VALUES (1L), (1L), (NULL) AS keys(word)")
    df = spark.sql(
        "VALUES (1, 'a'), (1, 'a'), (NULL, 'b'), (2, 'c') AS rows(word, BITS)"
    )
    passing_df = KeyFilter(keys_df).passing(df, F.col("word"))
    assert passing_df.orderBy("BITS").collect() == [(1, "a"), (1, "a"), (None, "b")]
    assert KeyFilter(keys_df.limit(0)).failing(df, F.col("word")).count() == 4


def test_only_duplicate_documents_are_joined_to_clusters(spark, monkeypatch):
    original_look_up, joined_ids = frames.look_up, []

    def look_up_spy(df, *args):
        if "text" in df.columns:
            joined_ids.extend(row.doc_id for row in df.collect())
        return original_look_up(df, *args)

    monkeypatch.setattr(frames, "look_up", look_up_spy)
    texts = [
        *(random_text(i, 80) for i in range(40)),
        random_text(3, 80),
        f"{random_text(4, 80)} more",
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, texts))
    assert sorted(deduplicated_df.collect()) == list(enumerate(texts[:40]))
    assert {40, 41} <= set(joined_ids) <= {3, 4, 40, 41}
