"""Tests for processing a backlog with a per-batch message limit."""

import math

import pytest

from tests.builders import FakeTopic, make_sale_payload
from tillcast.plans.messages import decode_transactions


def test_raises_when_file_exceeds_batch_limit(spark, tmp_path):
    source = FakeTopic(tmp_path / "input")
    source.send(*[make_sale_payload("a", "2024-03-01", 1)] * 3)
    assert source.topic.in_batches_of(spark, 7).batch_files == 2
    with pytest.raises(ValueError, match="holds 3 messages"):
        source.topic.in_batches_of(spark, 2)
