"""Test how KafkaTopic uses Spark's Kafka connector, with a fake data source in its place."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.builders import naive_utc, make_df, make_sale_payload
from tests.compare import collect_rows
from tillcast.batch.sending import publish_history
from tillcast.models.basic import MID_RANGE_MODEL
from tillcast.session import get_parallelism
from tillcast.sources import files
from tillcast.sources.publishing import DeadLetterQueue
from tillcast.sources.topics import (
    BATCH_MESSAGES_PER_TASK,
    FolderTopic,
    KafkaTopic,
    open_topic,
)
from tillcast.streaming.forecasting import ForecastSink, start_forecasts
from tillcast.streaming.replay import run_replays
from tillcast.streaming.runner import RunConfig, follow, start_job
from tillcast.streaming.saved_state import SavedState


@pytest.fixture(scope="module")
def session(spark):
    """Spark session with a fake connector that echoes its options and writes records to a file."""

    class FakeReader(DataSourceReader):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            yield b"key", json.dumps(self.options).encode(), 2, 17, datetime(
                2025, 7, 1, tzinfo=UTC
            )

    class FakeStreamReader(SimpleDataSourceStreamReader):
        """Emit a single message: the ``value`` option if set, otherwise all options as JSON."""

        def __init__(self, options):
            value = options.get("value") or json.dumps(dict(options))
            self.record = (None, value.encode(), 0, 0, datetime(2025, 7, 1, tzinfo=UTC))

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, None), {"offset": 1}

        def readBetweenOffsets(self, start, end):
            return iter([self.record][start["offset"] :])

    class FakeWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            for row in rows:
                record = {
                    name: bytes(data).decode() for name, data in row.asDict().items()
                }
                Path(self.options["log"]).write_text(json.dumps([self.options, record]))
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

        def reader(self, schema):
            return FakeReader(self.options)

        def simpleStreamReader(self, schema):
            return FakeStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    return spark


def test_open_topic_parses_uris():
    topic = open_topic("kafka://one:9092,two:9093/sales?maxOffsetsPerTrigger=5")
    assert topic == KafkaTopic(
        "one:9092,two:9093", "sales", {"maxOffsetsPerTrigger": "5"}
    )
    assert open_topic("hdfs://cluster/sales") == FolderTopic("hdfs://cluster/sales")
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")


def test_str_and_repr_do_not_leak_options():
    # Dummy password used only in this test.
    topic = KafkaTopic("one:9092", "sales", {"kafka.ssl.key.password": "made-up"})
    assert "made-up" not in f"{topic} {topic!r}"


def test_records_are_read_as_messages(session):
    topic = KafkaTopic("one:9092", "sales", connector="stand_in")
    [(*metadata, key, payload)] = collect_rows(topic.read(session))
    assert (metadata, key) == ([2, 17, naive_utc("2025-07-01")], b"key")
    assert json.loads(payload) == {
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "sales",
        "startingoffsets": "earliest",
    }


def test_read_options_set_starting_offsets():
    topic = KafkaTopic("one:9092", "sales")
    assert topic.read_options("latest")["startingOffsets"] == "latest"
    assert topic.read_options({0: 5})["startingOffsets"] == '{"sales": {"0": 5}}'


def test_forecasts_are_written_as_keyed_records(session, tmp_path):
    topic = KafkaTopic(
        "one:9092", "forecasts", {"log": str(tmp_path / "log")}, "stand_in"
    )
    row = (
        0,
        naive_utc("2025-07-01"),
        "a",
        naive_utc("1970-01-01 00:00:01"),
        "1970-01-01",
        2.5,
        None,
    )
    assert publish_history(make_df(session, [row], "forecast_log"), topic) == 1

    options, record = json.loads((tmp_path / "log").read_text())
    assert (options["kafka.bootstrap.servers"], options["topic"]) == (
        "one:9092",
        "forecasts",
    )
    assert record.pop("key") == '{"Id_salon":"a","epoch_micros":1000000}'
    assert record.pop("value") == (
        '{"Id_salon":"a","date_predict":"1970-01-01","revenue_month":2.5,"revenue_week":null}'
    )
    assert record == {}


def test_forecast_job_reads_from_and_writes_to_kafka(session, tmp_path):
    message = make_sale_payload("a", "2025-07-01 09:00:00", 2).decode()
    source = KafkaTopic("one:9092", "sales", {"value": message}, "stand_in")
    sink = ForecastSink(
        KafkaTopic("one:9092", "forecasts", {"log": f"{tmp_path}/log"}, "stand_in")
    )
    run_replays(
        start_forecasts(
            session, source, sink, RunConfig(f"{tmp_path}/progress"), MID_RANGE_MODEL
        )
    )

    _, record = json.loads((tmp_path / "log").read_text())
    assert list(json.loads(record["value"]).values()) == ["a", "2025-07-01", 50.0, 12.0]


@pytest.mark.parametrize("batch_messages", [None, 5])
def test_max_offsets_per_trigger_uses_default_unless_configured(
    session, tmp_path, batch_messages
):
    topic = KafkaTopic("one:9092", "sales", connector="stand_in")
    received = []
    run_config = RunConfig(str(tmp_path), batch_messages=batch_messages)
    run_replays(
        start_job(
            follow(session, topic, run_config),
            lambda df, _: received.extend(df.collect()),
            run_config,
        )
    )
    default_limit = BATCH_MESSAGES_PER_TASK * get_parallelism(session)
    assert json.loads(received[0].payload)["maxoffsetspertrigger"] == str(
        batch_messages or default_limit
    )


def test_consumed_messages_are_read_using_checkpoint_offsets(session, tmp_path):
    # Synthetic checkpoint files in the Kafka connector's format.
    checkpoint_files = {
        "sources/0/0": '\0v1\n{"sales":{"0":3}}',
        "offsets/4": 'v1\n{}\n{"sales":{"0":9}}',
        "commits/4": "v1\n{}",
    }
    for name, text in checkpoint_files.items():
        files.create_file(session, f"{tmp_path}/checkpoint/{name}", text.encode())
    topic = KafkaTopic("one:9092", "sales", connector="stand_in")
    options = json.loads(
        SavedState(session, RunConfig(str(tmp_path))).consumed(topic).first().payload
    )
    assert options["startingoffsets"] == '{"sales": {"0": 3}}'
    assert options["endingoffsets"] == '{"sales": {"0": 9}}'


@pytest.mark.parametrize(
    ("options", "sent"), [({}, 0), ({"kafka.max.request.size": "2000000"}, 1)]
)
def test_key_and_value_count_towards_max_request_size(session, tmp_path, options, sent):
    topic = KafkaTopic(
        "one:9092", "forecasts", {"log": f"{tmp_path}/log", **options}, "stand_in"
    )
    df = make_df(
        session, [(0, None, "x" * 600_000, None, None, 1.0, 1.0)], "forecast_log"
    )
    assert publish_history(df, topic, f"{tmp_path}/refusals") == sent
    assert DeadLetterQueue(session, f"{tmp_path}/refusals").exist() == (not sent)
