"""Build small tables and topics from Python rows."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.sources.tables import SCHEMAS
from tillcast.sources.topics import FolderTopic


def naive_utc(text: str) -> datetime:
    """Parse a UTC timestamp as a naive datetime, matching the values in result rows."""
    return datetime.fromisoformat(text)


def aware_utc(text: str) -> datetime:
    return naive_utc(text).replace(tzinfo=UTC)


def make_arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    """Build an Arrow table from ``rows`` with the schema ``ddl``. Naive timestamps are UTC."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(ddl, ddl)))


def make_sales_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a sales DataFrame from ``(salon_id, timestamp, total)`` tuples."""
    typed_rows = (
        (salon_id, naive_utc(ts) if isinstance(ts, str) else ts, total)
        for salon_id, ts, total in rows
    )
    return make_df(
        spark, typed_rows, "id_salon STRING, create_date TIMESTAMP, total DOUBLE"
    )


def write_table(
    data_dir: Path, name: str, rows: Sequence[Sequence], files: int = 1
) -> None:
    """Write an input table as a Parquet directory, distributing rows round-robin across files."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True)
    for part in range(files):
        pq.write_table(
            make_arrow_table(rows[part::files], SCHEMAS[name]),
            table_dir / f"{part}.parquet",
        )


def make_sale_payload(salon_id: object, event_time: object, total: object) -> bytes:
    return json.dumps(
        {"Id_salon": salon_id, "create_date": event_time, "total": total}
    ).encode()


def forecast(
    salon_id: object,
    forecast_date: object,
    revenue_month: object,
    revenue_week: object = 1.0,
) -> bytes:
    fields = {
        "Id_salon": salon_id,
        "date_predict": forecast_date,
        "revenue_month": revenue_month,
        "revenue_week": revenue_week,
    }
    return json.dumps(fields).encode()


class FakeTopic:
    """A directory-backed topic that tests populate one message file at a time."""

    def __init__(self, folder: Path) -> None:
        folder.mkdir()
        self._folder = folder
        self._files = 0
        self._next_offset = 0
        self.topic = FolderTopic(str(folder))

    def send(
        self, *payloads: bytes | None, arrived: str = "2024-03-01 00:00:00"
    ) -> None:
        """Append messages at the next offsets of partition 0."""
        offsets = range(self._next_offset, self._next_offset + len(payloads))
        self._next_offset = offsets.stop
        self.deliver(
            *(
                (0, offset, arrived, payload)
                for offset, payload in zip(offsets, payloads, strict=True)
            )
        )

    def deliver(self, *records: tuple[int, int, str, bytes | None]) -> None:
        """Append ``(partition, offset, broker timestamp, payload)`` records."""
        rows = [
            (partition, offset, naive_utc(ts), payload)
            for partition, offset, ts, payload in records
        ]
        staging_path = self._folder / "_draft"
        pq.write_table(make_arrow_table(rows, SCHEMAS["sale_messages"]), staging_path)
        staging_path.rename(self._folder / f"{self._files}.parquet")
        self._files += 1


def parse_strict_json(text: str | bytes) -> dict:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not valid JSON")

    return json.loads(text, parse_constant=reject_constant)


def read_payloads(spark: SparkSession, topic: FolderTopic) -> list[dict]:
    """Return a topic's parsed payloads in offset order."""
    messages = topic.read(spark).orderBy("msg_offset", "msg_partition").collect()
    return [parse_strict_json(message.payload) for message in messages]


def drop_last_commit(progress_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the batch commits."""
    commits_dir = progress_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()
