"""A Parquet table with atomic commits, for environments without a transactional table format."""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.sources import files
from tillcast.sources.batch_log import BatchId, check_owner, discard_batch
from tillcast.sources.scratch import cached

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Version:
    """A table snapshot: the folder holding each partition, plus writer metadata in ``notes``."""

    number: int = -1
    schema: dict | None = None
    folders: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A table with atomic writes: an interrupted write has no effect.

    Each write puts the affected partitions in a new folder and then commits a small version
    file that lists the current folder of every partition. Old folders are retained for active
    readers; :meth:`unused_folders` lists the ones that can be cleaned up.

    ``partition`` must be a low-cardinality date, number or simple string, such as a month.
    """

    spark: SparkSession
    path: str
    partition: Column | None = None

    def current(self) -> Version:
        """Return the latest version.

        Uses exponential search instead of listing files, since streams add a version per batch.
        """

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(number))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        count = bisect_left(range(upper_bound), True, key=is_missing)
        if not count:
            return Version()
        return Version(
            **json.loads(files.read_bytes(self.spark, self._version_file(count - 1)))
        )

    def exists(self) -> bool:
        return self.current().schema is not None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        return self._read(self.current(), partitions)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` before the first write."""
        version = self.current()
        return (
            self._read(version)
            if version.schema
            else _empty_dataframe(self.spark, schema)
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        base: Version | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``.

        Pass the version that ``rows`` were derived from as ``base``, so that the write fails
        instead of overwriting a concurrent commit.
        """
        base = base or self.current()
        folder = f"data/{files.unique_name()}"
        with_partition = rows.withColumn(_PARTITION_COLUMN, self._label())
        with_partition.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.path}/{folder}"
        )
        written = {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in files.list_children(self.spark, f"{self.path}/{folder}")
        }
        replaced = base.folders if partitions is None else partitions
        retained = {
            name: path for name, path in base.folders.items() if name not in replaced
        }
        if conflicts := retained.keys() & written.keys():
            raise ValueError(
                f"rows fall outside the partitions to replace: {sorted(conflicts)}"
            )
        version = Version(
            number=base.number + 1,
            schema=rows.schema.jsonValue(),
            folders=retained | written,
            notes={**base.notes, **(notes or {})},
        )
        content = json.dumps(asdict(version)).encode()
        files.create_file(self.spark, self._version_file(version.number), content)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        *,
        base: Version | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Upsert ``changes``, reading and rewriting only the affected partitions.

        ``combine`` receives the union of existing and new rows and reduces it to one row per key.
        """
        base = base or self.current()
        if not base.folders:
            self.replace(combine(changes), base=base, notes=notes)
            return
        with cached(combine(changes)) as reduced:
            affected_partitions = self.partitions_of(reduced)
            merged = combine(self._read(base, affected_partitions).unionByName(reduced))
            self.replace(merged, affected_partitions, base=base, notes=notes)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        return [row[0] for row in rows.select(self._label()).distinct().collect()]

    def has_batch(self, batch: BatchId) -> bool:
        """Return whether the micro-batch is already committed, meaning that this is a replay."""
        check_owner(self.spark, self.path, batch)
        return self.current().notes.get("batch", -1) >= batch.number

    def replace_batch(self, rows: DataFrame, batch: BatchId, **notes: object) -> None:
        """Overwrite the whole table and record ``batch`` as committed."""
        self.replace(rows, notes={"batch": batch.number, **notes})

    def merge_batch(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: BatchId,
    ) -> None:
        """Upsert a micro-batch with :meth:`merge`, skipping replays so the write is idempotent."""
        if self.has_batch(batch):
            discard_batch(changes)
        else:
            self.merge(changes, combine, notes={"batch": batch.number})

    def unused_folders(self) -> list[str]:
        """List the partition folders that the current version doesn't reference.

        Delete them only after a retention period: a query may still be reading a recent
        folder, or a writer may be about to commit it.
        """
        all_folders = {
            f"data/{write_id}/{partition}"
            for write_id in files.list_children(self.spark, f"{self.path}/data")
            for partition in files.list_children(
                self.spark, f"{self.path}/data/{write_id}"
            )
        }
        unused = all_folders - set(self.current().folders.values())
        return sorted(f"{self.path}/{folder}" for folder in unused)

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number}.json"

    def _label(self) -> Column:
        if self.partition is None:
            return F.lit("all")
        return F.coalesce(self.partition.cast("string"), F.lit("none"))

    def _read(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(version.schema)
        paths = [
            f"{self.path}/{folder}"
            for name, folder in version.folders.items()
            if partitions is None or name in partitions
        ]
        if not paths:
            return _empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)


def _empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    fields = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in fields)
    )
