"""A daily totals table, bootstrapped from the archive and updated incrementally from messages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.ledger import ledger_entries, not_in_ledger
from tillcast.operators.messages import read_sales
from tillcast.operators.sales import add_days, daily_revenue, filter_valid_sales
from tillcast.sources import files
from tillcast.sources.scratch import materialize, scratch_scope
from tillcast.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)


def daily_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a table of daily aggregates, partitioned by month."""
    return VersionedTable(spark, path, F.trunc("sale_date", "month"))


class DailyTotals:
    """Sale counts and totals per salon and day, with each message counted exactly once.

    A ledger tracks the merged offsets, so messages may be replayed or arrive out of order. New
    ledger entries are committed in the same version file as the new totals, so an interrupted
    merge changes neither.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = daily_table(spark, path)

    def load_archive(self, receipts: DataFrame) -> None:
        """Create the table from the valid sales in the archive."""
        if self.table.exists():
            raise FileExistsError(f"{self.table.path} holds totals already")
        initial_merged_count = F.lit(0).cast("long").alias("merged_count")
        self.table.replace(
            daily_revenue(filter_valid_sales(receipts), initial_merged_count)
        )

    @scratch_scope()
    def merge(self, messages: DataFrame) -> int:
        """Merge the new, valid sales in ``messages`` into the totals and return their count."""
        base_version = self.table.current()
        ledger_paths = list(base_version.notes.get("ledger", []))
        if ledger_paths:
            ledger = self.spark.read.parquet(
                *(f"{self.table.path}/{path}" for path in ledger_paths)
            )
            messages = not_in_ledger(messages, ledger)
        new_sales = materialize(read_sales(messages).distinct())
        count = new_sales.count()
        if count:
            ledger_paths.append(f"ledger/{files.unique_name()}")
            ledger_entries(new_sales).write.parquet(
                f"{self.table.path}/{ledger_paths[-1]}"
            )
            changes = daily_revenue(new_sales, F.count("*").alias("merged_count"))
            self.table.merge(
                changes, add_days, base=base_version, notes={"ledger": ledger_paths}
            )
        log.info("merged %d new sales into %s", count, self.table.path)
        return count

    def read(self) -> DataFrame:
        """Return the totals with a ``merge_action`` of ``kept``, ``inserted`` or ``updated``."""
        merged_count = F.col("merged_count")
        action = (
            F.when(merged_count == 0, "kept")
            .when(merged_count == F.col("sale_count"), "inserted")
            .otherwise("updated")
        )
        return self.table.read().select(
            "id_salon",
            "sale_date",
            "sale_count",
            F.col("revenue").alias("total"),
            action.alias("merge_action"),
        )
