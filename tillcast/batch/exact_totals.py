"""A table of exact daily sums that gives bit-for-bit reproducible totals across reruns."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.batch.daily_totals import daily_table
from tillcast.functions.times import utc_day
from tillcast.operators.exact_sums import exact_sums, merge_sums, round_sums

_DAY_KEY = ("id_salon", "sale_date")


class ExactTotals:
    """Exact sums of all receipts per salon and UTC day. Null ids and dates get their own groups."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = daily_table(spark, path)

    def add(self, receipts: DataFrame) -> None:
        """Merge ``receipts`` into the table. Totals are bit-identical regardless of batching."""
        with_sale_date = receipts.withColumn("sale_date", utc_day("create_date"))
        daily_sums = exact_sums(with_sale_date, _DAY_KEY, "total")
        base_version = self.table.current()
        if base_version.folders:
            self.table.merge(
                daily_sums, partial(merge_sums, keys=_DAY_KEY), base=base_version
            )
        else:
            self.table.replace(daily_sums, base=base_version)

    def read(self, period: str = "day") -> DataFrame:
        """Return the totals per salon and ``day``, ``week``, ``month``, ``quarter`` or ``year``.

        Longer periods are rolled up from the stored daily sums before rounding.
        """
        sums = self.table.read()
        if period != "day":
            sums = merge_sums(
                sums.withColumn("sale_date", F.trunc("sale_date", period)), _DAY_KEY
            )
        return round_sums(sums).select(
            "id_salon",
            F.lit(period).alias("period"),
            F.col("sale_date").alias("period_start"),
            F.col("row_count").alias("sale_count"),
            "finite_total",
            "total",
        )
