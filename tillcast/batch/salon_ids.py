"""Correct daily totals and published forecasts that are split across misspelt salon ids."""

import logging
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import zero_if_null
from tillcast.functions.times import day_label, day_start
from tillcast.models.basic import ForecastModel
from tillcast.operators.messages import encode_forecasts
from tillcast.operators.sales import add_days
from tillcast.sources import files
from tillcast.sources.publishing import publish_once
from tillcast.sources.scratch import materialize, scratch_scope
from tillcast.sources.topics import Topic
from tillcast.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)

_DAY_KEY = ["id_salon", "sale_date"]
_MERGES_METADATA_KEY = "id_merges"


def find_misspelt_ids(rows: DataFrame, salons: DataFrame) -> DataFrame:
    """Return the ids in ``rows`` that match ``salons`` only after trimming and ASCII lowercasing.

    The ``merged_into`` column holds the canonical id.
    """
    canonical_ids = salons.select("id_salon")
    normalized_id = F.translate(F.trim("id_salon"), ascii_uppercase, ascii_lowercase)
    return (
        rows.select("id_salon", normalized_id.alias("merged_into"))
        .where(F.col("id_salon") != F.col("merged_into"))
        .distinct()
        .join(canonical_ids, "id_salon", "anti")
        .join(canonical_ids.toDF("merged_into"), "merged_into", "semi")
    )


@scratch_scope()
def merge_ids(
    totals: VersionedTable, salons: DataFrame, destination: Topic, model: ForecastModel
) -> int:
    """Merge misspelt ids' daily totals into canonical ids; return the number of corrections sent.

    The corrections are committed in the same table version as the new totals, then published from
    storage. An interrupted run therefore merges either all totals or none, and the next run
    publishes any pending corrections.
    """
    base_version = totals.current()
    stored = totals.read()
    merge_paths = list(base_version.notes.get(_MERGES_METADATA_KEY, []))
    misspelt_totals = materialize(
        stored.join(find_misspelt_ids(stored, salons), "id_salon")
    )
    if months := totals.partitions_of(misspelt_totals):
        merge_paths.append(f"id_merges/{files.unique_name()}")
        affected = totals.read(months)
        _build_corrections(affected, misspelt_totals).write.parquet(
            f"{totals.path}/{merge_paths[-1]}"
        )
        corrections = _read(totals, merge_paths[-1:])
        upserts = corrections.where(F.col("action") != "withdrawn").select(
            *stored.columns
        )
        unchanged = affected.join(corrections, _DAY_KEY, "anti").select(*stored.columns)
        totals.replace(
            unchanged.unionByName(upserts),
            months,
            base=base_version,
            notes={_MERGES_METADATA_KEY: merge_paths},
        )

    published_count = 0
    merges_dir = f"{totals.path}/id_merges"
    for batch_id, merge_path in enumerate(merge_paths):
        messages = _build_correction_messages(_read(totals, [merge_path]), model)
        ledger_path = f"{merges_dir}/published"
        dead_letter_path = f"{merges_dir}/refusals"
        published_count += publish_once(
            messages, destination, ledger_path, batch_id, dead_letter_path
        )
    log.info("published %d corrections for misspelt ids", published_count)
    return published_count


def read_corrections(totals: VersionedTable) -> DataFrame:
    """Return every applied correction with its ``action``, ``old_total`` and new daily metrics.

    The action is ``withdrawn`` for a misspelt id, whose row has the canonical id in ``merged_into``.
    For the canonical id it is ``revised``, or ``created`` if that id had no total for the day.
    """
    if merge_paths := totals.current().notes.get(_MERGES_METADATA_KEY):
        return _read(totals, merge_paths)
    empty_df = totals.read().limit(0)
    return _build_corrections(
        empty_df, empty_df.withColumn("merged_into", F.col("id_salon"))
    )


def _build_corrections(stored: DataFrame, misspelt_totals: DataFrame) -> DataFrame:
    metric_columns = [name for name in stored.columns if name not in _DAY_KEY]
    increments = add_days(
        misspelt_totals.drop("id_salon").withColumnRenamed("merged_into", "id_salon")
    )
    old_metrics = stored.select(*_DAY_KEY, F.struct(*metric_columns).alias("old"))
    upserts = increments.join(old_metrics, _DAY_KEY, "left").select(
        *_DAY_KEY,
        F.when(F.col("old").isNull(), "created").otherwise("revised").alias("action"),
        F.col("old.revenue").alias("old_total"),
        *(
            (F.col(name) + zero_if_null(f"old.{name}")).alias(name)
            for name in metric_columns
        ),
    )
    withdrawals = misspelt_totals.select(
        *_DAY_KEY,
        F.lit("withdrawn").alias("action"),
        F.col("revenue").alias("old_total"),
        "merged_into",
    )
    return upserts.unionByName(withdrawals, allowMissingColumns=True)


def _build_correction_messages(
    corrections: DataFrame, model: ForecastModel
) -> DataFrame:
    """Encode a forecast for each corrected total, and one with null revenues for each withdrawal."""
    totals = corrections.select(
        "id_salon",
        day_start("sale_date").alias("create_date"),
        F.col("revenue").alias("total"),
    )
    is_withdrawn = F.col("total").isNull()
    withdrawals = totals.where(is_withdrawn).withColumn(
        "date_predict", day_label("create_date")
    )
    forecasts = model.forecast(totals.where(~is_withdrawn))
    return encode_forecasts(
        forecasts.unionByName(withdrawals, allowMissingColumns=True)
    )


def _read(totals: VersionedTable, merge_paths: list[str]) -> DataFrame:
    return totals.spark.read.parquet(
        *(f"{totals.path}/{merge_path}" for merge_path in merge_paths)
    )
