"""Score with a saved Spark ML pipeline. It runs in the JVM, so no rows are serialized to Python."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillcast.models.basic import ForecastModel
from tillcast.operators.history import REVENUE_COLUMNS
from tillcast.sources import files

_SALONS_DIR = "salons"


@dataclass(frozen=True)
class SparkMlModel(ForecastModel):
    """A pipeline that predicts both revenues from ``id_salon``, ``create_date`` and ``total``.

    Per-salon features grow with the number of salons, so they are stored in the ``salons`` table.
    It is left-joined to the input before scoring, so its columns are null for unknown salons.
    """

    pipeline: PipelineModel
    salons: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SparkMlModel":
        path = f"{folder}/{_SALONS_DIR}"
        return cls(
            PipelineModel.load(folder), path if files.exists(spark, path) else None
        )

    def score(self, totals: DataFrame) -> DataFrame:
        df = totals
        if self.salons:
            df = totals.join(
                totals.sparkSession.read.parquet(self.salons), "id_salon", "left"
            )
        return self.pipeline.transform(df).select(*totals.columns, *REVENUE_COLUMNS)


def save_pipeline(
    spark: SparkSession,
    pipeline: PipelineModel,
    folder: str,
    salons: DataFrame | None = None,
) -> None:
    """Write a new, self-contained model folder to a staging path and rename it once complete."""
    staging_path = f"{folder}.draft-{files.unique_name()}"
    pipeline.save(staging_path)
    if salons is not None:
        salons.write.parquet(f"{staging_path}/{_SALONS_DIR}")
    files.rename(spark, staging_path, folder)
