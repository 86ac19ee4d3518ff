"""Save and load models. Unpickling can execute arbitrary code, so only load trusted files."""

import logging
import pickle

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tillcast.models.basic import ForecastModel, PlaceholderModel
from tillcast.models.python_model import PythonModel
from tillcast.models.spark_ml import SparkMlModel
from tillcast.sources import files

log = logging.getLogger(__name__)

# Models are broadcast to every executor. Parameters that grow with the number of salons belong
# in a joined table instead, as in `salon_models`.
MAX_MODEL_BYTES = 512 << 20


class CorruptModelError(Exception):
    """The path exists but does not contain a usable model."""


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Pickle a :class:`ForecastModel`, a callable or an object with ``predict`` to a new file."""
    files.create_file(spark, path, cloudpickle.dumps(model))


def load_model(spark: SparkSession, path: str) -> ForecastModel:
    """Load a model, raising ``FileNotFoundError`` or :class:`CorruptModelError` on failure.

    Built-in models score with Spark expressions, and a folder is loaded as a saved Spark ML
    pipeline. All other models run in Python.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"model file {path} is missing")
    if not files.is_file(spark, path):
        return _load_pipeline(spark, path)
    _check_size(spark, path)
    pickled = files.read_bytes(spark, path)
    try:
        model = pickle.loads(pickled)
    except Exception as error:
        raise CorruptModelError(f"model file {path} is damaged: {error!r}") from error
    if isinstance(model, ForecastModel):
        return model
    if not callable(model) and not hasattr(model, "predict"):
        raise CorruptModelError(
            f"model file {path} is damaged: it holds a {type(model).__name__}"
        )
    return PythonModel(spark.sparkContext.broadcast(pickled))


def load_model_or_placeholder(
    spark: SparkSession, path: str, seed: int = 42
) -> ForecastModel:
    """Load a model, or warn and fall back to the placeholder if it is missing or corrupt.

    The fallback is decided once per job, so the output never mixes the two models. Errors
    raised at prediction time are not caught and fail the job.
    """
    try:
        return load_model(spark, path)
    except (FileNotFoundError, CorruptModelError) as error:
        log.warning("%s; forecasting with the placeholder", error)
        return PlaceholderModel(seed)


def _load_pipeline(spark: SparkSession, folder: str) -> ForecastModel:
    if not files.exists(spark, f"{folder}/stages"):
        raise CorruptModelError(
            f"model file {folder} is damaged: it is a folder with no pipeline"
        )
    _check_size(spark, f"{folder}/stages")
    try:
        return SparkMlModel.load(spark, folder)
    except Exception as error:
        raise CorruptModelError(
            f"model folder {folder} is damaged: {error!r}"
        ) from error


def _check_size(spark: SparkSession, path: str) -> None:
    if files.size(spark, path) > MAX_MODEL_BYTES:
        raise ValueError(
            f"model file {path} is over {MAX_MODEL_BYTES} bytes, too large to send"
        )
