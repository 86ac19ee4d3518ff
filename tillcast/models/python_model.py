"""Score with any pickled Python model, such as a scikit-learn pipeline."""

import pickle
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.times import utc_clock
from tillcast.models.basic import ForecastModel

# The columns that a model receives, in this order.
MODEL_INPUT = ("Id_salon", "create_date", "total")

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PythonModel(ForecastModel):
    """Runs inference on the executors, one Arrow batch of totals at a time.

    The model receives a pandas DataFrame of ``MODEL_INPUT`` columns with UTC timestamps and returns
    a (month, week) prediction per row. It is called directly if callable, and through ``predict``
    otherwise. Batch boundaries are arbitrary, so it must score each row independently.
    """

    def __init__(self, pickled_model: Broadcast) -> None:
        self._pickled = pickled_model

    def score(self, totals: DataFrame) -> DataFrame:
        pickled_model = self._pickled

        @F.arrow_udf("revenue_month DOUBLE, revenue_week DOUBLE")
        def predict(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            model = pickle.loads(pickled_model.value)
            for columns in batches:
                yield _predict(
                    model, pa.table(list(columns), names=MODEL_INPUT).to_pandas()
                )

        forecast = predict("id_salon", utc_clock("create_date"), "total")
        return totals.withColumn("forecast", forecast).select(
            *totals.columns, "forecast.*"
        )


def _predict(model, batch: pd.DataFrame) -> pa.StructArray:
    num_rows = len(batch)
    preds = np.asarray(
        model(batch) if callable(model) else model.predict(batch), dtype=float
    )
    if preds.ndim != 2 or preds.shape[0] != num_rows or preds.shape[1] < 2:
        raise ValueError(
            f"expected {num_rows} rows of month and week, got shape {preds.shape}"
        )
    month, week = (pa.array(preds[:, column], from_pandas=True) for column in (0, 1))
    return pa.StructArray.from_arrays(
        [month, week], names=["revenue_month", "revenue_week"]
    )
