"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans import (
    dashboard_streams,
    drills,
    forecast_streams,
    forecasts,
    history,
    messages,
    operations,
    revenue,
    sale_streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    forecast_streams,
    sale_streams,
    dashboard_streams,
    drills,
    operations,
    messages,
    forecasts,
    history,
    revenue,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
