"""Quantile sketches with a relative error bound (DDSketch; Masson, Rim and Lee, 2019), as tables.

A sketch is a set of rows that count non-negative values in logarithmic bins. Sketches merge by
adding counts, so the result doesn't depend on how the data were partitioned, and a stored sketch
can be merged with that of the next crawl. A sketch has at most 230 rows per order of magnitude.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BIN = -(1 << 30)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch of the non-null values per group, as ``keys``, ``bin`` and ``n``."""
    bin_index = F.when(
        value > 0, F.ceil(F.ln(value) / math.log(_BIN_GROWTH_FACTOR))
    ).otherwise(_ZERO_BIN)
    grouped = df.where(value.isNotNull()).groupBy(*keys, bin_index.alias("bin"))
    return grouped.agg(F.count("*").alias("n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches with the same ``keys``."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return each group's value count ``n`` and one quantile column per entry in ``levels``."""
    window = Window.partitionBy(*keys)
    ranked = sketches.withColumns(
        {"rank": F.sum("n").over(window.orderBy("bin")), "all": F.sum("n").over(window)}
    )
    bin_value = F.pow(F.lit(_BIN_GROWTH_FACTOR), "bin") * 2 / (1 + _BIN_GROWTH_FACTOR)
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(
            F.min(F.when(F.col("rank") >= level * F.col("all"), bin_value)).alias(name)
            for name, level in levels.items()
        ),
    )
