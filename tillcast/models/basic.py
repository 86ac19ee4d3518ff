"""The forecast model base class and two models that need no training."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import finite_or_null
from tillcast.functions.times import day_label, second_label, utc_clock
from tillcast.operators.sales import HORIZONS

# Per-horizon ranges from which the placeholder model samples its factors.
PLACEHOLDER_FACTORS = {"month": (20, 30), "week": (5, 7)}


class ForecastModel(ABC):
    """Base class for models that forecast monthly and weekly revenue from revenue totals."""

    scored_by = "model"

    @abstractmethod
    def score(self, totals: DataFrame) -> DataFrame:
        """Add ``revenue_month`` and ``revenue_week`` to rows with a salon, timestamp and total."""

    def forecast(self, totals: DataFrame) -> DataFrame:
        """Score ``totals`` and add ``date_predict``, the date of the scored sales.

        Non-finite totals are treated as null.
        """
        input_df = totals.withColumns(
            {
                "total": finite_or_null(F.col("total")),
                "date_predict": day_label("create_date"),
            }
        )
        return self.score(input_df)


@dataclass(frozen=True)
class MultiplierModel(ForecastModel):
    """Forecasts each horizon as a fixed multiple of the total."""

    month: float
    week: float

    def factor(self, horizon: str) -> Column:
        return F.lit(float(getattr(self, horizon)))

    def score(self, totals: DataFrame) -> DataFrame:
        total = F.col("total")
        return totals.withColumns(
            {f"revenue_{h}": total * self.factor(h) for h in HORIZONS}
        )


# Noise-free version of the placeholder model, using the midpoint of each range.
MID_RANGE_MODEL = MultiplierModel(month=25.0, week=6.0)


@dataclass(frozen=True)
class PlaceholderModel(ForecastModel):
    """A no-skill fallback for when no model exists: multiplies the total by a pseudorandom factor.

    Factors come from a hash of ``seed|horizon|salon|time`` rather than a random generator, so
    results are identical across task retries, batch replays and other systems. Each key gets its
    own factors, unless ``whole_seconds`` truncates the timestamp as sale messages do.
    """

    seed: int = 42
    whole_seconds: bool = False
    scored_by = "placeholder"

    def score(self, totals: DataFrame) -> DataFrame:
        return totals.withColumns(
            {
                f"revenue_{horizon}": F.col("total")
                * (low + (high - low) * self._draw(horizon))
                for horizon, (low, high) in PLACEHOLDER_FACTORS.items()
            }
        )

    def _draw(self, horizon: str) -> Column:
        """Hash each key to a value uniformly distributed on [0, 1)."""
        time = (second_label if self.whole_seconds else utc_clock)("create_date").cast(
            "string"
        )
        hash_key = F.concat_ws("|", F.lit(f"{self.seed}|{horizon}"), "id_salon", time)
        return F.conv(F.substring(F.md5(hash_key), 1, 8), 16, 10).cast("long") / 2**32
