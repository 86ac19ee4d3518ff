"""Turn a stream of salon sales into weekly and monthly revenue forecasts with Spark."""

__version__ = "0.1.0"
