"""Stateful alerts for forecast jumps, inactive salons and sales with no matching forecast.

Per-key state functions and stream-stream joins send all of a salon's messages to one task. These
jobs use a small state table instead and process each batch with aggregations and joins, which
Spark can parallelize. Topics must be read in broker time order.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.times import (
    HOUR,
    bucket_number,
    day_label,
    duration_micros,
    micros_between,
)
from tillcast.operators.messages import (
    SALE_FIELDS,
    decode_forecasts,
    decode_sales,
    read_forecasts,
)
from tillcast.operators.ordering import with_previous
from tillcast.operators.topic_audits import FORECAST_JOIN_KEY, find_unmatched_sales
from tillcast.sources.batch_log import BatchId, BatchLog
from tillcast.sources.scratch import cached
from tillcast.sources.topics import ARRIVAL_ORDER, POSITION_COLUMNS, Topic
from tillcast.sources.versioned_table import VersionedTable
from tillcast.streaming.memory import get_state_table, start_stateful_job
from tillcast.streaming.runner import RunConfig, follow

_UNMATCHED_COLUMNS = (*POSITION_COLUMNS, "broker_time", *SALE_FIELDS)


def start_jump_alerts(
    spark: SparkSession, source: Topic, alerts: str, run: RunConfig, factor: float = 2
) -> StreamingQuery:
    """Alert when a salon's monthly forecast rises or falls by a ratio greater than ``factor``.

    Non-positive forecasts and duplicate deliveries are ignored. The state table holds each
    salon's latest forecast for comparison with the next.
    """
    forecasts = (
        read_forecasts(follow(spark, source, run), complete_only=True)
        .where(F.col("revenue_month") > 0)
        .select("id_salon", *ARRIVAL_ORDER, "revenue_month")
    )

    def process_batch(
        batch_df: DataFrame, state: VersionedTable, batch: BatchId
    ) -> None:
        state_df = state.read_or_empty(batch_df.schema)
        last_seen = state_df.select(
            "id_salon", F.struct(*ARRIVAL_ORDER).alias("reached")
        )
        is_new = F.col("reached").isNull() | (
            F.struct(*ARRIVAL_ORDER) > F.col("reached")
        )
        new_forecasts = (
            batch_df.distinct()
            .join(last_seen, "id_salon", "left")
            .where(is_new)
            .drop("reached")
        )
        with cached(new_forecasts.unionByName(state_df)) as timeline:
            BatchLog(spark, alerts).append(
                _detect_forecast_jumps(timeline, factor), batch
            )
            latest = F.max(F.struct(*ARRIVAL_ORDER, "revenue_month")).alias("last")
            state.replace_batch(
                timeline.groupBy("id_salon").agg(latest).select("id_salon", "last.*"),
                batch,
            )

    return start_stateful_job(forecasts, process_batch, run)


def start_silence_alerts(
    spark: SparkSession,
    source: Topic,
    alerts: str,
    run: RunConfig,
    limit: timedelta = 48 * HOUR,
) -> StreamingQuery:
    """Alert when a salon has been inactive for longer than ``limit``, and again when it resumes.

    The clock is the latest broker time of any message in the topic, valid or not. The state
    table holds each salon's last-seen time.
    """
    activity = decode_sales(follow(spark, source, run)).select(
        "id_salon", "broker_time"
    )

    def process_batch(
        batch_df: DataFrame, state: VersionedTable, batch: BatchId
    ) -> None:
        # A gap over the limit can't fit in one bucket, so only each bucket's min and max matter.
        sessions = batch_df.groupBy(
            "id_salon", bucket_number("broker_time", limit).alias("slot")
        ).agg(F.min("broker_time").alias("first"), F.max("broker_time").alias("last"))
        with cached(sessions):
            last_clock = state.current().notes.get("clock")
            clock = _max_clock(
                last_clock, sessions.agg(F.unix_micros(F.max("last"))).first()[0]
            )
            timeline = state.read_or_empty(
                "id_salon STRING, last TIMESTAMP"
            ).unionByName(sessions.dropna(subset="id_salon"), allowMissingColumns=True)
            exceeds_limit = _inactivity_micros(clock) > duration_micros(limit)
            already_alerted = F.col("resumed_at").isNull() & _is_expired(
                "silent_from", last_clock, limit
            )
            BatchLog(spark, alerts).append(
                _find_session_gaps(timeline).where(exceeds_limit & ~already_alerted),
                batch,
            )
            last_seen = timeline.groupBy("id_salon").agg(F.max("last").alias("last"))
            state.replace_batch(last_seen, batch, clock=clock)

    return start_stateful_job(activity, process_batch, run)


def read_inactivity_alerts(
    spark: SparkSession, alerts: str, run: RunConfig
) -> DataFrame:
    """Return one row per inactivity period with its duration in hours (so far, if ongoing)."""
    clock = get_state_table(spark, run).current().notes.get("clock")
    gaps = BatchLog(spark, alerts).latest(["id_salon", "silent_from"])
    return gaps.withColumn(
        "silent_hours", _inactivity_micros(clock) / duration_micros(HOUR)
    )


def start_unanswered_alerts(
    spark: SparkSession,
    sales: Topic,
    forecasts: Topic,
    alerts: str,
    run: RunConfig,
    wait: timedelta = timedelta(minutes=10),
    disorder: timedelta = timedelta(minutes=1),
) -> StreamingQuery:
    """Alert once for each sale not followed by a forecast for its salon and day within ``wait``.

    Either topic may run ahead. A sale stays in state until the output topic's clock passes its
    deadline, and a forecast until the input topic's clock passes its broker time. ``disorder``
    adds a grace period to both, to allow for lagging partitions.
    """
    sale_events = decode_sales(sales.follow(spark)).select(
        *_UNMATCHED_COLUMNS,
        F.when(F.col("reason").isNull(), day_label("create_date")).alias(
            "date_predict"
        ),
        F.lit(True).alias("is_sale"),
    )
    forecast_events = decode_forecasts(forecasts.follow(spark)).select(
        "broker_time", *FORECAST_JOIN_KEY, F.lit(False).alias("is_sale")
    )

    def process_batch(
        batch_df: DataFrame, state: VersionedTable, batch: BatchId
    ) -> None:
        with cached(batch_df):
            metadata = state.current().notes
            latest = dict(
                batch_df.groupBy("is_sale")
                .agg(F.unix_micros(F.max("broker_time")))
                .collect()
            )
            sale_clock = _max_clock(metadata.get("sale_clock"), latest.get(True))
            forecast_clock = _max_clock(
                metadata.get("forecast_clock"), latest.get(False)
            )

            state_df = state.read_or_empty(batch_df.schema)
            events = batch_df.dropna(subset=list(FORECAST_JOIN_KEY)).unionByName(
                state_df
            )
            published = events.where(~F.col("is_sale"))
            unexpired_forecasts = published.where(
                ~_is_expired("broker_time", sale_clock, disorder)
            )
            is_overdue = _is_expired("broker_time", forecast_clock, wait + disorder)
            with cached(
                find_unmatched_sales(events.where("is_sale"), published, wait)
            ) as unmatched:
                overdue_sales = unmatched.where(is_overdue).select(*_UNMATCHED_COLUMNS)
                BatchLog(spark, alerts).append(overdue_sales, batch)
                pending = unmatched.where(~is_overdue).unionByName(unexpired_forecasts)
                state.replace_batch(
                    pending, batch, sale_clock=sale_clock, forecast_clock=forecast_clock
                )

    return start_stateful_job(
        sale_events.unionByName(forecast_events, allowMissingColumns=True),
        process_batch,
        run,
    )


def read_unmatched_sales(
    spark: SparkSession, alerts: str, run: RunConfig, topics_ended: bool = False
) -> DataFrame:
    """Return the sales that triggered an alert, plus those still pending if ``topics_ended``."""
    alerted = BatchLog(spark, alerts).read().select(*_UNMATCHED_COLUMNS)
    if not topics_ended:
        return alerted
    return alerted.union(
        get_state_table(spark, run).read().where("is_sale").select(*alerted.columns)
    )


def _detect_forecast_jumps(timeline: DataFrame, factor: float) -> DataFrame:
    current = F.col("revenue_month")
    previous = F.col("previous.revenue_month")
    return (
        with_previous(
            timeline, keys=["id_salon"], order=ARRIVAL_ORDER, carry=["revenue_month"]
        )
        .where((current > previous * factor) | (current * factor < previous))
        .select(
            *POSITION_COLUMNS,
            "broker_time",
            "id_salon",
            current,
            previous.alias("previous_month"),
            (current / previous).alias("change_factor"),
        )
    )


def _find_session_gaps(sessions: DataFrame) -> DataFrame:
    """Return the gap after each session. Sessions from state have a null start and sort first."""
    window = Window.partitionBy("id_salon").orderBy(F.asc_nulls_first("first"))
    return sessions.select(
        "id_salon",
        F.max("last").over(window).alias("silent_from"),
        F.lead("first").over(window).alias("resumed_at"),
    )


def _inactivity_micros(clock: int | None) -> Column:
    return micros_between(
        "silent_from", F.coalesce("resumed_at", _clock_to_timestamp(clock))
    )


def _is_expired(time_col: str, clock: int | None, timeout: timedelta) -> Column:
    """Return whether ``clock`` is set and is more than ``timeout`` past ``time_col``."""
    return F.coalesce(
        micros_between(time_col, _clock_to_timestamp(clock)) > duration_micros(timeout),
        F.lit(False),
    )


def _max_clock(*clocks: int | None) -> int | None:
    return max((clock for clock in clocks if clock is not None), default=None)


def _clock_to_timestamp(clock: int | None) -> Column:
    return F.timestamp_micros(F.lit(clock).cast("long"))
