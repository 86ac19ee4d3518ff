"""Tests for the date and time helpers, in a session time zone with a fractional-hour UTC offset."""

from datetime import UTC, date
from zoneinfo import ZoneInfo

from tests.builders import naive_utc, make_df
from tests.compare import assert_rows_equal
from tillcast.functions import times

# Edge cases around the Unix epoch, a leap day and the session time zone's DST transitions.
TIMESTAMPS = [
    naive_utc(text)
    for text in (
        "1969-12-31 23:59:59.999999",
        "1970-01-01 00:00:00",
        "2024-02-29 16:59:59.999999",
        "2024-02-29 17:00:00",
        "2024-03-10 02:30:00.5",
        "2024-03-10 05:45:00",
        "2024-11-03 04:45:00",
        "2037-12-31 23:59:59",
    )
]


def make_timestamps_df(spark):
    return make_df(spark, [(ts,) for ts in TIMESTAMPS], "time TIMESTAMP")


def test_days_hours_and_labels_are_utc(spark):
    result_df = make_timestamps_df(spark).select(
        "time",
        times.utc_day("time"),
        times.day_label("time"),
        times.second_label("time"),
        times.bucket_start("time", times.HOUR),
        times.utc_clock("time"),
    )
    hour_starts = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in TIMESTAMPS
    }
    assert_rows_equal(
        result_df,
        [
            (ts, ts.date(), f"{ts:%F}", f"{ts:%F %T}", hour_starts[ts], ts)
            for ts in TIMESTAMPS
        ],
    )


def test_local_day_supports_utc_offsets_and_named_zones(spark):
    zones = {"+07:00": "Etc/GMT-7", "America/New_York": "America/New_York"}
    result_df = make_timestamps_df(spark).select(
        "time", *(times.local_day("time", zone) for zone in zones)
    )
    expected = [
        (
            ts,
            *(
                ts.replace(tzinfo=UTC).astimezone(ZoneInfo(name)).date()
                for name in zones.values()
            ),
        )
        for ts in TIMESTAMPS
    ]
    assert_rows_equal(result_df, expected)


def test_date_range_bounds_are_inclusive(spark):
    filtered_df = make_timestamps_df(spark).where(
        times.within_days("time", date(1970, 1, 1), date(2024, 2, 29))
    )
    assert_rows_equal(filtered_df, [(ts,) for ts in TIMESTAMPS[1:4]])
