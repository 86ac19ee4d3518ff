"""Generate a full set of small input tables that cover the queries' boundary conditions.

All rows, including the malformed payloads, are synthetic test data.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import naive_utc, forecast, make_sale_payload, write_table

ONE_MICROSECOND = timedelta(microseconds=1)
REGULAR_SALON_IDS = [f"salon_{number:03d}" for number in range(1, 14)]
EDGE_CASE_IDS = [
    "",
    " SALON_002 ",
    "tiệm",
    "tiệm",
    "\U0001f487",
    "ｚ",
    'a"b\\\n',
    None,
]
EDGE_CASE_TOTALS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    1e16,
    -1e30,
    0.0,
    0.004,
    500_000.0,
    5e6,
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \t\r\n",
    b"null",
    b"17",
    b"{}",
    b"[]",
    b"\xff\xfe",
    b'{"Id_salon": "salon_001", "tot',
    b"{'Id_salon': 'salon_001'}",
    b'{"id_salon": "salon_001", "extra": {"total": [1, null]}, "flag": true}',
    b'{"Id_salon": "caf\xe9", "create_date": "2025-07-02", "total": 5, "date_predict": "x"}',
    b'{"revenue_month": "12", "total": "12"}',
]


def write_edge_case_tables(data_dir: Path, files: int) -> None:
    rng = random.Random(7)
    receipts = _generate_receipts(rng)
    sales, forecasts = _generate_topics(rng)
    tables = {
        "salon_receipts": receipts,
        "forecast_log": _generate_history(rng, receipts),
        "sale_messages": sales,
        "forecast_messages": forecasts,
        "salons": _generate_salons(),
        "model_releases": _generate_releases(),
        "events": _generate_events(rng),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows, files)


def _random_salon_id(rng: random.Random) -> str | None:
    """Sample a salon id, skewed so that one salon gets over a third of all rows."""
    return rng.choices(
        [
            REGULAR_SALON_IDS[0],
            rng.choice(REGULAR_SALON_IDS),
            rng.choice(EDGE_CASE_IDS),
        ],
        [33, 60, 7],
    )[0]


def _random_total(rng: random.Random) -> float | None:
    """Sample a total. Regular values are multiples of 0.25, so sums cancel or tie exactly."""
    regular_total = rng.randrange(-2_000_000, 24_000_000) / 4
    return rng.choice(EDGE_CASE_TOTALS) if rng.random() < 0.04 else regular_total


def _add_jitter(rng: random.Random, timestamp: datetime) -> datetime:
    return timestamp + rng.choice(
        [-ONE_MICROSECOND, 0 * ONE_MICROSECOND, 0 * ONE_MICROSECOND, ONE_MICROSECOND]
    )


def _generate_receipts(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(3000):
        day = naive_utc("2024-12-28") + timedelta(days=rng.randrange(190))
        created_at = _add_jitter(rng, day + timedelta(hours=rng.choice([0, 9, 17])))
        received_at = _add_jitter(
            rng, day + timedelta(days=rng.choice([-2, 0, 1, 1, 1, 2, 7, 9, 40]))
        )
        salon_id = _random_salon_id(rng)
        total = _random_total(rng)
        rows.append(
            (salon_id, created_at if rng.random() > 0.01 else None, total, received_at)
        )
        if rng.random() < 0.05:
            rows.append(rows[-1])
        if total and rng.random() < 0.05:
            rows.append((salon_id, created_at, -total, received_at + timedelta(days=1)))
    for offset in range(70):
        day = naive_utc("2025-03-01 12:00") + timedelta(days=offset)
        rows += [("steady", day, 1000.0, day), ("twin", day, 1000.0, day)]
        rows += [("peak", day, 3000.0 if 20 <= offset < 50 else 1000.0, day)]
        rows += [("refunded", day, 7.0, day), ("refunded", day, -7.0, day)]
    return [
        *rows,
        ("ancient", naive_utc("1969-12-31 23:59:59.5"), 1.0, naive_utc("2025-01-05")),
    ]


def _generate_history(rng: random.Random, receipts: list[tuple]) -> list[tuple]:
    rows = []
    for salon_id, created_at, total, received_at in receipts:
        if (
            not naive_utc("2025-04-12") <= received_at <= naive_utc("2025-06-02")
            or rng.random() < 0.1
        ):
            continue
        for _ in range(rng.choice([1, 1, 2, 3])):
            written_at = received_at + timedelta(days=rng.choice([0, 0, 1, -1]))
            batch_id = (written_at - naive_utc("2025-04-01")).days + rng.choice(
                [0, 0, 0, -9]
            )
            revenue_month = rng.choice([20, 25, 30, 31, -1, math.nan]) * (total or 1.0)
            revenue_week = rng.choice(
                [5 * (total or 1.0), 7 * (total or 1.0), 8.0, None]
            )
            rows.append(
                (
                    batch_id,
                    written_at,
                    salon_id,
                    created_at,
                    created_at and str(created_at.date()),
                    revenue_month,
                    revenue_week,
                )
            )
            if rng.random() < 0.1:
                rows.append(rows[-1])
    return rows


def _generate_topics(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    sales, forecasts = [], []
    arrival_delays = [
        timedelta(days=days) for days in (0, 0, 0, 1, 2, 8, 16, 32, -1, -4000, 20300)
    ]
    latencies = [
        timedelta(seconds=seconds) for seconds in (0, 5, 300, 600, 600, 3600, -1)
    ]
    for _ in range(900):
        arrived_at = naive_utc("2025-07-01") + timedelta(
            days=rng.randrange(45), minutes=5 * rng.randrange(4)
        )
        salon_id = _random_salon_id(rng)
        created_at = arrived_at - rng.choice(arrival_delays)
        time_variants = [
            f"{created_at:%Y-%m-%d %H:%M:%S}",
            f"{created_at + timedelta(hours=7):%FT%T}+07:00",
        ]
        time_variants += [
            int((created_at - naive_utc("1970-01-01")).total_seconds()),
            f"{created_at:%FT%T}.25Z",
        ]
        event_time = (
            rng.choice(time_variants)
            if rng.random() > 0.03
            else rng.choice([None, "soon", True])
        )
        payload = make_sale_payload(salon_id, event_time, _random_total(rng))
        sales.append((_add_jitter(rng, arrived_at), payload))
        if rng.random() < 0.2:
            reserialized = json.dumps(
                json.loads(payload), sort_keys=True, indent=1
            ).encode()
            sales.append(
                (
                    arrived_at + rng.choice(latencies),
                    rng.choice([payload, payload, reserialized]),
                )
            )
        revenue_month = rng.choice(
            [100.0, 200.0, 50.0, 200.5, 0.0, -3.0, math.nan, math.inf, None, "9"]
        )
        forecast_date = rng.choices(
            [str(created_at.date()), f"{created_at:%Y/%m/%d}", None], [18, 1, 1]
        )[0]
        forecasts.append(
            (
                _add_jitter(rng, arrived_at + rng.choice(latencies)),
                forecast(salon_id, forecast_date, revenue_month),
            )
        )
    for payload in MALFORMED_PAYLOADS * 2:
        sales.append((naive_utc("2025-08-16 01:00"), payload))
        forecasts.append((naive_utc("2025-07-20"), payload))
    forecast_records = _assign_offsets(rng, forecasts)
    return _assign_offsets(rng, sales), forecast_records + rng.sample(
        forecast_records, 60
    )


def _assign_offsets(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    """Assign partitions and non-contiguous offsets that only roughly follow timestamp order."""
    next_offset = {0: 0, 1: (1 << 16) - 100, 2: (1 << 40) - 50}
    rows = []
    for timestamp, payload in sorted(
        messages, key=lambda m: m[0] + timedelta(hours=rng.randrange(30))
    ):
        partition = rng.choice([0, 0, 1, 2])
        rows.append((partition, next_offset[partition], timestamp, payload))
        next_offset[partition] += rng.choice([1, 1, 1, 2, 70])
    return rows


def _generate_salons() -> list[tuple]:
    opening_dates = [
        None,
        date(2025, 6, 1),
        date(2025, 5, 31),
        date(2025, 6, 30),
        date(2025, 9, 1),
    ]
    opening_dates += [date(2025, 6, 10), date(2025, 6, 20)] + [date(2024, 1, 1)] * 5
    regions = [
        "north",
        "north",
        "north",
        None,
        "south",
        "North",
        "south",
        "south",
        None,
    ] * 2
    rows = [
        (REGULAR_SALON_IDS[i], regions[i], opened_on, None)
        for i, opened_on in enumerate(opening_dates)
    ]
    closed_salon = ("steady", "east", date(2025, 3, 2), date(2025, 4, 1))
    return [*rows, closed_salon, ("silent", "west", date(2025, 1, 1), None)]


def _generate_releases() -> list[tuple]:
    factors = [0.5, 1.0, 1.25, 0.75, 1.0, 1.5, 2.0]
    return [
        (3, naive_utc("2025-02-01"), 10.0, 20.0, 1.0, 5.0, factors),
        (1, naive_utc("2025-04-01"), 10.0, 20.0, 1.0, 5.0, factors),
        (2, naive_utc("2025-04-01"), 99.0, 21.0, 2.0, 6.0, factors[::-1]),
        (4, naive_utc("2025-05-01"), math.nan, 20.0, 1.0, 5.0, factors),
        (5, naive_utc("2025-05-02"), 10.0, 20.0, 1.0, 5.0, [*factors, 1.0]),
        (6, naive_utc("2025-05-03"), 10.0, 20.0, 1.0, 5.0, [None, *factors[1:]]),
        (7, naive_utc("2025-05-04"), 10.0, 20.0, 1.0, 5.0, None),
    ]


def _generate_events(rng: random.Random) -> list[tuple]:
    timestamps = [
        None,
        naive_utc("2024-03-10 02:30:00.999999"),
        naive_utc("1969-12-31 23:59:59.5"),
    ]
    ids = [None, -1, 0, 7, 1234, 2**62]
    totals = [*EDGE_CASE_TOTALS, 1.239, -0.001, 123456789012345.5]
    return [(i // 2, *map(rng.choice, (timestamps, ids, totals))) for i in range(300)]
