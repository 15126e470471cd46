"""Builders for small test inputs. All rows, including the corrupted messages, are synthetic."""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from reeltally import schema

SCHEMAS = {
    "user_events": schema.EVENT,
    "event_messages": schema.MESSAGE,
    "stored_metrics": schema.CELL,
    "movie_ratings": schema.RATING,
    "user_accounts": schema.ACCOUNT,
    "movie_catalog": schema.MOVIE,
}


def june_date(day: int) -> dt.date:
    return dt.date(2025, 6, 1) + dt.timedelta(days=day - 1)


def at(day: int, time: str = "12:00") -> dt.datetime:
    """Return a UTC timestamp on the given day of June 2025."""
    return dt.datetime.combine(june_date(day), dt.time.fromisoformat(time), dt.UTC)


def make_event(
    action: str | None = "play",
    timestamp: dt.datetime | None = at(1),
    **overrides: object,
) -> dict:
    defaults = {
        "user_id": "user_1",
        "movie_id": "movie_1",
        "action": action,
        "timestamp": timestamp,
        "duration_seconds": 60,
        "country": "US",
        "device": "web",
        "platform": "web",
        "rating": None,
        "watchlist_added": False,
    }
    return defaults | overrides


def make_cell(day: int | None = 1, **overrides: object) -> dict:
    defaults = {
        "event_date": day and june_date(day),
        "movie_id": "movie_1",
        "country": "US",
        "device": "web",
        "total_views": 1,
        "total_duration": 60,
        "avg_rating": None,
        "watchlist_count": 0,
    }
    return defaults | overrides


def make_message(
    payload: dict | bytes | None,
    offset: int,
    broker_time: dt.datetime = at(31),
    partition: int = 0,
) -> dict:
    """Build a message from raw bytes or from an event, which is serialized to the wire format."""
    if isinstance(payload, dict):
        payload = json.dumps(
            payload, default=lambda ts: ts.replace(tzinfo=None).isoformat()
        ).encode()
    return {
        "partition_id": partition,
        "message_offset": offset,
        "broker_time": broker_time,
        "value": payload,
    }


def make_df(
    spark: SparkSession, records: list[dict], table_schema: StructType
) -> DataFrame:
    return spark.createDataFrame(_to_arrow(records, table_schema), table_schema)


def events(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, list(records), schema.EVENT)


def cells(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, list(records), schema.CELL)


def make_messages_df(
    spark: SparkSession, *payloads: dict | bytes | None, first_offset: int = 0
) -> DataFrame:
    return make_df(
        spark,
        [make_message(p, offset) for offset, p in enumerate(payloads, first_offset)],
        schema.MESSAGE,
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, sorted with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all six input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow(tables.get(name, []), table_schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _to_arrow(records: list[dict], table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(table_schema))


_USERS = (
    ["user_1"] * 8
    + [f"user_{n}" for n in range(2, 12)]
    + ["USER_2", "user_3\n", "", "usér_４", None]
)
_MOVIES = (
    ["movie_1"] * 5
    + [f"movie_{n}" for n in range(2, 12)]
    + ["movie_\uff5e", "movie_\U0001f3ac", "", None]
)
_ACTIONS = ["play"] * 7 + [*schema.ACTIONS, "stop", "rate", "PLAY", "play ", "", None]
_COUNTRY_DEVICE_PAIRS = [("US", "web")] * 5 + [
    ("DE", "mobile"),
    (" us", "tv/box"),
    ("", None),
    (None, ""),
]
# Gaps between these times equal the jobs' thresholds or exceed them by one microsecond.
_TIMES = [
    "00:00",
    "01:00",
    "02:30",
    "04:00:00.000001",
    "06:00",
    "07:00:00.000001",
    "23:30",
    "23:59:59.999999",
]
_NEAR_EPOCH_TIMESTAMPS = [
    dt.datetime(1970, 1, 1, tzinfo=dt.UTC),
    dt.datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=dt.UTC),
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"[]",
    b"42",
    b"\xff\xfe",
    b'{"user_id": "user_1", "ti',
    b'{"user_id": 7} x',
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate low-cardinality tables that cover many combinations of nulls, ties, duplicates and boundary values."""
    choice = random.Random(seed).choice

    def make_random_event(days: list[int]) -> dict:
        country, device = choice(_COUNTRY_DEVICE_PAIRS)
        return make_event(
            choice(_ACTIONS),
            choice(
                [at(day, time) for day in days for time in _TIMES]
                + [*_NEAR_EPOCH_TIMESTAMPS, None]
            ),
            user_id=choice(_USERS),
            movie_id=choice(_MOVIES),
            duration_seconds=choice(
                [None, -1, 0, 1, 54, 450, 1800, 3600, 3601, 2**31 - 1]
            ),
            country=country,
            device=device,
            platform=choice([*schema.PLATFORMS, "", None]),
            rating=choice([None, None, 0, 1, 2, 3, 4, 5, 10]),
            watchlist_added=choice([None, False, True]),
        )

    def make_random_cell() -> dict:
        country, device = choice(_COUNTRY_DEVICE_PAIRS)
        return make_cell(
            choice([None, 1, 2, 3, 5, 6, 8, 9, 10, 14, 15, 15, 15]),
            movie_id=choice(_MOVIES),
            country=country,
            device=device,
            total_views=choice([0, 0, 1, 2, 7, 2**33]),
            total_duration=choice([None, -1, 54, 450, 2**35]),
            avg_rating=choice(
                [None, float("nan"), 0.0, 1.0, 1.8, 2.6, 3.4, 4.2, 5.0, 10.0]
            ),
            watchlist_count=choice([None, 0, 3]),
        )

    def add_duplicates(records: list) -> list:
        return records + [choice(records) for _ in range(len(records) // 10)]

    deliveries = [
        (make_random_event([24, 32, day - 1, day]), day)
        for day in (33, 34, 35)
        for _ in range(120)
    ]
    deliveries = add_duplicates(
        deliveries + [(payload, 34) for payload in _MALFORMED_PAYLOADS]
    )
    genres = [
        None,
        [],
        [None, "Drama"],
        ["Drama", "drama", " drama"],
        ["Comedy", None, "DRAMA"],
    ]
    return {
        "user_events": add_duplicates(
            [make_random_event([1, 8, 9, 23, 24, 29]) for _ in range(600)]
        ),
        "event_messages": [
            make_message(
                payload, 2**16 - 100 + index, at(day, choice(_TIMES)), choice([0, 1, 5])
            )
            for index, (payload, day) in enumerate(deliveries)
        ],
        "stored_metrics": add_duplicates([make_random_cell() for _ in range(300)]),
        "movie_ratings": add_duplicates(
            [make_random_event([-30, 0, 1]) for _ in range(200)]
        ),
        "user_accounts": [
            {
                "user_id": user,
                "signup_date": choice([None, june_date(-400), june_date(40)]),
                "home_country": choice(["US", "us", None]),
                "plan_name": choice(["basic", "Basic", None]),
            }
            for user in ["dormant", *filter(None, dict.fromkeys(_USERS[:-4]))]
        ],
        "movie_catalog": [
            {
                "movie_id": movie,
                "title": choice([None, " Padded "]),
                "genres": choice(genres),
                "runtime_seconds": choice([None, 0, 900, 2000, 4000]),
            }
            for movie in ["unwatched", *dict.fromkeys(_MOVIES[:-3])]
        ],
    }
