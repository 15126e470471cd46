"""Input schemas and the valid values for player events."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType(schema.fields + make_schema(**fields).fields)


EVENT = make_schema(
    user_id=TEXT,
    movie_id=TEXT,
    action=TEXT,
    timestamp=TIMESTAMP,
    duration_seconds=INT,
    country=TEXT,
    device=TEXT,
    platform=TEXT,
    rating=INT,
    watchlist_added=BooleanType(),
)
MESSAGE = make_schema(
    partition_id=LONG, message_offset=LONG, broker_time=TIMESTAMP, value=BinaryType()
)
CELL = make_schema(
    event_date=DATE,
    movie_id=TEXT,
    country=TEXT,
    device=TEXT,
    total_views=LONG,
    total_duration=LONG,
    avg_rating=DOUBLE,
    watchlist_count=LONG,
)
RATING = make_schema(user_id=TEXT, movie_id=TEXT, rating=INT, timestamp=TIMESTAMP)
ACCOUNT = make_schema(user_id=TEXT, signup_date=DATE, home_country=TEXT, plan_name=TEXT)
MOVIE = make_schema(
    movie_id=TEXT, title=TEXT, genres=ArrayType(TEXT), runtime_seconds=INT
)

MESSAGE_POSITION = ("partition_id", "message_offset")
CELL_KEY = ("event_date", "movie_id", "country", "device")
VIEWING_KEY = ("user_id", "movie_id")

# Valid values for player events. Ranges are inclusive.
ACTIONS = (
    "play",
    "pause",
    "stop",
    "seek",
    "like",
    "comment",
    "rate",
    "add_to_watchlist",
)
COUNTRIES = ("US", "UK", "CA", "AU", "IN", "BR", "DE", "FR", "ES", "IT")
DEVICES = ("web", "mobile", "smart_tv", "tablet")
PLATFORMS = ("android", "ios", "web", "tv")
DURATION_RANGE = (0, 3600)
RATING_RANGE = (1, 5)
