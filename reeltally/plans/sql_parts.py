"""SQL fragments shared by multiple queries."""

from reeltally import schema


def _json_field(name: str, json_types: str, target_type: str) -> str:
    return (
        f"CASE WHEN json_type(body, '$.{name}') IN ({json_types}) "
        f"THEN try_cast(json_extract_string(body, '$.{name}') AS {target_type}) END AS {name}"
    )


def _json_text(name: str) -> str:
    return _json_field(name, "'VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN'", "VARCHAR")


def _json_integer(name: str) -> str:
    return _json_field(name, "'BIGINT', 'UBIGINT'", "INTEGER")


DECODED_EVENTS = f"""(
    SELECT partition_id, message_offset, broker_time, body IS NOT NULL AS readable,
        {_json_text("user_id")}, {_json_text("movie_id")}, {_json_text("action")},
        {_json_field("timestamp", "'VARCHAR'", "TIMESTAMPTZ")}, {_json_integer("duration_seconds")},
        {_json_text("country")}, {_json_text("device")}, {_json_text("platform")}, {_json_integer("rating")},
        {_json_field("watchlist_added", "'BOOLEAN'", "BOOLEAN")}
    FROM (
        SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
        FROM (SELECT *, try(decode(value)) AS text FROM event_messages)
    )
)"""

TIMESTAMPED_EVENTS = f"(SELECT * FROM {DECODED_EVENTS} WHERE timestamp IS NOT NULL)"

EVENT_FIELDS = ", ".join(schema.EVENT.names)

KNOWN_EVENTS = """(
    SELECT * FROM user_events WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND timestamp IS NOT NULL
)"""

SESSION_NUMBER = """count(*) FILTER (action = 'play')
    OVER (PARTITION BY user_id, movie_id ORDER BY timestamp NULLS FIRST)"""

MEAN_RATING = "avg(avg_rating) FILTER (NOT isnan(avg_rating))"


def total(column: str) -> str:
    """Return SQL that sums ``column`` as a BIGINT, defaulting to 0 for empty or all-null input."""
    return f"coalesce(sum({column}), 0)::BIGINT"


KPI_AGGREGATES = f"""count(*) AS cells, {total("total_views")} AS total_views,
    {total("total_duration")} / 3600 AS total_hours, {MEAN_RATING} AS avg_rating,
    {total("watchlist_count")} AS watchlist_adds"""


def round_two_decimals(expr: str) -> str:
    """Return SQL that rounds ``expr`` to two decimal places, using half-even rounding for decimal ties."""
    return f"round_even(round({expr} * 100, 6), 0) / 100"


def daily_rollup_sql(events: str, stored: bool = True) -> str:
    """Return SQL for the daily rollup of ``events``. If ``stored``, empty country and device values become null."""
    dimensions = (
        "nullif(country, '') AS country, nullif(device, '') AS device"
        if stored
        else "country, device"
    )
    return f"""
        SELECT timestamp::DATE AS event_date, movie_id, {dimensions},
            count(user_id) AS total_views, sum(duration_seconds)::BIGINT AS total_duration,
            avg(rating) AS avg_rating, sum(watchlist_added::INTEGER)::BIGINT AS watchlist_count
        FROM {events} GROUP BY 1, 2, 3, 4
    """
