"""Encode and decode the wire format: one UTF-8 JSON object per event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reeltally.schema import EVENT, LONG, MESSAGE_POSITION, TEXT, make_schema

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_CANONICAL_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?\z"
# A calendar date and an optional time of any precision, each with or without separators.
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4})(-?)(\d\d)\2(\d\d)"
    r"(?:[T ](\d\d)(?:(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date or datetime, assuming UTC if it has no offset. Invalid input returns null."""

    def extract_group(group: int, default: str = "00") -> Column:
        extracted = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group)
        return F.when(extracted == "", default).otherwise(extracted)

    date = F.regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$3-$4")
    normalized = F.format_string(
        "%sT%s:%s:%s.%s%s",
        date,
        extract_group(5),
        extract_group(7),
        extract_group(8),
        extract_group(9),
        extract_group(10, "Z"),
    )
    canonical = F.when(
        text.rlike(_CANONICAL_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z"))
    )
    return canonical.when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized).try_cast(
        "timestamp"
    )


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = tuple(EVENT.names)
) -> DataFrame:
    """Parse the event ``fields`` from ``value`` and add ``readable``, true if it is exactly one valid JSON object.

    Bad input never raises. All fields of a malformed message are null; a missing or mistyped field nulls only itself.
    """
    # Read the timestamp as a string, because Spark's own parser also accepts values such as "10:15" or "2025".
    wire_schema = make_schema(
        **{
            name: TEXT if name == "timestamp" else EVENT[name].dataType
            for name in fields
        },
        seal=LONG
    )
    # Parsing the payload as the first of two array elements distinguishes "{}" from malformed JSON and detects trailing
    # text in one pass. The second element is a sentinel containing the payload's hash, so a payload cannot forge it.
    payload = F.col("value").cast("string")
    payload_hash = F.xxhash64("value")
    wrapped = F.concat(
        F.lit("["),
        payload,
        F.lit(',{"seal":'),
        payload_hash.cast("string"),
        F.lit("}]"),
    )
    items = F.from_json(
        F.when(F.is_valid_utf8(payload), wrapped),
        ArrayType(wire_schema),
        {"allowSingleQuotes": "false"},
    )
    is_well_formed = (F.size("items") == 2) & (
        F.get("items", 1)["seal"] == payload_hash
    )
    # The generator blocks predicate pushdown, so downstream filters do not parse the message again.
    parsed = messages.select("*", F.explode(F.array(items)).alias("items"))
    parsed = parsed.withColumn("event", F.when(is_well_formed, F.get("items", 0)))

    event = F.col("event")
    values = {
        name: parse_iso_timestamp(event[name]) if name == "timestamp" else event[name]
        for name in fields
    }
    return parsed.withColumns({**values, "readable": event.isNotNull()}).drop(
        "items", "event"
    )


def decode_events(
    messages: DataFrame, fields: Sequence[str] = tuple(EVENT.names)
) -> DataFrame:
    """Decode batch or streaming messages into typed events, preceded by their partition and offset if present."""
    position_columns = [name for name in MESSAGE_POSITION if name in messages.columns]
    return parse_messages(messages, fields).select(*position_columns, *fields)


def event_to_json() -> Column:
    """Serialize an event to JSON bytes with all ten fields, explicit nulls and a microsecond UTC timestamp."""
    return F.to_json(F.struct(*EVENT.names), _WRITE_OPTIONS).cast("binary")


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event into a ``value`` column."""
    return events.select(event_to_json().alias("value"))
