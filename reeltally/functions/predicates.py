"""Row predicates for null checks, action filters and value validation."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally import schema

_ALLOWED_VALUES = {
    "action": schema.ACTIONS,
    "country": schema.COUNTRIES,
    "device": schema.DEVICES,
    "platform": schema.PLATFORMS,
}
_ALLOWED_RANGES = {
    "duration_seconds": schema.DURATION_RANGE,
    "rating": schema.RATING_RANGE,
}
_ID_PATTERNS = {"user_id": r"^user_[0-9]+\z", "movie_id": r"^movie_[0-9]+\z"}


def all_not_null(*names: str) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in names))


def is_action(*actions: str) -> Column:
    """Check that the event's action exactly matches one of ``actions``."""
    return F.col("action").isin(*actions)


def in_domain(field: str, value: Column | None = None) -> Column:
    """Check that ``value`` is allowed for ``field``. By default, validate the ``field`` column itself."""
    value = F.col(field) if value is None else value
    if field in _ALLOWED_VALUES:
        return value.isin(*_ALLOWED_VALUES[field])
    if field in _ALLOWED_RANGES:
        return value.between(*_ALLOWED_RANGES[field])
    if field in _ID_PATTERNS:
        return value.rlike(_ID_PATTERNS[field])
    return F.lit(True)


def has_watch_time() -> Column:
    """Check that the event's duration is positive and does not exceed the allowed maximum."""
    return F.col("duration_seconds").between(1, schema.DURATION_RANGE[1])
