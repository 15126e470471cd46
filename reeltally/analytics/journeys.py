"""User journey analytics: action counts, transitions, device handoffs and conversion funnels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.clock import HOUR, MICROS, micros_between, utc_day
from reeltally.functions.predicates import is_action, all_not_null
from reeltally.operators.timeline import Timelines
from reeltally.schema import ACTIONS, VIEWING_KEY

_ACTION_COUNT_COLUMNS = {action: f"{action}s" for action in ACTIONS} | {
    "add_to_watchlist": "watchlist_adds"
}


def action_mix(events: DataFrame) -> DataFrame:
    """Count events by country and platform, with one column per known action and one for all others."""
    return events.groupBy("country", "platform").agg(
        *[
            F.count_if(is_action(action)).alias(name)
            for action, name in _ACTION_COUNT_COLUMNS.items()
        ],
        (F.count("*") - F.count_if(is_action(*ACTIONS))).alias("other_actions"),
        F.count("*").alias("event_count"),
    )


def action_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, probability and mean time gap of action transitions within a (user, movie) pair."""
    transition_counts = (
        _get_transitions(events, "action")
        .groupBy("from_action", "to_action")
        .agg(
            F.count("*").alias("transitions"),
            (F.avg("gap") / MICROS).alias("mean_gap_seconds"),
        )
    )
    probability = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_action")
    )
    return transition_counts.select(
        "from_action",
        "to_action",
        "transitions",
        probability.alias("probability"),
        "mean_gap_seconds",
    )


def device_handoffs(events: DataFrame) -> DataFrame:
    """Count device switches between a user's consecutive plays of a movie, in total and within an hour."""
    return (
        _get_transitions(events.filter(is_action("play")), "device")
        .filter(F.col("from_device") != F.col("to_device"))
        .groupBy("from_device", "to_device")
        .agg(
            F.count("*").alias("handoffs"),
            F.count_distinct("user_id").alias("viewers"),
            F.count_if(F.col("gap") <= HOUR * MICROS).alias("within_hour"),
        )
    )


def engagement_funnel(events: DataFrame) -> DataFrame:
    """Count users per movie at each step of the ordered funnel: play, stop, rate."""
    viewers = (
        _filter_from_first_action(events, "play", then=("stop", "rate"))
        .groupBy(*VIEWING_KEY)
        .agg(
            F.min(_action_timestamp("stop")).alias("first_stop"),
            F.max(_action_timestamp("rate")).alias("last_rate"),
        )
    )
    funnel = viewers.groupBy("movie_id").agg(
        F.count("*").alias("played"),
        F.count("first_stop").alias("stopped"),
        F.count_if(F.col("last_rate") >= F.col("first_stop")).alias("rated"),
    )
    return funnel.withColumn("conversion", F.col("rated") / F.col("played"))


def watchlist_conversion(events: DataFrame, within_hours: int = 168) -> DataFrame:
    """Compute daily conversion from first watchlist add to play within ``within_hours``, and mean time to convert."""
    first_adds = (
        _filter_from_first_action(events, "add_to_watchlist", then=("play",))
        .groupBy(*VIEWING_KEY)
        .agg(
            F.min("timestamp").alias("added_at"),
            F.min(_action_timestamp("play")).alias("played_at"),
        )
    )
    wait_micros = micros_between("added_at", "played_at")
    wait_micros = F.when(wait_micros <= within_hours * HOUR * MICROS, wait_micros)
    return first_adds.groupBy(utc_day("added_at").alias("add_date")).agg(
        F.count("*").alias("adds"),
        F.count(wait_micros).alias("converted"),
        (F.count(wait_micros) / F.count("*")).alias("conversion"),
        (F.avg(wait_micros) / MICROS).alias("mean_wait_seconds"),
    )


def _action_timestamp(action: str) -> Column:
    return F.when(is_action(action), F.col("timestamp"))


def _get_transitions(events: DataFrame, column: str) -> DataFrame:
    """Return pairs of consecutive ``column`` values per user and movie, with the ``gap`` in microseconds."""
    events = events.filter(all_not_null(*VIEWING_KEY, "timestamp", column))
    transitions = Timelines.of(events, VIEWING_KEY).steps(events, column)
    return transitions.filter(all_not_null("previous")).select(
        "user_id",
        F.col("previous")[column].alias(f"from_{column}"),
        F.col(column).alias(f"to_{column}"),
        micros_between("previous.timestamp", "timestamp").alias("gap"),
    )


def _filter_from_first_action(
    events: DataFrame, action: str, then: tuple[str, ...]
) -> DataFrame:
    """Keep the ``action`` and ``then`` events at or after the first ``action`` for each user and movie."""
    events = events.filter(
        all_not_null(*VIEWING_KEY, "timestamp") & is_action(action, *then)
    )
    return (
        Timelines.of(events, VIEWING_KEY)
        .running(events, "begun", F.max, is_action(action))
        .filter("begun")
    )
