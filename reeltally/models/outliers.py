"""Detect anomalous accounts, such as bots that inflate metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.clock import HOUR, periods_since_epoch
from reeltally.functions.measures import total
from reeltally.functions.predicates import all_not_null
from reeltally.sources.workspace import materialize

SIGNALS = (
    "events_per_day",
    "peak_hourly_events",
    "devices",
    "countries",
    "ratings_per_day",
    "rating_slant",
)

# Z-score of the 95th percentile of a normal distribution.
_P95_Z_SCORE = 1.645
# Smooth each user's rating bias with this many pseudo-ratings at the global mean.
_PRIOR_RATING_COUNT = 5


def compute_account_signals(events: DataFrame) -> DataFrame:
    """Compute each user's event rates, distinct device and country counts, rating frequency and rating bias.

    Includes the same ratings as the rollup, regardless of value or action. Devices and countries are counted even if
    unrecognised, ignoring case and surrounding spaces.
    """
    user_events = events.filter(all_not_null("user_id"))
    hourly_stats = user_events.groupBy(
        "user_id", periods_since_epoch("timestamp", HOUR).alias("hour")
    ).agg(
        F.count("*").alias("events"),
        F.count("rating").alias("ratings"),
        total("rating", "stars"),
    )
    device_countries = user_events.select(
        "user_id", _normalise_text("device"), _normalise_text("country")
    ).distinct()
    distinct_counts = device_countries.groupBy("user_id").agg(
        F.count_distinct("device").alias("devices"),
        F.count_distinct("country").alias("countries"),
    )
    active_days = F.greatest(F.count_distinct(F.floor(F.col("hour") / 24)), F.lit(1))
    global_mean = events.agg(F.avg("rating")).first()[0] or 0.0
    rating_bias = F.abs(F.sum("stars") - global_mean * F.sum("ratings")) / (
        F.sum("ratings") + _PRIOR_RATING_COUNT
    )
    user_stats = hourly_stats.groupBy("user_id").agg(
        F.sum("events").alias("event_count"),
        (F.sum("events") / active_days).alias("events_per_day"),
        F.max(F.when(all_not_null("hour"), F.col("events")).otherwise(0)).alias(
            "peak_hourly_events"
        ),
        (F.sum("ratings") / active_days).alias("ratings_per_day"),
        rating_bias.alias("rating_slant"),
    )
    return user_stats.join(distinct_counts, "user_id").select(
        "user_id", "event_count", *SIGNALS
    )


def detect_anomalous_accounts(events: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return every account with its signals, ``anomaly_score``, ``main_signal`` and ``is_unusual`` flag.

    Each signal is log-transformed and converted to a robust z-score relative to the median account. The anomaly score
    is the L2 norm of these z-scores, which are clipped at zero so that below-median activity never contributes.
    """
    accounts = materialize(compute_account_signals(events))
    agg_exprs = [
        F.struct(
            F.percentile_approx(F.log1p(name), [0.5, 0.95]), F.stddev_pop(F.log1p(name))
        )
        for name in SIGNALS
    ]
    z_scores = {
        name: _robust_z_score(name, *stats)
        for name, stats in zip(SIGNALS, accounts.agg(*agg_exprs).first())
    }
    score = F.sqrt(sum(z * z for z in z_scores.values()))
    top_signal = F.greatest(
        *[
            F.struct(v.alias("excess"), F.lit(k).alias("name"))
            for k, v in z_scores.items()
        ]
    )
    return accounts.withColumn("anomaly_score", score).withColumns(
        {
            "main_signal": F.when(F.col("anomaly_score") > 0, top_signal["name"]),
            "is_unusual": F.col("anomaly_score") > threshold,
        }
    )


def _normalise_text(col_name: str) -> Column:
    return F.nullif(F.lower(F.trim(col_name)), F.lit("")).alias(col_name)


def _robust_z_score(
    col_name: str, percentiles: list[float] | None, stddev: float | None
) -> Column:
    """Return the robust z-score of a log-transformed signal, clipped at zero.

    The scale is estimated from the 95th percentile, so behaviour shared by 5% of accounts, such as legacy players
    rating every action, is not flagged. Falls back to the standard deviation when that percentile equals the median.
    """
    median, p95 = percentiles or (0.0, 0.0)
    scale = (p95 - median) / _P95_Z_SCORE or stddev or 1.0
    return F.greatest((F.log1p(col_name) - median) / scale, F.lit(0.0))
