"""Measures of the metrics table and the KPIs derived from them, shared by batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.functions.clock import HOUR


def cell_measures() -> list[Column]:
    """Return the aggregate expressions that compute a cell's four measures from its events.

    Views count every event with a non-null user, not plays or distinct viewers. The other three measures are
    null when all their inputs are null.
    """
    return [
        F.count("user_id").alias("total_views"),
        F.sum("duration_seconds").alias("total_duration"),
        F.avg("rating").alias("avg_rating"),
        F.sum(F.col("watchlist_added").cast("int")).alias("watchlist_count"),
    ]


def rating_weights() -> list[Column]:
    """Return the rating sum and count, which are needed to compute exact means across cells."""
    return [
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_count"),
    ]


def total(name: str, alias: str | None = None) -> Column:
    """Sum a column, defaulting to 0. The result keeps the column's name unless ``alias`` is given."""
    return F.coalesce(F.sum(name), F.lit(0)).alias(alias or name)


def cell_rating() -> Column:
    """Return a cell's mean rating, treating NaN as null."""
    return F.when(~F.isnan("avg_rating"), F.col("avg_rating"))


def mean_rating(weighted: bool = False) -> Column:
    """Average the rating across cells. Defaults to the unweighted mean of cell means, as shown on the dashboard.

    ``weighted`` averages over the underlying events instead, and requires the :func:`rating_weights` columns.
    """
    mean = (
        F.try_divide(F.sum("rating_sum"), F.sum("rating_count"))
        if weighted
        else F.avg(cell_rating())
    )
    return mean.alias("avg_rating")


def headline_figures(weighted: bool = False) -> list[Column]:
    """Return the unrounded KPIs aggregated over cells: views, hours, rating and watchlist adds."""
    return [
        total("total_views"),
        (total("total_duration") / HOUR).alias("total_hours"),
        mean_rating(weighted),
        total("watchlist_count", "watchlist_adds"),
    ]


def round_for_display(name: str) -> Column:
    """Round a column to two decimal places using half-even rounding."""
    return F.bround(name, 2)
