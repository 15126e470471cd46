"""Forecast daily views per country."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.clock import DAYS_PER_WEEK, utc_midnight, utc_day
from reeltally.functions.predicates import all_not_null
from reeltally.sources.workspace import materialize


def forecast_daily_views(
    events: DataFrame, cutoff: dt.date, half_life_days: float = 21
) -> DataFrame:
    """Return predicted and actual views per country for the seven days from ``cutoff``, fitted on all earlier days.

    The prediction is the country's share of views multiplied by the weighted average of global views for that weekday.
    Weekly seasonality is pooled across countries to reduce noise from small ones. Both factors use exponential decay,
    halving a view's weight every ``half_life_days``. Days are weighted by view count, so a day with only a few events
    barely lowers its weekday's average.
    """
    horizon_end = utc_midnight(cutoff + dt.timedelta(days=DAYS_PER_WEEK))
    views = events.filter(
        all_not_null("user_id", "country") & (F.col("timestamp") < horizon_end)
    )
    daily = materialize(
        views.groupBy(
            "country", F.datediff(utc_day(), F.lit(cutoff)).alias("day")
        ).count()
    )
    past = daily.filter(F.col("day") < 0).withColumn(
        "weight", F.col("count") * F.pow(2, F.col("day") / half_life_days)
    )
    weight = F.sum("weight").alias("weight")

    shares = (
        past.groupBy("country")
        .agg(weight)
        .withColumn("share", F.try_divide("weight", past.agg(weight).scalar()))
    )
    seasonality = (
        past.groupBy("day")
        .agg(weight, F.sum("count").alias("views"))
        .groupBy(F.pmod("day", F.lit(DAYS_PER_WEEK)).alias("day"))
        .agg(
            F.try_divide(
                F.sum(F.col("weight") * F.col("views")), F.sum("weight")
            ).alias("usual_views")
        )
    )
    return (
        shares.withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1)))
        )
        .join(seasonality, "day", "left")
        .join(daily, ["country", "day"], "left")
        .select(
            "country",
            F.date_add(F.lit(cutoff), "day").alias("event_date"),
            F.coalesce("count", F.lit(0)).alias("actual_views"),
            F.coalesce(F.col("share") * F.col("usual_views"), F.lit(0.0)).alias(
                "predicted_views"
            ),
        )
    )
