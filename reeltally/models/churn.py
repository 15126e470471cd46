"""Predict which recently active users will churn, defined as having no activity in the coming week."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.clock import utc_day, within_days
from reeltally.functions.predicates import all_not_null
from reeltally.sources.workspace import materialize

RECENT_DAYS = 14
CHURN_INACTIVITY_DAYS = 7
_PLANS = ("basic", "standard", "premium")


def predict_churn(events: DataFrame, accounts: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return ``churn_probability`` and the ``churned`` label for users active in the two weeks before ``cutoff``.

    Trains a logistic regression on a snapshot from one week earlier, whose labels are all known by the cutoff.
    Later events are used only for the ``churned`` column.
    """
    examples = materialize(_build_labeled_examples(events, accounts, cutoff))
    scoring_df = examples.filter(F.col("as_of") == cutoff)
    train_df = examples.filter(F.col("as_of") < cutoff).withColumn(
        "label", F.col("churned").cast("double")
    )
    churn_rate = train_df.agg(F.avg("label")).first()[0]
    if churn_rate in (None, 0, 1):
        probability = F.lit(0.5 if churn_rate is None else churn_rate)
    else:
        scoring_df = (
            LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
            .fit(train_df)
            .transform(scoring_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    return scoring_df.select(
        "user_id", "churned", probability.alias("churn_probability")
    )


def _build_labeled_examples(
    events: DataFrame, accounts: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Build ``features`` and a churn label for each recently active user, ``as_of`` the cutoff and a week earlier."""
    train_date = cutoff - dt.timedelta(days=CHURN_INACTIVITY_DAYS)
    in_range = within_days(
        train_date - dt.timedelta(days=RECENT_DAYS),
        cutoff + dt.timedelta(days=CHURN_INACTIVITY_DAYS - 1),
    )
    daily_counts = (
        events.filter(all_not_null("user_id") & in_range)
        .groupBy("user_id", utc_day().alias("day"))
        .count()
    )
    days_ago = F.datediff("as_of", "day")

    def when_recent(value: Column, lookback_days: int = RECENT_DAYS) -> Column:
        return F.when(days_ago.between(1, lookback_days), value)

    activity_features = [
        F.log1p(F.sum(when_recent(F.col("count")))),
        F.log1p(
            F.coalesce(
                F.sum(when_recent(F.col("count"), CHURN_INACTIVITY_DAYS)), F.lit(0)
            )
        ),
        F.count(when_recent(days_ago)),
        F.count(when_recent(days_ago, CHURN_INACTIVITY_DAYS)),
        F.min(when_recent(days_ago)),
        F.log(F.min(when_recent(days_ago))),
    ]
    users = (
        daily_counts.withColumn(
            "as_of", F.explode(F.array(F.lit(train_date), F.lit(cutoff)))
        )
        .groupBy("user_id", "as_of")
        .agg(
            (F.count(when_recent(days_ago)) > 0).alias("was_active"),
            (F.count_if(days_ago.between(1 - CHURN_INACTIVITY_DAYS, 0)) == 0).alias(
                "churned"
            ),
            F.array(*activity_features).alias("activity"),
        )
        .filter("was_active")
    )
    tenure = F.log1p(F.greatest(F.datediff("as_of", "signup_date"), F.lit(0)))
    plan_one_hot = [
        F.lower("plan_name").eqNullSafe(plan).cast("double") for plan in _PLANS
    ]
    features = array_to_vector(F.concat("activity", F.array(tenure, *plan_one_hot)))
    return users.join(accounts, "user_id", "left").select(
        "user_id", "as_of", "churned", features.alias("features")
    )
