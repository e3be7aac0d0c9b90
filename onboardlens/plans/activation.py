"""Activation, identity-check and onboarding-duration analyses over ``dim_users``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onboardlens.functions.columns import month_of, safe_ratio
from onboardlens.operators.aggregates import count_true
from onboardlens.operators.distributions import exact_quantiles, histogram
from onboardlens.session import checkpoint_root

#: z for a two-sided 95% normal interval.
Z_95 = 1.959963984540054


def activation_rate(dim_users: DataFrame, by: str) -> DataFrame:
    """Card-activated users over all users per segment value, highest rate first.

    Segment values are grouped exactly as stored; NULL segments are left out.
    Ties are ordered by the segment value.
    """
    agg = (dim_users.where(F.col(by).isNotNull()).groupBy(by)
           .agg(F.count(F.lit(1)).alias("users"), count_true("has_card_activated").alias("activated")))
    return (agg.withColumn("activation_rate", safe_ratio("activated", "users"))
            .orderBy(F.desc("activation_rate"), F.asc(by)))


def activation_rate_intervals(dim_users: DataFrame, by: str = "country",
                              z: float = Z_95) -> DataFrame:
    """Activation rate per segment with a Wilson score confidence interval."""
    agg = (dim_users.where(F.col(by).isNotNull()).groupBy(by)
           .agg(F.count(F.lit(1)).alias("users"), count_true("has_card_activated").alias("activated")))
    n = F.col("users").cast("double")
    p = F.col("activation_rate")
    z2 = F.lit(z * z)
    centre = p + z2 / (F.lit(2.0) * n)
    spread = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + z2 / (F.lit(4.0) * n * n))
    denom = F.lit(1.0) + z2 / n
    return (agg.withColumn("activation_rate", safe_ratio("activated", "users"))
            .select(by, "users", "activated", "activation_rate",
                    # At rates of 0 and 1 the last bits could leave the rate just outside.
                    F.least(p, F.greatest(F.lit(0.0), (centre - spread) / denom)).alias("ci_low"),
                    F.greatest(p, F.least(F.lit(1.0), (centre + spread) / denom)).alias("ci_high")))


def approved_kyc_hours(dim_users: DataFrame) -> DataFrame:
    """Users whose latest identity check is approved and who have a time to it."""
    return dim_users.where(F.col("has_kyc_approved").eqNullSafe(F.lit(True))
                           & F.col("time_to_kyc_hours").isNotNull())


def kyc_time_histogram(spark: SparkSession, dim_users: DataFrame, bins: int = 30) -> DataFrame:
    """Histogram of hours from sign-up to first identity-check completion,
    over users whose latest check is approved."""
    return histogram(spark, approved_kyc_hours(dim_users), "time_to_kyc_hours", bins)


def kyc_time_by_signup_cohort(dim_users: DataFrame) -> DataFrame:
    """Per monthly sign-up cohort: count, mean, median and 90th percentile of
    hours to first identity-check completion, for approved users."""
    vals = approved_kyc_hours(dim_users).withColumn("cohort_month", month_of("signup_at"))
    q = exact_quantiles(vals, "time_to_kyc_hours", [0.5, 0.9], ["median_hours", "p90_hours"],
                        ["cohort_month"])
    means = vals.groupBy("cohort_month").agg(F.avg("time_to_kyc_hours").alias("avg_hours"))
    return (q.join(means, "cohort_month")
            .select("cohort_month", F.col("n").alias("users"), "avg_hours", "median_hours",
                    "p90_hours"))


def card_type_share(dim_users: DataFrame) -> DataFrame:
    """Share of latest card types among users with an activated card.

    The total is summed over the aggregated rows (one per card type), so the
    user table is built and scanned once.
    """
    active = dim_users.where(F.col("has_card_activated").eqNullSafe(F.lit(True)))
    agg = active.groupBy("card_type").agg(F.count(F.lit(1)).alias("users"))
    return agg.withColumn("pct", F.lit(100.0) * safe_ratio(
        F.col("users"), F.sum("users").over(Window.partitionBy())))


def kyc_outcome_by_country(dim_users: DataFrame) -> DataFrame:
    """Users per latest identity-check status within each country.

    A NULL status (no check or no recorded status) is its own group; NULL
    countries are left out.  The share is of the country's users.
    """
    agg = (dim_users.where(F.col("country").isNotNull())
           .groupBy("country", "kyc_status").agg(F.count(F.lit(1)).alias("users")))
    per_country = F.sum("users").over(Window.partitionBy("country"))
    return agg.withColumn("pct", F.lit(100.0) * safe_ratio(F.col("users"), per_country))


DURATIONS = (
    ("time_to_kyc_hours", "to_kyc"),
    ("time_kyc_to_card_hours", "kyc_to_card"),
    ("time_card_to_first_tx_hours", "card_to_first_tx"),
)


def onboarding_durations_by(dim_users: DataFrame, by: str = "device") -> DataFrame:
    """Per segment: users, and count and mean of each onboarding duration."""
    aggs = [F.count(F.lit(1)).alias("users")]
    for col, short in DURATIONS:
        aggs += [F.count(col).alias(f"n_{short}"), F.avg(col).alias(f"avg_{short}_hours")]
    return dim_users.where(F.col(by).isNotNull()).groupBy(by).agg(*aggs)


def _scored_users(dim_users: DataFrame, in_training: Column, features: Sequence[str], reg_param: float,
                  max_iter: int, width: int) -> DataFrame:
    """Users (user_id, signup_at, features, in_training, activated, activation_probability).

    Training runs on one row per combination of values and label, weighted by
    its number of users, which gives the same fit as one row per user.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher
    from pyspark.ml.functions import vector_to_array

    users = dim_users.select(
        "user_id", "signup_at", *features,
        F.date_format("signup_at", "MM").alias("signup_month"),
        F.date_format("signup_at", "E").alias("signup_weekday"),
        F.col("has_card_activated").eqNullSafe(F.lit(True)).cast("double").alias("label"),
        in_training.alias("in_training"))
    names = [*features, "signup_month", "signup_weekday"]
    values = [f"{c}_value" for c in names]
    users = users.withColumns({v: F.coalesce(F.col(c), F.lit("<missing>")) for c, v in zip(names, values)})
    hasher = FeatureHasher(inputCols=values, outputCol="features", numFeatures=width)
    train = (hasher.transform(users.where("in_training").groupBy(*values, "label")
                              .agg(F.count(F.lit(1)).cast("double").alias("weight")))
             .select("features", "label", "weight").persist())
    model = LogisticRegression(weightCol="weight", regParam=reg_param, maxIter=max_iter).fit(train)
    train.unpersist()
    return model.transform(hasher.transform(users)).select(
        "user_id", "signup_at", *features, "in_training", F.col("label").cast("boolean").alias("activated"),
        vector_to_array("probability")[1].alias("activation_probability"))


def activation_propensity(dim_users: DataFrame, features=("country", "device", "marketing_channel"),
                          reg_param: float = 0.01, max_iter: int = 50,
                          holdout_fraction: float = 0.2, width: int = 1 << 12) -> DataFrame:
    """Each user's predicted chance of activating a card from sign-up attributes.

    A logistic regression on sign-up attributes (plus the sign-up month and
    weekday) is fitted with Spark ML and applied to every user.  Users are split
    into training and held-out shares by a stable hash of their id.  Every
    attribute value, NULL as its own, is hashed into a vector of ``width``
    numbers, so its size does not depend on how many distinct values there are.
    Training runs on one row per combination of values and label, weighted by
    its number of users, which gives the same fit as one row per user; these
    rows are computed once.

    Output: user_id, the attributes as stored, ``in_training``, the observed
    label (a NULL flag counts as not activated) and ``activation_probability``.
    """
    chosen = F.pmod(F.xxhash64("user_id"), F.lit(1000)) >= F.lit(int(holdout_fraction * 1000))
    return _scored_users(dim_users, chosen, features, reg_param, max_iter, width).drop("signup_at")


def activation_propensity_evaluation(dim_users: DataFrame, fitted_before: str = "2024-10-01 00:00:00",
                                     features=("country", "device", "marketing_channel"), reg_param: float = 0.01,
                                     max_iter: int = 50, width: int = 1 << 12) -> DataFrame:
    """How well the activation model ranks and calibrates users who signed up after it was fitted.

    The model learns from sign-ups before ``fitted_before``.  There is a row for
    each value of each attribute among later users, NULL included, and one for
    all of them (attribute ``all``).  Users without a sign-up time are left out.
    """
    cut = F.lit(fitted_before).cast("timestamp_ntz")
    known = dim_users.where(F.col("signup_at").isNotNull())
    scored = _scored_users(known, F.col("signup_at") < cut, features, reg_param, max_iter, width).where("not in_training")
    segments = F.inline(F.array(F.struct(F.lit("all").alias("attribute"), F.lit(None).cast("string").alias("segment")), *(
        F.struct(F.lit(c).alias("attribute"), F.col(c).alias("segment")) for c in features)))
    # The model gives equal attributes equal scores; rounding makes them equal to the last bit too.
    checkpoint_root(dim_users.sparkSession)
    rows = (scored.withColumn("score", F.round("activation_probability", 12)).groupBy(*features, "activated", "score")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("activation_probability").alias("expected"))
            .select(segments, "activated", "score", "users", "expected"))
    scores = rows.groupBy("attribute", "segment", "score").agg(
        F.sum(F.when(F.col("activated"), F.col("users")).otherwise(0)).alias("with_label"),
        F.sum("users").alias("users"), F.sum("expected").alias("expected")).checkpoint()
    below = (F.sum(F.col("users") - F.col("with_label")).over(Window.partitionBy("attribute", "segment").orderBy("score"))
             - (F.col("users") - F.col("with_label")) / 2)
    others = F.sum(F.col("users") - F.col("with_label"))
    return (scores.withColumn("below", below).groupBy("attribute", "segment")
            .agg(F.sum("users").alias("users"), F.sum("with_label").alias("activated"),
                 safe_ratio(F.sum("with_label"), F.sum("users")).alias("activation_rate"),
                 safe_ratio(F.sum("expected"), F.sum("users")).alias("mean_predicted"),
                 safe_ratio(F.sum(F.col("with_label") * F.col("below")), F.sum("with_label").cast("double") * others).alias("auc")))
