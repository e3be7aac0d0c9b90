"""Transaction analyses over ``fct_transactions``.

Per-user work is pre-aggregated before any join to users: transactions first
collapse to one row per (user, month) or (user, group), so a single account
holding a large share of all rows becomes a handful of rows before the shuffle
join, and map-side combining keeps the first aggregation balanced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onboardlens.functions.columns import (
    clean_amount,
    hour_of,
    hours_between,
    money_mean,
    money_sum,
    money_total,
    month_of,
    safe_ratio,
)
from onboardlens.operators.distributions import box_stats, finite, top_k_values
from onboardlens.session import checkpoint_root


def transaction_type_share(fct_tx: DataFrame) -> DataFrame:
    """Share of transactions by type, by row count; NULL types left out.

    The total is summed over the aggregated rows (one per type), so the
    transactions are scanned once.
    """
    agg = (fct_tx.where(F.col("transaction_type").isNotNull())
           .groupBy("transaction_type").agg(F.count(F.lit(1)).alias("transactions")))
    return agg.withColumn("pct", F.lit(100.0) * safe_ratio(
        F.col("transactions"), F.sum("transactions").over(Window.partitionBy())))


def transaction_type_share_by_tenure(fct_tx: DataFrame, users: DataFrame,
                                     new_days: int = 30) -> DataFrame:
    """Type shares for transactions of new versus mature users.

    'new' means less than ``new_days`` × 24 hours after the user's sign-up
    (earlier times included).  Rows without time, type or a user with a
    sign-up time are left out.  Each transaction needs its own user's sign-up
    time, so the join cannot be pre-aggregated.  Users are looked up in a hash
    table, so the transactions are not sorted, however many one user has.
    """
    tx = fct_tx.where(F.col("transaction_time").isNotNull() & F.col("transaction_type").isNotNull()) \
        .select("user_id", "transaction_time", "transaction_type")
    signed = users.where(F.col("signup_at").isNotNull()).select("user_id", "signup_at")
    joined = tx.join(signed.hint("shuffle_hash"), "user_id")
    tenure = F.when(hours_between("signup_at", "transaction_time") < F.lit(new_days * 24.0),
                    F.lit("new")).otherwise(F.lit("mature"))
    agg = joined.groupBy(tenure.alias("tenure"), "transaction_type") \
        .agg(F.count(F.lit(1)).alias("transactions"))
    per_tenure = F.sum("transactions").over(Window.partitionBy("tenure"))
    return agg.withColumn("pct", F.lit(100.0) * safe_ratio(F.col("transactions"), per_tenure))


def amount_by_category(fct_tx: DataFrame, top_n: int = 6) -> DataFrame:
    """Box-plot statistics of amounts for the ``top_n`` most frequent categories.

    The top categories (at most ``top_n`` rows) are broadcast to pick their
    transactions; their row counts ride along as a grouping column.
    """
    top = top_k_values(fct_tx, "category", top_n)
    members = fct_tx.join(F.broadcast(top), "category")
    stats = box_stats(members, "amount_eur", ["category", "transactions"])
    return stats.select("category", "transactions", "n", "q1", "median", "q3", "whisker_low",
                        "whisker_high", "n_outliers")


def amount_outliers_by_category(fct_tx: DataFrame, top_n: int = 6) -> DataFrame:
    """Transactions beyond the box-plot whiskers of a top category, one row each."""
    stats = amount_by_category(fct_tx, top_n).select("category", "whisker_low", "whisker_high")
    amount = F.col("amount_eur")
    return (fct_tx.where(finite("amount_eur"))
            .join(F.broadcast(stats), "category")
            .where((amount < F.col("whisker_low")) | (amount > F.col("whisker_high")))
            .select("category", "user_id", "transaction_time", "amount_eur"))


def _timed(fct_tx: DataFrame) -> DataFrame:
    return fct_tx.where(F.col("transaction_time").isNotNull())


def active_user_months(fct_tx: DataFrame) -> DataFrame:
    """Distinct (user, month) pairs of timed transactions."""
    return _timed(fct_tx).select("user_id", month_of("transaction_time").alias("transaction_month")) \
        .distinct()


def monthly_active_users(fct_tx: DataFrame, users: DataFrame | None = None,
                         by: Sequence[str] = ()) -> DataFrame:
    """Distinct users with a timed transaction per calendar month.

    With ``by``, each user takes its segment from ``users``; NULL segments and
    unknown users are left out.  The distinct (user, month) pairs are formed
    before that join.
    """
    pairs = active_user_months(fct_tx)
    if by:
        pairs = pairs.join(users.select("user_id", *by), "user_id")
        for b in by:
            pairs = pairs.where(F.col(b).isNotNull())
    return pairs.groupBy(*by, "transaction_month").agg(F.count(F.lit(1)).alias("active_users"))


def monthly_revenue_per_user(fct_tx: DataFrame) -> DataFrame:
    """Per month: active users, total spend of timed rows, and spend per active user."""
    per_user = (_timed(fct_tx)
                .groupBy(month_of("transaction_time").alias("transaction_month"), "user_id")
                .agg(money_sum("amount_eur").alias("s")))
    agg = per_user.groupBy("transaction_month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.coalesce(F.sum("s").cast("double"), F.lit(0.0)).alias("total_amount_eur"))
    return agg.withColumn("arpu", safe_ratio("total_amount_eur", "active_users"))


def signup_cohort_retention(users: DataFrame, fct_tx: DataFrame) -> DataFrame:
    """Share of each monthly sign-up cohort transacting in each later month.

    Offsets run from 0 to the last month with any timed transaction; months
    in which no cohort user transacts show 0, and cohorts after it have no row.  Transactions before the cohort
    month or of unknown users play no part.
    """
    cohorts = (users.where(F.col("signup_at").isNotNull())
               .select("user_id", month_of("signup_at").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    last_month = _timed(fct_tx).select(F.max(month_of("transaction_time"))).scalar()
    offset = F.months_between("transaction_month", "cohort_month").cast("int")
    active = (active_user_months(fct_tx).join(cohorts, "user_id")
              .select("cohort_month", offset.alias("month_offset"))
              .where(F.col("month_offset") >= 0)
              .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_users")))
    # Without this filter a cohort after the last month would count backwards.
    grid = sizes.where(F.col("cohort_month") <= last_month).select(
        "cohort_month", "cohort_users",
        F.explode(F.sequence(F.lit(0), F.months_between(last_month, "cohort_month").cast("int")))
        .alias("month_offset"))
    return (grid.join(active, ["cohort_month", "month_offset"], "left")
            .select("cohort_month", F.col("month_offset").cast("int").alias("month_offset"),
                    "cohort_users", F.coalesce("active_users", F.lit(0)).cast("long")
                    .alias("active_users"))
            .withColumn("retention", safe_ratio("active_users", "cohort_users")))


def spend_by_hour_of_day(fct_tx: DataFrame) -> DataFrame:
    """Transactions, spend and mean amount per hour of day (NULL time is a group)."""
    return fct_tx.groupBy(hour_of("transaction_time").alias("transaction_hour")).agg(
        F.count(F.lit(1)).alias("fct_transactions_transactions_count"),
        money_total("amount_eur").alias("fct_transactions_total_amount_eur"),
        money_mean("amount_eur").alias("fct_transactions_avg_transaction_amount_eur"))


def weekly_signups_by_channel(users: DataFrame) -> DataFrame:
    """New sign-ups per Monday-start week and marketing channel."""
    return (users.where(F.col("signup_at").isNotNull() & F.col("marketing_channel").isNotNull())
            .groupBy(F.trunc(F.to_date("signup_at"), "week").alias("signup_week"),
                     "marketing_channel")
            .agg(F.count(F.lit(1)).alias("users")))


def user_spending_segments(dim_users: DataFrame, segments: int = 5, seed: int = 17) -> DataFrame:
    """Users who transacted, in ``segments`` groups of similar activity and spend.

    Groups come from k-means on the logarithms of a user's transactions and
    spend, each scaled to mean 0 and deviation 1.  Users with equal numbers
    count as one weighted point, so they share a segment.  Segments are numbered
    from 1 by their users' mean spend; there are fewer if there are fewer
    distinct points.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    spark = dim_users.sparkSession
    checkpoint_root(spark)
    # Rounding takes away the last bits of a sum, which depend on the order of its rows.
    spend = F.coalesce(F.round(clean_amount("total_amount_eur"), 6), F.lit(0.0))
    users = dim_users.where(F.col("has_topup")).select(
        "user_id", "total_transactions", "total_amount_eur", F.log1p(F.coalesce("total_transactions", F.lit(0)).cast("double")).alias("active"),
        F.log1p(F.greatest(spend, F.lit(0.0))).alias("spent"), spend.alias("spend"))
    points = users.groupBy("active", "spent").agg(F.count(F.lit(1)).cast("double").alias("weight"), F.sum("spend").alias("spend")) \
        .orderBy("active", "spent").checkpoint()  # the first centres are sampled in this order
    size = points.agg(F.count(F.lit(1)).alias("points"), *(
        f.alias(n) for c in ("active", "spent") for n, f in (
            (f"{c}_mean", F.sum(F.col(c) * F.col("weight")) / F.sum("weight")),
            (f"{c}_square", F.sum(F.col(c) * F.col(c) * F.col("weight")) / F.sum("weight"))))).first()
    results = ("user_id", "segment", "total_transactions", "total_amount_eur")
    if size.points <= segments:  # each distinct point is a segment of its own
        order = Window.partitionBy(F.lit(1)).orderBy(F.col("spend") / F.col("weight"), "active")
        return users.join(points.select("active", "spent", F.row_number().over(order).alias("segment")), ["active", "spent"]).select(*results)

    def scaled(rows: DataFrame) -> DataFrame:
        columns = {}
        for c in ("active", "spent"):
            mean = size[f"{c}_mean"]
            deviation = max(size[f"{c}_square"] - mean * mean, 0.0) ** 0.5
            columns[f"{c}_scaled"] = (F.col(c) - mean) / deviation if deviation > 1e-9 else F.lit(0.0)
        return VectorAssembler(inputCols=list(columns), outputCol="features").transform(rows.withColumns(columns))

    # Without a tolerance the passes end when no centre moves, so every user is in the nearest segment.
    fitted = KMeans(k=segments, weightCol="weight", maxIter=300, tol=0.0, seed=seed).fit(scaled(points))
    means = (fitted.transform(scaled(points)).groupBy("prediction")
             .agg((F.sum("spend") / F.sum("weight")).alias("mean")).orderBy("mean", "prediction").collect())
    number = F.create_map(*(F.lit(x) for i, r in enumerate(means, 1) for x in (r.prediction, i)))
    return fitted.transform(scaled(users)).withColumn("segment", number[F.col("prediction")]).select(*results)
