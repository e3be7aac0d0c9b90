"""Growth reports: activity per period, where active users come from, and what a user is worth.

Rows first collapse to one per user and day (or month) before anything is
shuffled, so an account with a very large share of all transactions costs no
more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onboardlens.functions.columns import clean_amount, date_of, micros_between, money_sum, month_of, safe_ratio

#: Each grain with the step from one of its periods to the next.
GRAINS = {"date": (0, 1), "week": (0, 7), "month": (1, 0), "year": (12, 0)}


def _period(day: Column, grain: str) -> Column:
    return day if grain == "date" else F.trunc(day, grain).cast("date")


def _next_period(start: Column, grain: str) -> Column:
    months, days = GRAINS[grain]
    return F.add_months(start, months) if months else F.date_add(start, days)


def growth_metrics_by_period(users: DataFrame, tx: DataFrame, events: DataFrame) -> DataFrame:
    """Sign-ups, transactions, spend and onboarding events per day, week, month and year.

    Rows without a time are left out; ids that are no registered users count.
    Weeks start on Monday.  A period has a row when anything happened in it.
    ``previous_total_amount_eur`` is the spend of the calendar period just
    before: each period's spend is also sent forward to the next one and summed
    there, so no task sees the whole calendar.
    """
    def activity(df: DataFrame, ts: str, rows: str, distinct_users: str | None) -> DataFrame:
        """Rows, users and spend of one table per period."""
        amount = money_sum("amount_eur") if "amount_eur" in df.columns else F.lit(None).cast("double")
        days = (df.where(F.col(ts).isNotNull()).groupBy("user_id", date_of(ts).alias("day"))
                .agg(F.count(F.lit(1)).alias("n"), amount.alias("amount")))
        # A user counts on the first of their days in each period, so no row is needed for each user and period.
        before = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
        opens = {g: before.isNull() | (_period(before, g) != _period(F.col("day"), g)) for g in GRAINS}
        per_day = (days.select("day", "n", "amount", *[c.alias(f"opens_{g}") for g, c in opens.items()]).groupBy("day")
                   .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"),
                        *[F.count_if(f"opens_{g}").alias(f"users_{g}") for g in GRAINS]))
        periods = F.inline(F.array(*[F.struct(F.lit(g).alias("grain"), _period(F.col("day"), g).alias("period_start"),
                                              F.col(f"users_{g}").alias("users")) for g in GRAINS]))
        measures = {rows: F.sum("n"), "amount": F.sum("amount")}
        if distinct_users:
            measures[distinct_users] = F.sum("users")
        return (per_day.select("n", "amount", periods).groupBy("grain", "period_start")
                .agg(*[c.alias(n) for n, c in measures.items()]))

    counts = {"dim_users_users_count": "long", "fct_transactions_transactions_count": "long", "active_users": "long",
              "fct_funnel_steps_count": "long", "fct_funnel_users_in_step": "long"}
    parts = [activity(users.select("user_id", "signup_at"), "signup_at", "dim_users_users_count", None),
             activity(tx.select("user_id", "transaction_time", "amount_eur"), "transaction_time",
                      "fct_transactions_transactions_count", "active_users"),
             activity(events.select("user_id", "event_time"), "event_time",
                      "fct_funnel_steps_count", "fct_funnel_users_in_step")]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    following = reduce(lambda rest, g: F.when(F.col("grain") == g, _next_period(F.col("period_start"), g)).otherwise(rest),
                       GRAINS, F.lit(None).cast("date"))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in counts.items()]
    own = F.struct("period_start", *counts, F.col("amount"), F.lit(None).cast("double").alias("previous"),
                   F.lit(True).alias("own"))
    forward = F.struct(following.alias("period_start"), *nothing, F.lit(None).cast("double").alias("amount"),
                       F.col("amount").alias("previous"), F.lit(False).alias("own"))
    total = {c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts}
    return (merged.select("grain", F.inline(F.array(own, forward))).groupBy("grain", "period_start")
            .agg(F.bool_or("own").alias("own"), *total.values(),
                 F.coalesce(F.sum("amount"), F.lit(0.0)).alias("fct_transactions_total_amount_eur"),
                 F.coalesce(F.sum("previous"), F.lit(0.0)).alias("previous_total_amount_eur"))
            .where("own")
            .select("grain", "period_start", "dim_users_users_count", "fct_transactions_transactions_count",
                    "fct_transactions_total_amount_eur", "active_users", "fct_funnel_steps_count",
                    "fct_funnel_users_in_step", "previous_total_amount_eur"))


def monthly_growth_accounting(tx: DataFrame) -> DataFrame:
    """Each month's active users as new, retained or returning, and the users it lost.

    A user is active in a month with a timed transaction; ``new`` in their first
    such month, ``retained`` when also active the month before, else
    ``returning``.  ``churned_users`` were active the month before only.  Months
    without activity inside the calendar have a row.  A user's months are
    gathered in one set, which can't outgrow the calendar.
    """
    months = (tx.where(F.col("transaction_time").isNotNull()).groupBy("user_id")
              .agg(F.sort_array(F.collect_set(month_of("transaction_time"))).alias("months")))
    active = months.select("months", F.posexplode("months").alias("i", "month"))
    before = F.try_element_at("months", F.col("i"))  # positions count from 0, elements from 1
    after = F.try_element_at("months", F.col("i") + F.lit(2))
    before = F.when(F.col("i") > 0, before)
    kind = (F.when(F.col("i") == 0, "new").when(before == F.add_months("month", -1), "retained")
            .otherwise("returning"))
    stays = F.coalesce(after == F.add_months("month", 1), F.lit(False))
    moves = active.select(F.inline(F.array(
        F.struct(F.col("month").alias("transaction_month"), kind.alias("kind")),
        F.struct(F.when(~stays, F.add_months("month", 1)).alias("transaction_month"), F.lit("churned").alias("kind")))))
    kinds = ("new", "retained", "returning", "churned")
    counts = (moves.where(F.col("transaction_month").isNotNull()).groupBy("transaction_month")
              .agg(*[F.count_if(F.col("kind") == k).alias(f"{k}_users") for k in kinds]))
    calendar = tx.agg(F.min(month_of("transaction_time")).alias("a"), F.max(month_of("transaction_time")).alias("b")) \
        .select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("transaction_month"))
    filled = calendar.join(counts, "transaction_month", "left").select(
        "transaction_month", *[F.coalesce(f"{k}_users", F.lit(0)).cast("long").alias(f"{k}_users") for k in kinds])
    return filled.select("transaction_month", (F.col("new_users") + F.col("retained_users") + F.col("returning_users"))
                         .alias("active_users"), *[f"{k}_users" for k in kinds])


def customer_value_by_channel(users: DataFrame, tx: DataFrame, period_days: int = 30) -> DataFrame:
    """Cumulative spend per user of each marketing channel, by age since sign-up.

    Period k ends k × ``period_days`` days after a user's sign-up.  Users count
    in the periods that end no later than the latest transaction of all, whether
    they spent or not, so a channel's users never rise with age.  Transactions
    before sign-up, without a time or of unknown ids play no part.  A user's
    contribution holds from one period to their last observed one; equal
    contributions are added up before they are spread over their periods.
    """
    def age(ts: Column) -> Column:
        """Whole periods between sign-up and ``ts``."""
        return F.floor(micros_between("signup_at", ts) / F.lit(period_days * 86_400_000_000)).cast("int")

    latest = F.lit(tx.agg(F.max("transaction_time")).first()[0]).cast("timestamp_ntz")
    observed = (users.select("user_id", "signup_at", "marketing_channel", age(latest).alias("last"))
                .where(F.col("last") >= 1))
    spent = (tx.where(F.col("transaction_time").isNotNull()).select("user_id", "transaction_time", "amount_eur")
             .join(observed, "user_id").where(F.col("transaction_time") >= F.col("signup_at"))
             .select("marketing_channel", "last", (age(F.col("transaction_time")) + 1).alias("first"),
                     clean_amount("amount_eur").alias("amount")))
    # A user's first transaction since sign-up, from the ends of each of their days: one that
    # falls on the day of sign-up is less than a day old, whichever it is.
    days = (tx.where(F.col("transaction_time").isNotNull()).groupBy("user_id", date_of("transaction_time").alias("day"))
            .agg(F.min("transaction_time").alias("start"), F.max("transaction_time").alias("end")))
    since = F.when(F.col("start") >= F.col("signup_at"), F.col("start")).otherwise(F.col("end"))
    spenders = (days.join(observed, "user_id").where(F.col("end") >= F.col("signup_at"))
                .groupBy("user_id", "marketing_channel", "last").agg((F.min(age(since)) + 1).alias("first")))
    none = F.lit(0).alias
    parts = [observed.select("marketing_channel", F.lit(1).alias("first"), "last", F.lit(1).alias("users"), none("spenders"),
                             F.lit(None).cast("double").alias("amount")),
             spenders.select("marketing_channel", "first", "last", none("users"), F.lit(1).alias("spenders"),
                             F.lit(None).cast("double").alias("amount")),
             spent.select("marketing_channel", "first", "last", none("users"), none("spenders"), "amount")]
    sums = [F.sum("users").alias("users"), F.sum("spenders").alias("spenders"), F.sum("amount").alias("amount")]
    spans = (reduce(DataFrame.unionByName, parts).where(F.col("first") <= F.col("last"))
             .groupBy("marketing_channel", "first", "last").agg(*sums))
    return (spans.select("marketing_channel", F.explode(F.sequence("first", "last")).alias("period"), "users", "spenders", "amount")
            .groupBy("marketing_channel", "period").agg(*sums)
            .select("marketing_channel", "period", "users", "spenders",
                    F.coalesce("amount", F.lit(0.0)).alias("total_amount_eur"),
                    safe_ratio(F.coalesce("amount", F.lit(0.0)), "users").alias("value_per_user")))
