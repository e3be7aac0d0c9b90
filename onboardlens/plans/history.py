"""The user table as it stood at earlier dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onboardlens.functions.columns import equals_flag, money_total
from onboardlens.plans.warehouse import latest_key


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first of each month from ``first`` to ``last``."""
    return [dt.date(m // 12, m % 12 + 1, 1)
            for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]


def user_snapshots(users: DataFrame, kyc: DataFrame, cards: DataFrame, tx: DataFrame,
                   dates: Sequence[dt.date]) -> DataFrame:
    """One row per snapshot date and user who had signed up before it, from what was known by then.

    A row is known from the first snapshot after its time; rows without a time
    never are.  An identity check still open at a snapshot counts as started
    only, without completion or status.  Users without known rows of a source
    have NULL in its columns.  User ids are taken to be unique.

    Each source row joins the summary of the one snapshot that first knows it.
    A user's summaries, a few for each date at most, are gathered in one row,
    and each snapshot adds up those that came before.  So the sources are read
    once, and users are repeated for each date only on the way out.
    """
    dates = sorted(dates)

    def known_from(*times: str) -> Column:
        """The first snapshot after all of ``times``, NULL when none is or a time is missing."""
        return F.coalesce(*[F.when(reduce(Column.__and__, [F.col(t) < F.lit(d).cast("timestamp_ntz") for t in times]), F.lit(d))
                            for d in dates])

    checks = kyc.where(F.col("kyc_started_at").isNotNull())
    settled = F.when(F.col("kyc_completed_at").isNull(), known_from("kyc_started_at")) \
        .otherwise(known_from("kyc_started_at", "kyc_completed_at"))
    parts = [
        checks.groupBy("user_id", known_from("kyc_started_at").alias("snapshot_date")).agg(F.lit(True).alias("has_kyc")),
        checks.groupBy("user_id", settled.alias("snapshot_date")).agg(
            F.min("kyc_completed_at").alias("completed"),
            F.max(latest_key(F.col("kyc_status"), F.col("kyc_started_at"))).alias("status")),
        cards.groupBy("user_id", known_from("card_activated_at").alias("snapshot_date")).agg(
            F.lit(True).alias("has_card"), F.max(latest_key(F.col("card_type"), F.col("card_activated_at"))).alias("card")),
        tx.groupBy("user_id", known_from("transaction_time").alias("snapshot_date")).agg(
            F.count(F.lit(1)).alias("transactions"), money_total("amount_eur").alias("amount")),
    ]
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where(F.col("snapshot_date").isNotNull())
    change = F.struct("snapshot_date", *[c for c in changes.columns if c not in ("user_id", "snapshot_date")])
    gathered = (changes.select("user_id", change.alias("change"))
                .unionByName(users.select("user_id", "signup_at"), allowMissingColumns=True).groupBy("user_id")
                .agg(F.min("signup_at").alias("signup_at"), F.sort_array(F.collect_list("change")).alias("changes")))
    snapshots = gathered.select("user_id", "changes", F.explode(F.filter(
        F.array(*[F.lit(d) for d in dates]), lambda d: F.col("signup_at") < d.cast("timestamp_ntz"))).alias("snapshot_date"))
    known = snapshots.select("snapshot_date", "user_id", F.filter(
        "changes", lambda c: c["snapshot_date"] <= F.col("snapshot_date")).alias("known"))

    def total(name: str) -> Column:
        values = F.filter(F.col("known")[name], lambda v: v.isNotNull())
        return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0).cast(changes.schema[name].dataType), lambda a, v: a + v))

    status, transactions = F.array_max(F.col("known")["status"])["v"], total("transactions")
    return known.select(
        "snapshot_date", "user_id", F.array_min(F.col("known")["completed"]).alias("first_kyc_completed_at"),
        status.alias("kyc_status"),
        F.when(F.array_max(F.col("known")["has_kyc"]), equals_flag(status, "APPROVED")).alias("has_kyc_approved"),
        F.array_max(F.col("known")["card"])["v"].alias("card_type"), F.array_max(F.col("known")["has_card"]).alias("has_card_activated"),
        transactions.alias("total_transactions"), total("amount").alias("total_amount_eur"), (transactions > 0).alias("has_topup"))
