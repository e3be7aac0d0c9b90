"""Warehouse build: raw tables into ``dim_users``, ``fct_transactions`` and ``fct_funnel``.

Each per-user summary is one ``groupBy("user_id")`` whose aggregates are
order-independent (``min`` and ``max`` over a struct key), so the result does not
depend on row order, partitioning or repeated rows.  The same aggregates merge
partial summaries, which the incremental refresh and the streaming build reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onboardlens.functions.columns import (
    clean_amount,
    date_of,
    equals_flag,
    hour_of,
    hours_between,
    money_sum,
)
from onboardlens.schemas import DIM_USERS_COLUMNS, FCT_FUNNEL_COLUMNS, FCT_TRANSACTIONS_COLUMNS

USER_COLUMNS = ("user_id", "signup_at", "country", "device", "marketing_channel")


def latest_key(value: Column, order: Column) -> Column:
    """Sort key for "value of the latest row": NULL values drop out, a NULL
    time sorts after every time, and ties go to the greatest value."""
    return F.when(value.isNotNull(),
                  F.struct(order.isNull().alias("o_null"), order.alias("o"), value.alias("v")))


# Partial summaries: one row per user_id.  ``*_state`` reads raw rows,
# ``merge_*_state`` combines partial summaries of the same shape.

def kyc_state(kyc: DataFrame) -> DataFrame:
    return kyc.groupBy("user_id").agg(
        F.min("kyc_started_at").alias("first_kyc_started_at"),
        F.min("kyc_completed_at").alias("first_kyc_completed_at"),
        F.max(latest_key(F.col("kyc_status"), F.col("kyc_started_at"))).alias("kyc_status_key"),
    )


def merge_kyc_state(state: DataFrame) -> DataFrame:
    return state.groupBy("user_id").agg(
        F.min("first_kyc_started_at").alias("first_kyc_started_at"),
        F.min("first_kyc_completed_at").alias("first_kyc_completed_at"),
        F.max("kyc_status_key").alias("kyc_status_key"),
    )


def finish_kyc(state: DataFrame) -> DataFrame:
    status = F.col("kyc_status_key").getField("v")
    return state.select(
        "user_id", "first_kyc_started_at", "first_kyc_completed_at",
        status.alias("kyc_status"), equals_flag(status, "APPROVED").alias("has_kyc_approved"))


def card_state(cards: DataFrame) -> DataFrame:
    return cards.groupBy("user_id").agg(
        F.min("card_activated_at").alias("card_activated_at"),
        F.max(latest_key(F.col("card_type"), F.col("card_activated_at"))).alias("card_type_key"),
    )


def merge_card_state(state: DataFrame) -> DataFrame:
    return state.groupBy("user_id").agg(
        F.min("card_activated_at").alias("card_activated_at"),
        F.max("card_type_key").alias("card_type_key"),
    )


def finish_card(state: DataFrame) -> DataFrame:
    return state.select(
        "user_id", "card_activated_at", F.col("card_type_key").getField("v").alias("card_type"),
        F.col("card_activated_at").isNotNull().alias("has_card_activated"))


def transaction_state(tx: DataFrame) -> DataFrame:
    return tx.groupBy("user_id").agg(
        F.min("transaction_time").alias("first_transaction_at"),
        F.count("transaction_time").alias("total_transactions"),
        money_sum("amount_eur").alias("amount_sum"),
    )


def merge_transaction_state(state: DataFrame) -> DataFrame:
    return state.groupBy("user_id").agg(
        F.min("first_transaction_at").alias("first_transaction_at"),
        F.sum("total_transactions").cast("long").alias("total_transactions"),
        F.sum("amount_sum").alias("amount_sum"),
    )


def finish_transactions(state: DataFrame) -> DataFrame:
    return state.select(
        "user_id", "first_transaction_at", "total_transactions",
        F.coalesce(F.col("amount_sum").cast("double"), F.lit(0.0)).alias("total_amount_eur"),
        F.col("first_transaction_at").isNotNull().alias("has_topup"))


def kyc_summary(kyc: DataFrame) -> DataFrame:
    """Per user: earliest start, earliest completion, latest status, approval flag.

    The first start and first completion are taken independently, so they may
    come from different attempts.  The latest status is that of the non-NULL
    status row with the latest start (a missing start counts as latest; ties go
    to the greatest status).  Approval compares the exact text 'APPROVED'.
    """
    return finish_kyc(kyc_state(kyc))


def card_summary(cards: DataFrame) -> DataFrame:
    """Per user: earliest activation, type of the latest card, activation flag."""
    return finish_card(card_state(cards))


def transaction_summary(tx: DataFrame) -> DataFrame:
    """Per user: first timed transaction, count of timed rows, amount total, top-up flag.

    The total covers rows with or without a time and skips NULL and NaN amounts.
    """
    return finish_transactions(transaction_state(tx))


def onboarding_durations(dim: DataFrame) -> DataFrame:
    """Add the three onboarding durations in signed fractional hours."""
    return dim.withColumns({
        "time_to_kyc_hours": hours_between("signup_at", "first_kyc_completed_at"),
        "time_kyc_to_card_hours": hours_between("first_kyc_completed_at", "card_activated_at"),
        "time_card_to_first_tx_hours": hours_between("card_activated_at", "first_transaction_at"),
    })


def assemble_dim_users(users: DataFrame, kyc_s: DataFrame, card_s: DataFrame,
                       tx_s: DataFrame) -> DataFrame:
    """Left-join finished summaries to users and add durations.

    A user without source rows keeps NULL flags, counts and totals; summaries
    of ids that are not users are dropped.  The summaries come out of an
    aggregation on ``user_id`` and are already partitioned on it, so only the
    users side is shuffled for the joins.
    """
    dim = (users.select(*USER_COLUMNS)
           .join(kyc_s, "user_id", "left")
           .join(card_s, "user_id", "left")
           .join(tx_s, "user_id", "left"))
    return onboarding_durations(dim).select(*DIM_USERS_COLUMNS)


def build_dim_users(users: DataFrame, kyc: DataFrame, cards: DataFrame,
                    tx: DataFrame) -> DataFrame:
    """The 19-column user dimension: one row per registered user."""
    return assemble_dim_users(users, kyc_summary(kyc), card_summary(cards),
                              transaction_summary(tx))


def build_fct_transactions(tx: DataFrame) -> DataFrame:
    """Every transaction with a clean double amount, its date and hour; no row removed."""
    return tx.select(
        "user_id", "transaction_time", clean_amount("amount_eur").alias("amount_eur"),
        "category", "merchant_country", "transaction_type",
        date_of("transaction_time").alias("transaction_date"),
        hour_of("transaction_time").alias("transaction_hour"),
    ).select(*FCT_TRANSACTIONS_COLUMNS)


def build_fct_funnel(funnel: DataFrame) -> DataFrame:
    """Every funnel event as delivered, with an integer step order; repeats kept."""
    return funnel.select(
        F.col("user_id").cast("long").alias("user_id"),
        F.col("step_order").cast("int").alias("step_order"),
        "step_name", "event_time",
    ).select(*FCT_FUNNEL_COLUMNS)


def fct_funnel_storage_order(fct: DataFrame) -> DataFrame:
    """Global order in which fct_funnel is stored: user, step, time (NULLs last).

    The sort range-partitions on the whole key, so a user with very many
    events is spread over several tasks instead of landing in one.
    """
    return fct.orderBy(F.asc("user_id"), F.asc("step_order"), F.asc_nulls_last("event_time"),
                       F.asc("step_name"))
