"""Semantic layer: named dimensions and measures of the three warehouse views,
and explores that group measures by dimensions across their joins.

Measures are decomposable: each fact view defines partial aggregates that are
computed at a user grain (one row per user, or per user and fact dimensions)
and merged after joining to the user table.  Because every joined side has at
most one row per user at that grain, no join multiplies rows, so a source row
counts once per group however many rows other views attach (no fan-out), and
a user with very many rows shrinks to one row before any shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onboardlens.functions.columns import (
    clean_amount,
    format_value,
    money_sum,
    money_total,
    safe_ratio,
    timeframes,
)
from onboardlens.operators.aggregates import count_true

# Dimensions ---------------------------------------------------------------

#: Pass-through dimensions of each view (its non-timestamp columns).
USER_DIMENSIONS = (
    "user_id", "country", "device", "marketing_channel", "kyc_status", "has_kyc_approved",
    "card_type", "has_card_activated", "total_transactions", "total_amount_eur", "has_topup",
    "time_to_kyc_hours", "time_kyc_to_card_hours", "time_card_to_first_tx_hours",
)
TRANSACTION_DIMENSIONS = (
    "user_id", "transaction_date", "transaction_hour", "amount_eur", "category",
    "merchant_country", "transaction_type",
)
FUNNEL_DIMENSIONS = ("user_id", "step_order", "step_name")

#: Time groups of each view: timestamp column -> frames.
USER_TIMEFRAMES = {
    "signup_at": ("date", "week", "month", "year"),
    "first_kyc_started_at": ("date", "week", "month"),
    "first_kyc_completed_at": ("date", "week", "month"),
    "card_activated_at": ("date", "week", "month"),
    "first_transaction_at": ("date", "week", "month"),
}
TRANSACTION_TIMEFRAMES = {"transaction_time": ("date", "hour_of_day", "week", "month", "year")}
FUNNEL_TIMEFRAMES = {"event_time": ("date", "week", "month", "year")}


def user_dimensions(dim_users: DataFrame) -> DataFrame:
    return dim_users.select(*USER_DIMENSIONS)


def transaction_dimensions(fct_tx: DataFrame) -> DataFrame:
    return fct_tx.select(*TRANSACTION_DIMENSIONS)


def funnel_dimensions(fct_funnel: DataFrame) -> DataFrame:
    return fct_funnel.select(*FUNNEL_DIMENSIONS)


def time_groups(timestamp: str, *frames: str) -> dict[str, Column]:
    """Time dimensions of a view's timestamp by name, such as ``transaction_time_month``.

    Only the frames that the views declare for this timestamp exist.
    """
    declared = {**USER_TIMEFRAMES, **TRANSACTION_TIMEFRAMES, **FUNNEL_TIMEFRAMES}[timestamp]
    if unknown := set(frames) - set(declared):
        raise KeyError(f"{timestamp} has no time groups {sorted(unknown)}")
    return {f"{timestamp}_{f}": c for f, c in zip(frames, timeframes(timestamp, frames))}


def user_timeframes(dim_users: DataFrame) -> DataFrame:
    """Date, week (Monday), month and year fields of each user timestamp."""
    cols = [c for ts, frames in USER_TIMEFRAMES.items() for c in timeframes(ts, frames)]
    return dim_users.select("user_id", *cols)


def user_labels(dim_users: DataFrame) -> DataFrame:
    """Display labels: spend in whole euros, durations with one decimal."""
    return dim_users.select(
        "user_id",
        format_value("total_amount_eur", "eur_0").alias("total_amount_eur_label"),
        *[format_value(c, "decimal_1").alias(f"{c}_label")
          for c in ("time_to_kyc_hours", "time_kyc_to_card_hours", "time_card_to_first_tx_hours")])


# Joins of the explores ------------------------------------------------------
# Plain joins between the views.  The one-to-many ones multiply user rows, so
# measures over them must be decomposed as the explores below do; they are
# here for row-level drill-downs.

def users_with_transactions(dim_users: DataFrame, fct_tx: DataFrame) -> DataFrame:
    """Every user with each of their transactions (users without any kept once)."""
    return dim_users.join(fct_tx.drop("total_amount_eur"), "user_id", "left")


def users_with_funnel(dim_users: DataFrame, fct_funnel: DataFrame) -> DataFrame:
    """Every user with each of their funnel events (users without any kept once)."""
    return dim_users.join(fct_funnel, "user_id", "left")


def transactions_with_users(fct_tx: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Every transaction with its user's columns; unknown ids keep NULLs."""
    user_cols = [c for c in dim_users.columns if c == "user_id" or c not in fct_tx.columns]
    return fct_tx.join(dim_users.select(*user_cols), "user_id", "left")


def funnel_with_users(fct_funnel: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Every funnel event with its user's columns; unknown ids keep NULLs."""
    user_cols = [c for c in dim_users.columns if c == "user_id" or c not in fct_funnel.columns]
    return fct_funnel.join(dim_users.select(*user_cols), "user_id", "left")


# Measures -----------------------------------------------------------------

#: User-view measures, each an aggregate over dim_users rows.
USER_MEASURES: dict[str, Callable[[], Column]] = {
    "users_count": lambda: F.count("user_id"),
    "approved_users": lambda: F.count_if(F.col("kyc_status").eqNullSafe(F.lit("APPROVED"))),
    "card_activated_users": lambda: count_true("has_card_activated"),
    "topup_users": lambda: count_true("has_topup"),
    "total_amount_all_users_eur": lambda: money_total("total_amount_eur"),
}
#: dim_users columns read by the user measures.
USER_MEASURE_COLUMNS = ("kyc_status", "has_card_activated", "has_topup", "total_amount_eur")
#: User-view measures computed from other measures after grouping.
USER_RATIOS = {"card_activation_rate": ("card_activated_users", "users_count")}

TRANSACTION_TYPES = {
    "card_payments_count": "CARD_PAYMENT",
    "atm_withdrawals_count": "ATM_WITHDRAWAL",
    "transfers_count": "TRANSFER",
}
FUNNEL_STEP_MEASURES = {
    "viewed_signup_users": "VIEWED_SIGNUP",
    "started_registration_users": "STARTED_REGISTRATION",
    "kyc_completed_users": "KYC_COMPLETED",
    "card_activated_users": "CARD_ACTIVATED",
    "first_topup_users": "FIRST_TOPUP",
}

TRANSACTION_MEASURE_NAMES = ("transactions_count", "total_amount_eur",
                             "avg_transaction_amount_eur", *TRANSACTION_TYPES)
FUNNEL_MEASURE_NAMES = ("steps_count", "users_in_step", *FUNNEL_STEP_MEASURES)


def transaction_partials() -> list[Column]:
    """Partial aggregates of fct_transactions rows, mergeable by summing."""
    return [F.count(F.lit(1)).alias("_tx_rows"), money_sum("amount_eur").alias("_tx_amount"),
            F.count(clean_amount("amount_eur")).alias("_tx_amount_n"),
            *[F.count_if(F.col("transaction_type") == F.lit(t)).alias(f"_tx_{m}")
              for m, t in TRANSACTION_TYPES.items()]]


def transaction_measure(name: str) -> Column:
    """A transaction measure from summed partials."""
    if name == "transactions_count":
        return F.coalesce(F.sum("_tx_rows"), F.lit(0)).cast("long")
    if name == "total_amount_eur":
        return F.coalesce(F.sum("_tx_amount").cast("double"), F.lit(0.0))
    if name == "avg_transaction_amount_eur":
        return safe_ratio(F.sum("_tx_amount").cast("double"), F.sum("_tx_amount_n"))
    if name in TRANSACTION_TYPES:
        return F.coalesce(F.sum(f"_tx_{name}"), F.lit(0)).cast("long")
    raise KeyError(name)


def funnel_partials() -> list[Column]:
    """Partial aggregates of fct_funnel rows at a grain that includes user_id."""
    return [F.count(F.lit(1)).alias("_fn_rows"),
            *[F.max(F.col("step_name") == F.lit(s)).alias(f"_fn_{m}")
              for m, s in FUNNEL_STEP_MEASURES.items()]]


def funnel_measure(name: str) -> Column:
    """A funnel measure from partials, when each user appears once per group."""
    if name == "steps_count":
        return F.coalesce(F.sum("_fn_rows"), F.lit(0)).cast("long")
    if name == "users_in_step":
        return F.count_if(F.col("_fn_rows") > F.lit(0))
    if name in FUNNEL_STEP_MEASURES:
        return count_true(f"_fn_{name}")
    raise KeyError(name)


def user_measure(name: str) -> Column:
    return USER_MEASURES[name]()


def _split(measures: Sequence[str]) -> dict[str, list[str]]:
    views: dict[str, list[str]] = {"dim_users": [], "fct_transactions": [], "fct_funnel": []}
    for m in measures:
        view, _, name = m.partition(".")
        if view not in views:
            raise KeyError(f"unknown view in measure {m!r}")
        views[view].append(name)
    return views


def _finish_user_ratios(df: DataFrame, names: Sequence[str]) -> DataFrame:
    for n in names:
        if n in USER_RATIOS:
            num, den = USER_RATIOS[n]
            df = df.withColumn(f"dim_users_{n}",
                               safe_ratio(F.col(f"_u_{num}"), F.col(f"_u_{den}")))
    return df


def _user_measure_columns(names: Sequence[str]) -> tuple[list[Column], list[str]]:
    """Aggregates for the requested user measures, plus ratio inputs."""
    needed = []
    for n in names:
        needed.extend(USER_RATIOS.get(n, (n,)))
    base = list(dict.fromkeys(needed))
    return [user_measure(n).alias(f"_u_{n}") for n in base], base


def _select_outputs(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Group keys, then the measures in the order they were asked for."""
    cols = [F.col(k) for k in keys]
    for m in measures:
        view, _, n = m.partition(".")
        if view == "dim_users" and n not in USER_RATIOS:
            cols.append(F.col(f"_u_{n}").alias(f"dim_users_{n}"))
        else:
            cols.append(F.col(f"{view}_{n}"))
    return df.select(*cols)


def measures_by(df: DataFrame, view: str, dimensions: dict[str, Column],
                measures: Sequence[str]) -> DataFrame:
    """Group one view's own rows by dimensions and compute its measures.

    NULL dimension values form their own groups.
    """
    keys = list(dimensions)
    if view == "dim_users":
        aggs, _ = _user_measure_columns(measures)
        out = df.groupBy(*[c.alias(k) for k, c in dimensions.items()]).agg(*aggs)
        return _select_outputs(_finish_user_ratios(out, measures), keys,
                               [f"dim_users.{m}" for m in measures])
    if view == "fct_transactions":
        grain = df.groupBy(*[c.alias(k) for k, c in dimensions.items()]).agg(*transaction_partials())
        return grain.groupBy(*keys).agg(
            *[transaction_measure(m).alias(f"fct_transactions_{m}") for m in measures])
    if view == "fct_funnel":
        grain = df.groupBy("user_id", *[c.alias(k) for k, c in dimensions.items()]) \
            .agg(*funnel_partials())
        return grain.groupBy(*keys).agg(
            *[funnel_measure(m).alias(f"fct_funnel_{m}") for m in measures])
    raise KeyError(view)


# Explores -------------------------------------------------------------------

def explore_users(dim_users: DataFrame, fct_tx: DataFrame, fct_funnel: DataFrame,
                  dimensions: dict[str, Column], measures: Sequence[str],
                  transaction_filter: Column | None = None,
                  funnel_filter: Column | None = None,
                  transaction_groups: dict[str, Column] | None = None,
                  funnel_groups: dict[str, Column] | None = None) -> DataFrame:
    """Users explore: every user with their transactions and funnel events.

    ``dimensions`` are expressions over dim_users, ``transaction_groups`` and
    ``funnel_groups`` over the fact views.  A user belongs to every group that
    holds one of their fact rows, and without any to the group of NULLs.  A
    filter on a fact view restricts that view's rows and keeps only users with
    at least one matching row.  Facts are reduced to one row of partials per
    user and fact group before the joins, so a user appears once in a group
    and no measure is inflated by another view's rows; rows of ids missing from
    the user table are left out.
    """
    views = _split(measures)
    by_tx, by_funnel = transaction_groups or {}, funnel_groups or {}
    keys = [*dimensions, *by_tx, *by_funnel]
    base = dim_users
    tx = fct_tx.where(transaction_filter) if transaction_filter is not None else fct_tx
    fn = fct_funnel.where(funnel_filter) if funnel_filter is not None else fct_funnel
    # Matching ids are de-duplicated (map-side) before the semi joins, so a
    # user with very many matching rows sends one row per task.
    if transaction_filter is not None:
        base = base.join(tx.select("user_id").distinct(), "user_id", "left_semi")
    if funnel_filter is not None:
        base = base.join(fn.select("user_id").distinct(), "user_id", "left_semi")
    carried = [c for c in USER_MEASURE_COLUMNS if c not in keys]
    grained = base.select("user_id", *[c.alias(k) for k, c in dimensions.items()], *carried)
    for fact, groups, partials, used in ((tx, by_tx, transaction_partials(), views["fct_transactions"]),
                                         (fn, by_funnel, funnel_partials(), views["fct_funnel"])):
        if used or groups:
            grained = grained.join(fact.groupBy("user_id", *[c.alias(k) for k, c in groups.items()]).agg(*partials),
                                   "user_id", "left")
    user_aggs, _ = _user_measure_columns(views["dim_users"])
    out = grained.groupBy(*keys).agg(
        *user_aggs,
        *[transaction_measure(m).alias(f"fct_transactions_{m}") for m in views["fct_transactions"]],
        *[funnel_measure(m).alias(f"fct_funnel_{m}") for m in views["fct_funnel"]])
    return _select_outputs(_finish_user_ratios(out, views["dim_users"]), keys, measures)


def _explore_fact(fact: DataFrame, partials: list[Column], view: str,
                  measure_fn: Callable[[str], Column], dim_users: DataFrame,
                  fact_dimensions: dict[str, Column], user_dimensions_: Sequence[str] | dict[str, Column],
                  measures: Sequence[str], fact_filter: Column | None,
                  user_filter: Column | None) -> DataFrame:
    views = _split(measures)
    if not isinstance(user_dimensions_, dict):
        user_dimensions_ = {c: F.col(c) for c in user_dimensions_}
    if fact_filter is not None:
        fact = fact.where(fact_filter)
    keys = [*fact_dimensions, *user_dimensions_]
    # Grain: one row per (user_id, fact dimensions).  User dimensions depend on
    # the user alone, so after the join a user still has one row in each group,
    # and user measures take each of them once.
    grain = fact.groupBy("user_id", *[c.alias(k) for k, c in fact_dimensions.items()]).agg(*partials)
    carried = [c for c in USER_MEASURE_COLUMNS if c not in keys] if views["dim_users"] else []
    users = (dim_users if user_filter is None else dim_users.where(user_filter)).select(
        F.col("user_id").alias("_member"), *[c.alias(k) for k, c in user_dimensions_.items()], *carried)
    joined = (grain.join(users, F.col("user_id") == F.col("_member"), "left" if user_filter is None else "inner")
              .drop("user_id").withColumnRenamed("_member", "user_id"))
    user_aggs, _ = _user_measure_columns(views["dim_users"])
    out = joined.groupBy(*keys).agg(*user_aggs, *[measure_fn(m).alias(f"{view}_{m}") for m in views[view]])
    return _select_outputs(_finish_user_ratios(out, views["dim_users"]), keys, measures)


def explore_transactions(dim_users: DataFrame, fct_tx: DataFrame,
                         transaction_dimensions_: dict[str, Column],
                         user_dimensions_: Sequence[str] | dict[str, Column], measures: Sequence[str],
                         transaction_filter: Column | None = None,
                         user_filter: Column | None = None) -> DataFrame:
    """Transactions explore: every transaction with its user's dimensions.

    Transactions of unknown ids keep NULL user dimensions; a ``user_filter``
    leaves them out with those of other users.  User measures take each matched
    user of a group once.
    """
    return _explore_fact(fct_tx, transaction_partials(), "fct_transactions", transaction_measure,
                         dim_users, transaction_dimensions_, user_dimensions_, measures,
                         transaction_filter, user_filter)


def explore_funnel(dim_users: DataFrame, fct_funnel: DataFrame,
                   funnel_dimensions_: dict[str, Column],
                   user_dimensions_: Sequence[str] | dict[str, Column], measures: Sequence[str],
                   funnel_filter: Column | None = None, user_filter: Column | None = None) -> DataFrame:
    """Funnel explore: every funnel event with its user's dimensions.

    ``fct_funnel.users_in_step`` counts distinct user ids of the events
    (unknown ids included); user measures take each matched user of a group
    once.  A ``user_filter`` leaves out events of other and unknown users.
    """
    return _explore_fact(fct_funnel, funnel_partials(), "fct_funnel", funnel_measure,
                         dim_users, funnel_dimensions_, user_dimensions_, measures, funnel_filter, user_filter)
