"""Ready-to-run jobs: each takes a session and a folder of raw tables.

A job reads ``<data_dir>/<table>.parquet`` for the tables it needs, builds the
warehouse tables it uses in the same plan, and returns a lazy ``DataFrame``;
jobs that maintain stored tables (warehouse refresh, CSV ingest, export) write
them under the session's shared checkpoint folder first and return what they
wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onboardlens.plans import (
    activation,
    approximate,
    dashboard,
    funnels,
    growth,
    history,
    nightly,
    quality,
    refresh,
    semantic,
    spending,
    warehouse,
)
from onboardlens.functions.columns import month_of, week_of
from onboardlens.schemas import CSV_KIND_OF_TABLE, RAW_TABLES
from onboardlens.sources import csv_export, ingest, landing
from onboardlens.session import home_dir, work_dir
from onboardlens.sources.tables import read_raw_table, read_raw_tables, read_warehouse


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_raw_table(spark, data_dir, name)


def _dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.build_dim_users(
        _t(spark, data_dir, "app_users"), _t(spark, data_dir, "kyc_checks"),
        _t(spark, data_dir, "card_activations"), _t(spark, data_dir, "account_transactions"))


def _fct_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.build_fct_funnel(_t(spark, data_dir, "funnel_events"))


def _fct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.build_fct_transactions(_t(spark, data_dir, "account_transactions"))


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "funnel_steps")


# Funnels

def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per known onboarding step and share of the first step."""
    return funnels.event_funnel(_fct_funnel(spark, data_dir), _steps(spark, data_dir))


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "app_users")


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hours between consecutive onboarding steps, over users with both."""
    return funnels.step_durations(_fct_funnel(spark, data_dir), _steps(spark, data_dir))


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per calendar day and step, one column per step."""
    return funnels.daily_funnel(_fct_funnel(spark, data_dir), _steps(spark, data_dir))


def user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed up, KYC approved, card activated, first top-up, from dim_users."""
    return funnels.user_funnel(_dim_users(spark, data_dir))


def event_funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event funnel per user device."""
    return funnels.event_funnel(_fct_funnel(spark, data_dir), _steps(spark, data_dir),
                                users=_users(spark, data_dir), by=["device"])


def user_funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-level funnel per marketing channel."""
    return funnels.user_funnel(_dim_users(spark, data_dir), by=["marketing_channel"])


def step_durations_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hours between consecutive steps per user country."""
    return funnels.step_durations(_fct_funnel(spark, data_dir), _steps(spark, data_dir),
                                  users=_users(spark, data_dir), by=["country"])


def rolling_7day_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sign-up entries with a trailing seven-day moving average."""
    return funnels.rolling_signups(_fct_funnel(spark, data_dir), "VIEWED_SIGNUP", 7)


def funnel_conversion_by_signup_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly sign-up cohort reaching each known step."""
    return funnels.funnel_conversion_by_cohort(_fct_funnel(spark, data_dir), _users(spark, data_dir),
                                               _steps(spark, data_dir))


def funnel_conversion_within_days_by_cohort(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Share of each monthly sign-up cohort reaching each known step within ``days`` of sign-up."""
    return funnels.funnel_conversion_by_cohort(_fct_funnel(spark, data_dir), _users(spark, data_dir),
                                               _steps(spark, data_dir), within_days=days)


def onboarding_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders in which users pass the onboarding steps, with users, share and duration."""
    return funnels.onboarding_paths(_t(spark, data_dir, "funnel_events"), _steps(spark, data_dir))


def ab_test_funnel_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel conversion of an onboarding experiment's groups, compared with control."""
    assignments = spark.read.parquet(f"{data_dir.rstrip('/')}/experiment_assignments.parquet")
    return funnels.funnel_comparison(_fct_funnel(spark, data_dir), funnels.experiment_groups(assignments),
                                     _steps(spark, data_dir))


# Activation and identity checks

def activation_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card activation rate per country, highest first."""
    return activation.activation_rate(_dim_users(spark, data_dir), "country")


def activation_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card activation rate per device, highest first."""
    return activation.activation_rate(_dim_users(spark, data_dir), "device")


def activation_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card activation rate per marketing channel, highest first."""
    return activation.activation_rate(_dim_users(spark, data_dir), "marketing_channel")


def activation_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation rate per country with 95% Wilson score intervals."""
    return activation.activation_rate_intervals(_dim_users(spark, data_dir), "country")


def kyc_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of hours to first identity-check completion (approved users)."""
    return activation.kyc_time_histogram(spark, _dim_users(spark, data_dir), 30)


def kyc_time_by_signup_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours to first identity-check completion per monthly sign-up cohort."""
    return activation.kyc_time_by_signup_cohort(_dim_users(spark, data_dir))


def card_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of latest card types among users with an activated card."""
    return activation.card_type_share(_dim_users(spark, data_dir))


def kyc_outcome_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per latest identity-check status per country."""
    return activation.kyc_outcome_by_country(_dim_users(spark, data_dir))


def onboarding_durations_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean onboarding durations per device."""
    return activation.onboarding_durations_by(_dim_users(spark, data_dir), "device")


def activation_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted chance of card activation per user from sign-up attributes."""
    return activation.activation_propensity(_dim_users(spark, data_dir))


def activation_propensity_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the activation model ranks and calibrates later sign-ups, per segment."""
    return activation.activation_propensity_evaluation(_dim_users(spark, data_dir))


def stalled_onboarding_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users stuck in onboarding, with the furthest step they reached and their wait since."""
    return funnels.stalled_onboarding_users(_users(spark, data_dir), _t(spark, data_dir, "funnel_events"),
                                            _steps(spark, data_dir))


# Spending

def user_spending_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who transacted, in five groups of similar activity and spend."""
    return spending.user_spending_segments(_dim_users(spark, data_dir))


def transaction_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of transactions by type."""
    return spending.transaction_type_share(_fct_transactions(spark, data_dir))


def transaction_type_share_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type shares for new (first 30 days) versus mature users."""
    return spending.transaction_type_share_by_tenure(_fct_transactions(spark, data_dir),
                                                     _users(spark, data_dir), 30)


def amount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of amounts for the six most frequent categories."""
    return spending.amount_by_category(_fct_transactions(spark, data_dir), 6)


def amount_outliers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions beyond the whiskers of a top-six category."""
    return spending.amount_outliers_by_category(_fct_transactions(spark, data_dir), 6)


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users with a transaction per calendar month."""
    return spending.monthly_active_users(_fct_transactions(spark, data_dir))


def monthly_active_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active users per user country."""
    return spending.monthly_active_users(_fct_transactions(spark, data_dir),
                                         _users(spark, data_dir), ["country"]) \
        .select("country", "transaction_month", "active_users")


def monthly_revenue_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per active user per month, with monthly active users."""
    return spending.monthly_revenue_per_user(_fct_transactions(spark, data_dir))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly sign-up cohort transacting in each later month."""
    return spending.signup_cohort_retention(_users(spark, data_dir),
                                            _fct_transactions(spark, data_dir))


def spend_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and spend per hour of day."""
    return spending.spend_by_hour_of_day(_fct_transactions(spark, data_dir))


def weekly_signups_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per week and marketing channel."""
    return spending.weekly_signups_by_channel(_users(spark, data_dir))


# Growth over time

def growth_metrics_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups, active users, spend and onboarding activity per day, week, month and year."""
    return growth.growth_metrics_by_period(_users(spark, data_dir), _t(spark, data_dir, "account_transactions"),
                                           _t(spark, data_dir, "funnel_events"))


def monthly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active users as new, retained and returning ones, and the users lost."""
    return growth.monthly_growth_accounting(_t(spark, data_dir, "account_transactions"))


def customer_value_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative spend per user of each marketing channel, by age since sign-up."""
    return growth.customer_value_by_channel(_users(spark, data_dir), _t(spark, data_dir, "account_transactions"))


def dim_users_monthly_snapshots(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2024, 2, 1),
                                last: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Store the user table as it stood at the first of each month; returns the stored snapshots."""
    out = home_dir(spark, "user-snapshots", data_dir)
    snapshots = history.user_snapshots(
        _users(spark, data_dir), _t(spark, data_dir, "kyc_checks"), _t(spark, data_dir, "card_activations"),
        _t(spark, data_dir, "account_transactions"), history.month_starts(first, last))
    snapshots.write.mode("overwrite").partitionBy("snapshot_date").parquet(out)
    return spark.read.schema(snapshots.schema).parquet(out).select(*snapshots.columns)


# Approximate

def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active users from distinct-count sketches."""
    return approximate.approx_monthly_active_users(_fct_transactions(spark, data_dir))


def approx_event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event funnel from distinct-count sketches."""
    return approximate.approx_event_funnel(_fct_funnel(spark, data_dir), _steps(spark, data_dir))


def approx_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily funnel from distinct-count sketches."""
    return approximate.approx_daily_funnel(_fct_funnel(spark, data_dir), _steps(spark, data_dir))


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based amount quartiles per top-six category."""
    return approximate.approx_amount_quartiles(_fct_transactions(spark, data_dir), 6)


def approx_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six most frequent categories in one pass."""
    return approximate.approx_top_categories(_fct_transactions(spark, data_dir), 6)


# Data quality

def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, data_dir, RAW_TABLES)


def orphan_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of source tables whose user id is not a registered user."""
    raw = _raw(spark, data_dir)
    return quality.orphan_rows_report(raw["app_users"], {
        n: raw[n] for n in ("kyc_checks", "card_activations", "account_transactions",
                            "funnel_events")})


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every raw column."""
    return quality.raw_quality_report(_raw(spark, data_dir))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per raw table."""
    return quality.duplicate_rows_report(_raw(spark, data_dir))


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks that the warehouse agrees with its raw inputs."""
    raw = _raw(spark, data_dir)
    return quality.warehouse_reconciliation(
        raw, warehouse.build_dim_users(raw["app_users"], raw["kyc_checks"],
                                       raw["card_activations"], raw["account_transactions"]),
        warehouse.build_fct_transactions(raw["account_transactions"]),
        warehouse.build_fct_funnel(raw["funnel_events"]))


def event_tracking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost and unexplained funnel events per day, against the records they stand for."""
    return quality.event_tracking_gaps(_raw(spark, data_dir))


def heavy_accounts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts holding at least 1% of all transaction rows."""
    return quality.heavy_accounts_report(_users(spark, data_dir),
                                         _t(spark, data_dir, "account_transactions"), 0.01)


def warehouse_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of fct_funnel in stored order."""
    return quality.warehouse_preview(_fct_funnel(spark, data_dir), 5)


# Semantic layer

def user_measures_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """User measures by country, device and marketing channel."""
    return semantic.measures_by(
        _dim_users(spark, data_dir), "dim_users",
        {"country": F.col("country"), "device": F.col("device"),
         "marketing_channel": F.col("marketing_channel")},
        ["users_count", "approved_users", "card_activated_users", "topup_users",
         "total_amount_all_users_eur", "card_activation_rate"])


def transaction_measures_by_week_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction measures by transaction week and category."""
    return semantic.measures_by(
        _fct_transactions(spark, data_dir), "fct_transactions",
        {"transaction_week": week_of("transaction_time"), "category": F.col("category")},
        list(semantic.TRANSACTION_MEASURE_NAMES))


def funnel_measures_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel measures by event month."""
    return semantic.measures_by(
        _fct_funnel(spark, data_dir), "fct_funnel",
        {"event_month": month_of("event_time")}, list(semantic.FUNNEL_MEASURE_NAMES))


def explore_users_by_signup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users explore by sign-up month, without join fan-out."""
    return semantic.explore_users(
        _dim_users(spark, data_dir), _fct_transactions(spark, data_dir),
        _fct_funnel(spark, data_dir), {"signup_month": month_of("signup_at")},
        ["dim_users.users_count", "dim_users.card_activated_users",
         "fct_transactions.transactions_count", "fct_transactions.total_amount_eur",
         "fct_transactions.avg_transaction_amount_eur", "fct_funnel.steps_count",
         "fct_funnel.users_in_step"])


def explore_transactions_by_user_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions explore: spend by week, category and user country."""
    return semantic.explore_transactions(
        _dim_users(spark, data_dir), _fct_transactions(spark, data_dir),
        {"transaction_week": week_of("transaction_time"), "category": F.col("category")},
        ["country"],
        ["fct_transactions.transactions_count", "fct_transactions.total_amount_eur",
         "fct_transactions.avg_transaction_amount_eur", "dim_users.users_count"])


def explore_funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel explore: events per step by user device."""
    return semantic.explore_funnel(
        _dim_users(spark, data_dir), _fct_funnel(spark, data_dir),
        {"step_name": F.col("step_name")}, ["device"],
        ["fct_funnel.steps_count", "fct_funnel.users_in_step", "dim_users.users_count"])


def explore_users_filtered_by_category(spark: SparkSession, data_dir: str,
                                       category: str = "Travel") -> DataFrame:
    """Users with spending in one category, by country, with that spending and funnel activity."""
    return semantic.explore_users(
        _dim_users(spark, data_dir), _fct_transactions(spark, data_dir),
        _fct_funnel(spark, data_dir), {"country": F.col("country")},
        ["dim_users.users_count", "fct_transactions.transactions_count",
         "fct_transactions.total_amount_eur", "fct_funnel.steps_count"],
        transaction_filter=F.col("category") == F.lit(category))


def explore_users_by_transaction_month_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users explore grouped by their transactions' month and category."""
    return semantic.explore_users(
        _dim_users(spark, data_dir), _fct_transactions(spark, data_dir), _fct_funnel(spark, data_dir), {},
        ["dim_users.users_count", "dim_users.card_activation_rate", "fct_transactions.transactions_count",
         "fct_transactions.total_amount_eur", "fct_funnel.steps_count", "fct_funnel.users_in_step"],
        transaction_groups={**semantic.time_groups("transaction_time", "month"), "category": F.col("category")}) \
        .withColumnRenamed("transaction_time_month", "transaction_month")


def explore_transactions_by_hour_signup_month(spark: SparkSession, data_dir: str, device: str = "iOS") -> DataFrame:
    """Transactions explore: spend of one device's users by hour of day and sign-up month."""
    return semantic.explore_transactions(
        _dim_users(spark, data_dir), _fct_transactions(spark, data_dir),
        semantic.time_groups("transaction_time", "hour_of_day"), semantic.time_groups("signup_at", "month"),
        ["fct_transactions.transactions_count", "fct_transactions.total_amount_eur", "dim_users.users_count",
         "dim_users.approved_users", "dim_users.card_activation_rate", "dim_users.total_amount_all_users_eur"],
        user_filter=F.col("device") == F.lit(device)) \
        .withColumnsRenamed({"transaction_time_hour_of_day": "transaction_hour_of_day", "signup_at_month": "signup_month"})


def explore_funnel_by_week_channel(spark: SparkSession, data_dir: str, since: str = "2024-07-01 00:00:00") -> DataFrame:
    """Funnel explore: weekly onboarding activity per marketing channel for sign-ups from ``since`` on."""
    return semantic.explore_funnel(
        _dim_users(spark, data_dir), _fct_funnel(spark, data_dir),
        semantic.time_groups("event_time", "week"), ["marketing_channel"],
        ["fct_funnel.steps_count", "fct_funnel.users_in_step", "fct_funnel.first_topup_users",
         "dim_users.card_activated_users", "dim_users.topup_users", "dim_users.total_amount_all_users_eur"],
        user_filter=F.col("signup_at") >= F.lit(since).cast("timestamp_ntz")) \
        .withColumnRenamed("event_time_week", "event_week")


def user_timeframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, week, month and year fields of each user timestamp."""
    return semantic.user_timeframes(_dim_users(spark, data_dir))


def dim_users_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of dim_users amounts and durations."""
    return semantic.user_labels(_dim_users(spark, data_dir))


# Warehouse builds

def kyc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user identity-check summary."""
    return warehouse.kyc_summary(_t(spark, data_dir, "kyc_checks"))


def card_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user card summary."""
    return warehouse.card_summary(_t(spark, data_dir, "card_activations"))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user transaction summary."""
    return warehouse.transaction_summary(_t(spark, data_dir, "account_transactions"))


def build_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write dim_users; returns the written table."""
    out = work_dir(spark, "dim_users")
    _dim_users(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def build_fct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write fct_transactions; returns the written table."""
    out = work_dir(spark, "fct_transactions")
    _fct_transactions(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def build_fct_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write fct_funnel in user, step, time order; returns the written table."""
    out = work_dir(spark, "fct_funnel")
    warehouse.fct_funnel_storage_order(_fct_funnel(spark, data_dir)) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of dim_users, fct_transactions and fct_funnel; rows written per table."""
    return refresh.refresh_warehouse(spark, data_dir, home_dir(spark, "warehouse", data_dir))


def growth_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows behind all ten charts, read from the stored warehouse after a refresh."""
    refresh_warehouse(spark, data_dir)
    stored = read_warehouse(spark, home_dir(spark, "warehouse", data_dir))
    return dashboard.growth_dashboard(spark, stored, _steps(spark, data_dir))


def landing_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly run: new CSV drop lines into the raw tables, the warehouse rebuilt from them; the new dim_users."""
    return nightly.landing_to_warehouse(
        spark, _t(spark, data_dir, "csv_drop_lines"), _raw(spark, data_dir),
        home_dir(spark, "landing", data_dir), home_dir(spark, "nightly-warehouse", data_dir))


# Landing CSV drops and exports

def ingest_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landing CSV lines, load accepted rows, quarantine the rest; per-file summary."""
    return ingest.ingest_lines(spark, _t(spark, data_dir, "csv_drop_lines"),
                               work_dir(spark, "landing_ingest"))


def csv_drop_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing CSV lines that fail validation, with the reason."""
    return landing.rejected_lines(landing.classify_lines(_t(spark, data_dir, "csv_drop_lines")))


def export_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five raw tables as headered CSV; returns every written line."""
    out = home_dir(spark, "raw_csv", data_dir)
    frames = []
    for table in RAW_TABLES:
        df = _t(spark, data_dir, table)
        kind = CSV_KIND_OF_TABLE[table]
        csv_export.write_csv(df, f"{out}/{kind}")
        frames.append(csv_export.csv_lines(df, kind))
    return csv_export.union_all(frames)
