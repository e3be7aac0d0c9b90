"""Laws the results must obey on the full sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from onboardlens import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def d():
    return data_dir("sf0.01")


def test_histogram_counts_add_up(spark, d):
    dim = jobs._dim_users(spark, d)
    n = dim.where("has_kyc_approved and time_to_kyc_hours is not null").count()
    assert sum(r.users for r in jobs.kyc_time_histogram(spark, d).collect()) == n


@pytest.mark.parametrize("name", ["transaction_type_share", "card_type_share"])
def test_shares_add_to_100(spark, d, name):
    assert abs(sum(r.pct for r in getattr(jobs, name)(spark, d).collect()) - 100.0) < 1e-9


def test_segment_counts_add_to_table_counts(spark, d):
    rows = jobs.user_measures_by_segment(spark, d).collect()
    dim = jobs._dim_users(spark, d)
    assert sum(r.dim_users_users_count for r in rows) == dim.count()
    assert sum(r.dim_users_card_activated_users for r in rows) == dim.where("has_card_activated").count()


def test_country_actives_within_monthly_actives(spark, d):
    total = {r.transaction_month: r.active_users for r in jobs.monthly_active_users(spark, d).collect()}
    per = {}
    for r in jobs.monthly_active_users_by_country(spark, d).collect():
        per[r.transaction_month] = per.get(r.transaction_month, 0) + r.active_users
    assert all(v <= total[m] for m, v in per.items())


def test_users_explore_sums_equal_known_user_facts(spark, d):
    rows = jobs.explore_users_by_signup_month(spark, d).collect()
    users = spark.read.parquet(f"{d}/app_users.parquet").select("user_id")
    tx = spark.read.parquet(f"{d}/account_transactions.parquet").join(users, "user_id", "left_semi")
    fn = spark.read.parquet(f"{d}/funnel_events.parquet").join(users, "user_id", "left_semi")
    assert sum(r.fct_transactions_transactions_count for r in rows) == tx.count()
    assert sum(r.fct_funnel_steps_count for r in rows) == fn.count()
    assert sum(r.fct_funnel_users_in_step for r in rows) == fn.select("user_id").distinct().count()
    spend = tx.where(~F.isnan("amount_eur")).agg(F.sum("amount_eur")).first()[0]
    assert abs(sum(r.fct_transactions_total_amount_eur for r in rows) - spend) < 1e-6 * spend
