"""Approximate queries stay within their error bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from onboardlens import jobs
from tests.conftest import data_dir


def within(est, exact, rel=0.03):
    return est == exact if exact < 100 else abs(est - exact) <= rel * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_counts(spark, scale):
    d = data_dir(scale)
    pairs = [("approx_monthly_active_users", "monthly_active_users", "transaction_month"),
             ("approx_daily_funnel", "daily_funnel", "event_date")]
    for approx_name, exact_name, key in pairs:
        approx = {r[key]: r for r in getattr(jobs, approx_name)(spark, d).collect()}
        exact = {r[key]: r for r in getattr(jobs, exact_name)(spark, d).collect()}
        assert approx.keys() == exact.keys()
        for k, row in exact.items():
            for c in row.asDict():
                if c != key:
                    assert within(approx[k][c], row[c]), (approx_name, k, c)
    approx = {r.step_order: r.users for r in jobs.approx_event_funnel(spark, d).collect()}
    exact = {r.step_order: r.users for r in jobs.event_funnel(spark, d).collect()}
    for k, v in exact.items():
        assert (v is None and approx[k] is None) or within(approx[k], v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quartile_rank_error(spark, scale):
    d = data_dir(scale)
    tx = spark.read.parquet(f"{d}/account_transactions.parquet").where(
        F.col("amount_eur").isNotNull() & ~F.isnan("amount_eur"))
    for r in jobs.approx_amount_quartiles(spark, d).collect():
        vals = [x.amount_eur for x in tx.where(F.col("category") == r.category).select("amount_eur")
                .collect()]
        n = len(vals)
        assert r.n == n
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert v in vals
            assert sum(x < v for x in vals) <= p * n + 0.01 * n
            assert sum(x <= v for x in vals) >= p * n - 0.01 * n


def test_top_categories(spark):
    d = data_dir("sf0.01")
    exact = {r.category: r.transactions for r in jobs.amount_by_category(spark, d).collect()}
    got = {r.category: r.transactions for r in jobs.approx_top_categories(spark, d).collect()}
    assert got == exact
