"""Physical plans of the batch jobs: no cross products, no Python evaluation,
no whole-table scans where a few columns are read."""

import inspect
import re

import pytest

from onboardlens import jobs
from tests.conftest import data_dir

WRITES = {"build_dim_users", "build_fct_transactions", "build_fct_funnel", "refresh_warehouse",
          "ingest_csv_drops", "export_raw_csv", "activation_propensity",
          "activation_propensity_evaluation", "user_spending_segments", "growth_dashboard", "landing_to_warehouse"}
BATCH = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WRITES)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_plan_shape(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_scans_are_pruned(spark):
    plan = plan_text(jobs.monthly_active_users(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.split(",")) <= {"user_id:bigint", "transaction_time:timestamp_ntz"}
                           for s in schemas)
    assert "PushedFilters: [IsNotNull(transaction_time)]" in plan


def test_hot_users_collapse_before_joins(spark):
    plan = plan_text(jobs.monthly_active_users_by_country(spark, data_dir("sf0.001")))
    # The distinct (user, month) aggregation runs before the join to users.
    assert plan.index("SortMergeJoin" if "SortMergeJoin" in plan else "BroadcastHashJoin") < \
        plan.rindex("HashAggregate")


def test_periods_add_no_rows_per_user(spark):
    plan = plan_text(jobs.growth_metrics_by_period(spark, data_dir("sf0.001")))
    # Users are told apart by day only; weeks, months and years follow from the days.
    assert not re.search(r"keys=\[grain#\d+, period_start#\d+, user_id", plan)


def test_transactions_are_not_sorted_for_their_tenure(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(jobs.transaction_type_share_by_tenure(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
