"""Growth reports, paths, tracking gaps and snapshots on small rows with known results."""

import datetime as dt

from onboardlens.plans import funnels, growth, history, quality
from onboardlens.schemas import RAW_SCHEMAS
from tests.conftest import rows_equal

T, D = dt.datetime, dt.date


def table(spark, name, rows):
    width = len(RAW_SCHEMAS[name])
    return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], RAW_SCHEMAS[name])


def test_months_without_activity_and_returning_users(spark):
    tx = table(spark, "account_transactions", [(1, T(2024, 1, 5)), (1, T(2024, 1, 9)), (1, T(2024, 2, 1)), (2, T(2024, 2, 3)),
                                               (1, T(2024, 5, 1)), (3, None)])
    rows_equal(growth.monthly_growth_accounting(tx).collect(),
               [(D(2024, 1, 1), 1, 1, 0, 0, 0), (D(2024, 2, 1), 2, 1, 1, 0, 0), (D(2024, 3, 1), 0, 0, 0, 0, 2),
                (D(2024, 4, 1), 0, 0, 0, 0, 0), (D(2024, 5, 1), 1, 0, 0, 1, 0)])
    assert growth.monthly_growth_accounting(tx.limit(0)).count() == 0


def test_value_by_age_at_the_ends_of_periods(spark):
    start = T(2024, 1, 1, 12)
    users = table(spark, "app_users", [(1, start, None, None, "A"), (2, start, None, None, "A"), (3, start + dt.timedelta(days=1), None, None, None),
                                       (4, None, None, None, "A"), (5, start + dt.timedelta(days=40), None, None, "B")])
    second = dt.timedelta(days=30)
    tx = table(spark, "account_transactions", [
        (1, start - dt.timedelta(hours=1), 100.0), (1, start, 1.0), (2, start + second, 2.0), (2, start + second, 2.0),
        (1, start + second - dt.timedelta(microseconds=1), float("nan")), (9, start + 2 * second, 50.0), (3, None, 7.0)])
    rows_equal(growth.customer_value_by_channel(users, tx).collect(),
               [("A", 1, 2, 1, 1.0, 0.5), ("A", 2, 2, 2, 5.0, 2.5), (None, 1, 1, 0, 0.0, 0.0)])
    assert growth.customer_value_by_channel(users, tx.limit(0)).count() == 0


def test_previous_period_is_the_one_just_before(spark):
    tx = table(spark, "account_transactions", [(1, T(2023, 12, 31), 4.0), (1, T(2024, 1, 1), 2.0), (2, T(2024, 1, 3), None)])
    got = growth.growth_metrics_by_period(table(spark, "app_users", [(1, T(2024, 1, 9))]), tx, table(spark, "funnel_events", [])).collect()
    spend = {(r.grain, r.period_start): (r.fct_transactions_total_amount_eur, r.active_users, r.previous_total_amount_eur) for r in got}
    assert spend == {("date", D(2023, 12, 31)): (4.0, 1, 0.0), ("date", D(2024, 1, 1)): (2.0, 1, 4.0), ("date", D(2024, 1, 3)): (0.0, 1, 0.0),
                     ("date", D(2024, 1, 9)): (0.0, 0, 0.0), ("week", D(2023, 12, 25)): (4.0, 1, 0.0), ("week", D(2024, 1, 1)): (2.0, 2, 4.0),
                     ("week", D(2024, 1, 8)): (0.0, 0, 2.0), ("month", D(2023, 12, 1)): (4.0, 1, 0.0), ("month", D(2024, 1, 1)): (2.0, 2, 4.0),
                     ("year", D(2023, 1, 1)): (4.0, 1, 0.0), ("year", D(2024, 1, 1)): (2.0, 2, 4.0)}


def test_paths_with_ties_and_skipped_steps(spark):
    steps = spark.createDataFrame([(3, "C"), (1, "A"), (2, "B")], "step_order int, step_name string")
    at = [T(2024, 1, d) for d in range(1, 5)]
    events = table(spark, "funnel_events", [(1, 9, "B", at[0]), (1, 9, "A", at[0]), (1, 9, "A", at[2]), (2, 1, "A", at[0]), (2, 3, "C", at[1]),
                                            (3, 1, "a", at[0]), (4, 1, "A", None), (5, 1, "A", at[0]), (5, 2, "B", at[2])])
    rows_equal(funnels.onboarding_paths(events, steps).collect(),
               [("A > B", 2, True, 2, 2 / 3, 24.0), ("A > C", 2, False, 1, 1 / 3, 24.0)])


def test_conversion_ends_exactly_after_the_given_days(spark):
    start = T(2024, 3, 30, 12)
    users = table(spark, "app_users", [(1, start), (2, start), (3, start), (4, None)])
    week = dt.timedelta(days=7)
    events = table(spark, "funnel_events", [(1, 1, "A", start + week), (2, 1, "A", start + week + dt.timedelta(microseconds=1)), (3, 1, "A", None)])
    got = funnels.funnel_conversion_by_cohort(events, users, [(1, "A")], within_days=7).collect()
    rows_equal(got, [(D(2024, 3, 1), 1, "A", 3, 1, 1 / 3)])


def test_tracking_gaps_match_to_the_microsecond(spark):
    day = T(2024, 1, 1, 8)
    raw = {"app_users": table(spark, "app_users", [(1, day), (2, day), (3, None)]), "kyc_checks": table(spark, "kyc_checks", []),
           "card_activations": table(spark, "card_activations", [(1, day)]),
           "funnel_events": table(spark, "funnel_events", [(1, 1, "VIEWED_SIGNUP", day), (1, 1, "VIEWED_SIGNUP", day),
                                                           (2, 1, "VIEWED_SIGNUP", day.replace(microsecond=1)), (1, 4, "card_activated", day)])}
    rows_equal(quality.event_tracking_gaps(raw).collect(),
               [(day.date(), "VIEWED_SIGNUP", 2, 2, 1, 1), (day.date(), "CARD_ACTIVATED", 1, 0, 1, 0)])


def test_snapshots_know_only_earlier_rows(spark):
    users = table(spark, "app_users", [(1, T(2024, 1, 31)), (2, T(2024, 2, 1)), (3, None)])
    kyc = table(spark, "kyc_checks", [(1, T(2024, 1, 31), T(2024, 2, 1), "APPROVED"), (2, None, T(2024, 1, 1), "FAILED")])
    cards = table(spark, "card_activations", [(1, T(2024, 2, 2), None)])
    tx = table(spark, "account_transactions", [(1, T(2024, 1, 1), 1.0), (1, T(2024, 2, 9), float("nan")), (1, None, 5.0)])
    days = history.month_starts(D(2024, 2, 1), D(2024, 3, 1))
    assert history.month_starts(D(2023, 12, 1), D(2024, 1, 1)) == [D(2023, 12, 1), D(2024, 1, 1)]
    rows_equal(history.user_snapshots(users, kyc, cards, tx, days).collect(), [
        (days[0], 1, None, None, False, None, None, 1, 1.0, True),
        (days[1], 1, T(2024, 2, 1), "APPROVED", True, None, True, 2, 1.0, True),
        (days[1], 2, None, None, None, None, None, None, None, None)])


def test_users_are_repeated_for_each_snapshot_only_at_the_end(spark):
    raw = [table(spark, name, []) for name in ("app_users", "kyc_checks", "card_activations", "account_transactions")]
    plan = history.user_snapshots(*raw, history.month_starts(dt.date(2024, 1, 1), dt.date(2024, 6, 1)))
    plan = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan and plan.index("Generate") < plan.index("Aggregate")  # plans list the last step first
