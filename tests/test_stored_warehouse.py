"""Jobs on the stored warehouse: the dashboard, the nightly run, user segments and the model's evaluation."""

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from onboardlens import jobs
from onboardlens.plans import activation, funnels, spending
from onboardlens.plans.dashboard import chart_rows
from tests.conftest import data_dir, rows_equal

T = dt.datetime
KEYS = {"event_funnel": "step_order", "step_durations": "transition_order", "daily_funnel": "event_date", "user_funnel": "stage_order",
        "activation_by_country": "country", "activation_by_device": "device", "kyc_time_histogram": "bin",
        "transaction_type_share": "transaction_type", "amount_by_category": "category", "monthly_active_users": "transaction_month"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dashboard_equals_its_charts(spark, scale):
    folder = data_dir(scale)
    got = jobs.growth_dashboard(spark, folder).collect()
    expected = [tuple(r) for name, key in KEYS.items() for r in chart_rows(name, getattr(jobs, name)(spark, folder), key).collect()]
    rows_equal(got, expected)


def test_segments_hold_their_nearest_users(spark):
    users = jobs.user_spending_segments(spark, data_dir("sf0.01")).collect()
    points = [(math.log1p(r.total_transactions), math.log1p(max(r.total_amount_eur or 0, 0))) for r in users]
    scaled = []
    for axis in zip(*points):
        mean = sum(axis) / len(axis)
        deviation = (sum((x - mean) ** 2 for x in axis) / len(axis)) ** 0.5
        scaled.append([(x - mean) / deviation for x in axis])
    scaled = list(zip(*scaled))
    groups = {s: [p for p, r in zip(scaled, users) if r.segment == s] for s in range(1, 6)}
    centres = {s: [sum(axis) / len(g) for axis in zip(*g)] for s, g in groups.items()}
    near = sum(min(centres, key=lambda s: math.dist(centres[s], p)) == r.segment for p, r in zip(scaled, users))
    assert near >= 0.99 * len(users)
    means = [sum(r.total_amount_eur or 0 for r in users if r.segment == s) / len(groups[s]) for s in range(1, 6)]
    assert means == sorted(means)


def test_segments_of_few_users(spark):
    kind = "user_id long, has_topup boolean, total_transactions long, total_amount_eur double"
    rows = [(1, True, 3, 5.0), (2, True, 3, 5.0), (3, True, 9, float("nan")), (4, False, 0, 0.0), (5, None, None, None)]
    got = {r.user_id: r.segment for r in spending.user_spending_segments(spark.createDataFrame(rows, kind)).collect()}
    assert set(got) == {1, 2, 3} and got[1] == got[2] == 2 and got[3] == 1
    assert {r.segment for r in spending.user_spending_segments(spark.createDataFrame(rows[:2], kind)).collect()} == {1}
    assert spending.user_spending_segments(spark.createDataFrame(rows[3:], kind)).count() == 0


def test_evaluation_matches_a_count_of_pairs(spark):
    rows = [(i, T(2024, 1 + i % 12, 1), "AT" if i % 3 else None, ("Web", "iOS")[i % 2], "Organic", i % 5 < 2 or i % 6 == 1) for i in range(240)]
    dim = spark.createDataFrame([*rows, (999, None, "AT", "Web", None, True)],
                                "user_id long, signup_at timestamp_ntz, country string, device string, marketing_channel string, has_card_activated boolean")
    got = {(r.attribute, r.segment): r for r in activation.activation_propensity_evaluation(dim).collect()}
    scored = activation._scored_users(dim.where("signup_at is not null"), F.col("signup_at") < "2024-10-01", ("country", "device", "marketing_channel"),
                                      0.01, 50, 1 << 12).where("not in_training").collect()
    for attribute, segment in [("all", None), ("country", None), ("country", "AT"), ("device", "iOS"), ("marketing_channel", "Organic")]:
        own = [(round(r.activation_probability, 12), r.activated) for r in scored if attribute == "all" or r[attribute] == segment]
        pairs = [(x > y) + (x == y) / 2 for (x, a), (y, b) in itertools.product(own, own) if a and not b]
        row = got[attribute, segment]
        assert (row.users, row.activated) == (len(own), sum(a for _, a in own))
        assert row.auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)


def test_stalled_users(spark):
    steps = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "step_order int, step_name string")
    users = spark.createDataFrame([(i,) for i in range(1, 6)], "user_id long")
    events = [(1, 1, "A", T(2024, 1, 1)), (1, 3, "C", None), (2, 2, "B", T(2024, 1, 2)), (2, 2, "B", T(2024, 1, 1)), (2, 1, "A", T(2024, 1, 3)),
              (3, 1, "A", None), (4, 9, "c", T(2024, 1, 4)), (9, 1, "A", T(2024, 1, 1))]
    table = spark.createDataFrame(events, "user_id long, step_order int, step_name string, event_time timestamp_ntz")
    rows_equal(funnels.stalled_onboarding_users(users, table, steps).collect(),
               [(2, 2, "B", T(2024, 1, 1), 72.0), (3, 1, "A", None, None), (4, None, None, None, None), (5, None, None, None, None)])
