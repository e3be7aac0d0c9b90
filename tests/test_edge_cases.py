"""Hand-made tables with repeated steps, skipped steps, unknown steps, missing
values, an orphan user (99) and a duration across a clock change."""

import datetime as dt

import pytest

from onboardlens.functions import columns
from onboardlens.plans import activation, funnels, semantic, spending, warehouse
from tests.conftest import rows_equal

T = dt.datetime
D = dt.date


@pytest.fixture(scope="module")
def raw(spark):
    users = spark.createDataFrame([
        (1, T(2024, 1, 1, 0, 0), "AT", "iOS", "Organic"),
        (2, T(2024, 1, 1, 12, 0), "AT", "Web", "Social"),
        (3, T(2024, 1, 7, 23, 0), "DE", "Android", "Referral"),
        (4, T(2024, 3, 31, 1, 0), "DE", "iOS", "Organic"),
        (5, T(2024, 2, 1, 0, 0), None, "Web", "Organic"),
    ], "user_id long, signup_at timestamp_ntz, country string, device string, "
       "marketing_channel string")
    kyc = spark.createDataFrame([
        (1, T(2024, 1, 1, 2, 0), T(2024, 1, 1, 2, 30), "APPROVED"),
        (1, T(2024, 1, 1, 1, 0), T(2024, 1, 1, 1, 30), "FAILED"),
        (2, T(2024, 1, 1, 13, 0), T(2024, 1, 1, 13, 15), "APPROVED"),
        (2, T(2024, 1, 2, 13, 0), T(2024, 1, 2, 13, 15), "FAILED"),
        (4, T(2024, 3, 31, 4, 0), T(2024, 3, 31, 4, 30), "APPROVED"),
        (4, T(2024, 4, 1, 4, 0), None, None),
        (99, T(2024, 1, 1, 0, 0), T(2024, 1, 1, 0, 10), "APPROVED"),
    ], "user_id long, kyc_started_at timestamp_ntz, kyc_completed_at timestamp_ntz, "
       "kyc_status string")
    cards = spark.createDataFrame([
        (1, T(2024, 1, 2, 1, 30), "Virtual"),
        (1, T(2024, 1, 5, 0, 0), "Physical"),
        (2, None, "Virtual"),
        (4, T(2024, 3, 31, 3, 30), "Physical"),
    ], "user_id long, card_activated_at timestamp_ntz, card_type string")
    tx = spark.createDataFrame([
        (1, T(2024, 1, 3, 1, 30), 10.0, "Groceries", "AT", "CARD_PAYMENT"),
        (1, T(2024, 1, 3, 1, 30), 10.0, "Groceries", "AT", "CARD_PAYMENT"),
        (1, T(2024, 3, 1, 9, 0), 30.0, "Travel", "FR", "TRANSFER"),
        (2, None, 5.0, "Travel", "DE", "ATM_WITHDRAWAL"),
        (4, T(2024, 4, 1, 3, 30), None, "Transport", "DE", "CARD_PAYMENT"),
        (99, T(2024, 1, 15, 10, 0), 7.0, "Groceries", "UK", "TRANSFER"),
    ], "user_id long, transaction_time timestamp_ntz, amount_eur double, category string, "
       "merchant_country string, transaction_type string")
    funnel = spark.createDataFrame([
        (1, 1, "VIEWED_SIGNUP", T(2024, 1, 1, 0, 0)),
        (1, 2, "STARTED_REGISTRATION", T(2024, 1, 1, 0, 30)),
        (1, 3, "KYC_COMPLETED", T(2024, 1, 1, 2, 30)),
        (1, 3, "KYC_COMPLETED", T(2024, 1, 1, 1, 30)),
        (1, 4, "CARD_ACTIVATED", T(2024, 1, 2, 1, 30)),
        (2, 1, "VIEWED_SIGNUP", T(2024, 1, 1, 12, 0)),
        (2, 3, "KYC_COMPLETED", T(2024, 1, 1, 13, 15)),
        (3, 1, "VIEWED_SIGNUP", T(2024, 1, 7, 23, 0)),
        (3, 9, "OTHER", T(2024, 1, 9, 0, 0)),
    ], "user_id long, step_order int, step_name string, event_time timestamp_ntz")
    return {"users": users, "kyc": kyc, "cards": cards, "tx": tx, "funnel": funnel}


@pytest.fixture(scope="module")
def dim(raw):
    return warehouse.build_dim_users(raw["users"], raw["kyc"], raw["cards"], raw["tx"])


def test_dim_users(dim):
    got = dim.select("user_id", "kyc_status", "has_kyc_approved", "card_type",
                     "has_card_activated", "total_transactions", "total_amount_eur",
                     "has_topup", "time_to_kyc_hours", "time_kyc_to_card_hours",
                     "time_card_to_first_tx_hours").collect()
    rows_equal(got, [
        (1, "APPROVED", True, "Physical", True, 3, 50.0, True, 1.5, 24.0, 24.0),
        (2, "FAILED", False, "Virtual", False, 0, 5.0, False, 1.25, None, None),
        (3, None, None, None, None, None, None, None, None, None, None),
        (4, "APPROVED", True, "Physical", True, 1, 0.0, True, 3.5, -1.0, 24.0),
        (5, None, None, None, None, None, None, None, None, None, None),
    ])


def test_dim_users_ignores_session_time_zone(spark, raw):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        dim = warehouse.build_dim_users(raw["users"], raw["kyc"], raw["cards"], raw["tx"])
        got = dim.where("user_id = 4").select("time_to_kyc_hours").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == 3.5


def test_event_funnel(raw):
    got = funnels.event_funnel(raw["funnel"]).select("step_order", "users").collect()
    rows_equal(got, [(1, 3), (2, 1), (3, 2), (4, 1), (5, None)])


def test_step_durations(raw):
    got = funnels.step_durations(raw["funnel"]).select("transition_order", "avg_hours").collect()
    rows_equal(got, [(1, 0.5), (2, 1.0), (3, 24.0), (4, None)])


def test_daily_funnel(raw):
    got = funnels.daily_funnel(raw["funnel"]).collect()
    rows_equal(got, [(D(2024, 1, 1), 2, 1, 2, 0, 0), (D(2024, 1, 2), 0, 0, 0, 1, 0),
                     (D(2024, 1, 7), 1, 0, 0, 0, 0), (D(2024, 1, 9), 0, 0, 0, 0, 0)])


def test_user_funnel(dim):
    got = funnels.user_funnel(dim).select("stage_order", "users").collect()
    rows_equal(got, [(1, 5), (2, 2), (3, 2), (4, 2)])


def test_activation_by_country_and_device(dim):
    rows_equal(activation.activation_rate(dim, "country").select("country", "users", "activated")
               .collect(), [("AT", 2, 1), ("DE", 2, 1)])
    rows_equal(activation.activation_rate(dim, "device").select("device", "users", "activated")
               .collect(), [("iOS", 2, 2), ("Android", 1, 0), ("Web", 2, 0)])


def test_activation_order(dim):
    got = [r.device for r in activation.activation_rate(dim, "device").collect()]
    assert got == ["iOS", "Android", "Web"]


def test_transaction_type_share(raw):
    fct = warehouse.build_fct_transactions(raw["tx"])
    got = spending.transaction_type_share(fct).select("transaction_type", "transactions").collect()
    rows_equal(got, [("CARD_PAYMENT", 3), ("TRANSFER", 2), ("ATM_WITHDRAWAL", 1)])


def test_monthly_active_users(raw):
    fct = warehouse.build_fct_transactions(raw["tx"])
    rows_equal(spending.monthly_active_users(fct).collect(),
               [(D(2024, 1, 1), 2), (D(2024, 3, 1), 1), (D(2024, 4, 1), 1)])


def test_box_stats_top_two(raw):
    fct = warehouse.build_fct_transactions(raw["tx"])
    got = spending.amount_by_category(fct, 2).select(
        "category", "q1", "median", "q3", "whisker_low", "whisker_high").collect()
    rows_equal(got, [("Groceries", 8.5, 10.0, 10.0, 7.0, 10.0),
                     ("Travel", 11.25, 17.5, 23.75, 5.0, 30.0)])


def test_kyc_histogram_spans_two_values(spark, dim):
    got = sorted(activation.kyc_time_histogram(spark, dim).collect(), key=lambda r: r.bin)
    assert len(got) == 30
    assert got[0].lower == 1.5 and got[-1].upper == 3.5
    assert got[0].users == 1 and got[-1].users == 1 and sum(r.users for r in got) == 2


def test_users_explore_has_no_fan_out(raw, dim):
    fct_tx = warehouse.build_fct_transactions(raw["tx"])
    fct_fn = warehouse.build_fct_funnel(raw["funnel"])
    got = semantic.explore_users(dim, fct_tx, fct_fn, {}, [
        "dim_users.users_count", "fct_transactions.transactions_count",
        "fct_transactions.total_amount_eur", "fct_funnel.steps_count"]).collect()
    rows_equal(got, [(5, 5, 55.0, 9)])


def test_transactions_explore_counts_users_once(raw, dim):
    fct_tx = warehouse.build_fct_transactions(raw["tx"])
    got = semantic.explore_transactions(dim, fct_tx, {}, [], [
        "dim_users.users_count", "fct_transactions.transactions_count",
        "fct_transactions.total_amount_eur"]).collect()
    rows_equal(got, [(3, 6, 62.0)])


def test_adding_a_measure_changes_no_other(raw, dim):
    fct_tx = warehouse.build_fct_transactions(raw["tx"])
    fct_fn = warehouse.build_fct_funnel(raw["funnel"])
    dims = {"country": dim["country"]}
    small = semantic.explore_users(dim, fct_tx, fct_fn, dims,
                                   ["fct_transactions.total_amount_eur"]).collect()
    large = semantic.explore_users(dim, fct_tx, fct_fn, dims, [
        "fct_transactions.total_amount_eur", "fct_funnel.steps_count",
        "dim_users.users_count"]).select("country", "fct_transactions_total_amount_eur").collect()
    rows_equal(small, large)


def test_hours_between_ignores_clock_changes(spark):
    from onboardlens.functions.columns import hours_between
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.createDataFrame([
            (T(2024, 3, 31, 2, 30), T(2024, 3, 31, 3, 30)),
            (T(2024, 3, 31, 1, 0), T(2024, 3, 31, 4, 30)),
            (T(2024, 10, 27, 1, 0), T(2024, 10, 27, 4, 0)),
            (T(2024, 1, 1, 0, 0, 0, 250000), T(2023, 12, 31, 23, 0)),
            (None, T(2024, 1, 1)),
        ], "a timestamp_ntz, b timestamp_ntz")
        got = [r.h for r in df.select(hours_between("a", "b").alias("h")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got[:3] == [1.0, 3.5, 3.0]
    assert abs(got[3] - (-1.0 - 0.25 / 3600)) < 1e-12
    assert got[4] is None


def test_display_labels(spark):
    df = spark.createDataFrame([(1, 1234.5, 1234.56, -3.0, None), (2, 2.5, 0.25, 6.25, 1e6),
                                (3, -1234.5, None, None, None), (4, None, None, None, None)],
                               "user_id long, total_amount_eur double, time_to_kyc_hours double, "
                               "time_kyc_to_card_hours double, time_card_to_first_tx_hours double")
    got = {r.user_id: tuple(r)[1:] for r in semantic.user_labels(df).collect()}
    assert got[1] == ("€1,234", "1,234.6", "-3.0", None)
    assert got[2] == ("€2", "0.2", "6.2", "1,000,000.0")
    assert got[3] == ("-€1,234", None, None, None)
    assert got[4] == (None, None, None, None)


def test_retention_has_no_row_for_a_cohort_after_the_last_transaction(spark):
    users = spark.createDataFrame([(1, dt.datetime(2024, 1, 5)), (2, dt.datetime(2024, 3, 5))],
                                  "user_id long, signup_at timestamp_ntz")
    tx = spark.createDataFrame([(1, dt.datetime(2024, 2, 1), 1.0)],
                               "user_id long, transaction_time timestamp_ntz, amount_eur double")
    got = spending.signup_cohort_retention(users, tx).select("month_offset", "active_users").collect()
    assert sorted(map(tuple, got)) == [(0, 0), (1, 1)]


def test_hour_labels_round_the_stored_number(spark):
    hours = spark.createDataFrame([(0.75 - 1 / 3.6e9,), (0.85,)], "h double")
    assert [r[0] for r in hours.select(columns.format_value("h", "hours_1")).collect()] == ["0.7h", "0.8h"]


def test_activation_intervals_contain_rates_of_zero_and_one(spark):
    rows = [(f"{n}{flag}", flag) for n in range(1, 60) for flag in (True, False) for _ in range(n)]
    got = activation.activation_rate_intervals(spark.createDataFrame(rows, "country string, has_card_activated boolean"))
    assert all(r.ci_low <= r.activation_rate <= r.ci_high for r in got.collect())


def test_comparison_counts_only_users_with_the_first_step(spark):
    events = spark.createDataFrame([(1, "A"), (1, "B"), (2, "B"), (3, "A"), (4, "B")], "user_id long, step_name string")
    groups = spark.createDataFrame([(1, "control"), (2, "control"), (3, "treatment"), (4, "late")],
                                   "user_id long, variant string")
    got = funnels.funnel_comparison(events, groups, [(1, "A"), (2, "B")]).collect()
    assert {(r.variant, r.step_name): (r.users, r.conversion) for r in got} == {
        ("control", "A"): (1, 1.0), ("control", "B"): (1, 1.0), ("treatment", "A"): (1, 1.0), ("treatment", "B"): (0, 0.0),
        ("late", "A"): (0, None), ("late", "B"): (0, None)}
