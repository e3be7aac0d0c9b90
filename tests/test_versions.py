"""New warehouse versions against the earlier one, and raw tables restored from CSV files."""

import datetime as dt

import pytest

from onboardlens.operators.comparison import compare_rows
from onboardlens.schemas import RAW_SCHEMAS, RAW_TABLES
from onboardlens.sources.csv_export import write_csv
from onboardlens.sources.tables import (
    read_raw_csv,
    read_raw_tables,
    restoration_report,
    restore_raw_tables,
)
from tests.conftest import data_dir, rows_equal

T = dt.datetime


def raw_tables(spark, **rows):
    return {n: spark.createDataFrame(rows.get(n, []), RAW_SCHEMAS[n]) for n in RAW_TABLES}


def test_equal_rows_match_one_to_one(spark):
    kind = "a long, b double, c string"
    left = spark.createDataFrame([(1, 1.0, "x")] * 3 + [(2, None, None), (3, 0.0, "")], kind)
    right = spark.createDataFrame([(1, 1.0, "x")] * 2 + [(2, float("nan"), None), (3, 0.0, None)], kind)
    assert tuple(compare_rows(left, right).first()) == (5, 4, 3, 2, 1)
    assert tuple(compare_rows(left.limit(0), right.limit(0)).first()) == (0, 0, 0, 0, 0)


def test_restore_from_files_of_different_column_orders(spark, tmp_path):
    raw = read_raw_tables(spark, data_dir("odd"), RAW_TABLES)
    texts = ['', 'NA', ' spaced ', 'a,"b"', 'line\r\nbreak', 'lone\rreturn', '\\', '\\"', 'null', None, '#', '"']
    raw["app_users"] = spark.createDataFrame(
        [(i, T(2024, 1, 1, 0, 0, 0, 120 * i), t, t, t) for i, t in enumerate(texts)], RAW_SCHEMAS["app_users"])
    names = {"app_users": "users", "kyc_checks": "kyc", "card_activations": "cards",
             "account_transactions": "transactions", "funnel_events": "funnel_events"}
    for table, df in raw.items():
        for i, half in enumerate(("= 0", "<> 0")):
            own = df.where(f"user_id % 2 {half}")
            write_csv(own.select(*df.columns[i * 2:], *df.columns[:i * 2]), f"{tmp_path}/csv/{names[table]}_{i}")
    restored = restore_raw_tables(spark, f"{tmp_path}/csv", f"{tmp_path}/restored")
    rows_equal(restoration_report(raw, restored).collect(), [(n, df.count(), df.count(), 0, 0) for n, df in raw.items()])


@pytest.mark.parametrize("text, message", [("user_id,signup_at,country,device\n1,,AT,Web\n", "marketing_channel"),
                                           ("user_id,signup_at,country,device,marketing_channel\nx1,,AT,Web,\n", "x1"),
                                           ("user_id,signup_at,country,device,marketing_channel\n1,2024-13-01 00:00:00,AT,Web,\n", "2024-13-01")])
def test_files_that_do_not_fit_fail(spark, tmp_path, text, message):
    (tmp_path / "users.csv").write_text(text)
    with pytest.raises(Exception, match=message):
        read_raw_csv(spark, str(tmp_path), ["app_users"])["app_users"].collect()


def test_equal_rows_are_compared_without_being_shuffled(spark):
    def side(rows):
        return spark.createDataFrame(rows, "a string, b string, x double").repartition(3)

    rows = [(str(i), None, float("nan")) for i in range(300)] * 2 + [(None, "p", 1.0)]
    assert tuple(compare_rows(side(rows), side(rows)).first()) == (601, 601, 601, 0, 0)
    # A value that moves to the next column and a lost repeat both show.
    assert tuple(compare_rows(side(rows), side([*rows[1:-1], ("p", None, 1.0)])).first()) == (601, 600, 599, 2, 1)
    plan = compare_rows(side(rows), side(rows))._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and plan.index("LeftSemi") > plan.index("keys=[row#")
