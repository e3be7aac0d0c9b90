"""Named building blocks and CSV sources on small rows built by the test."""

import datetime as dt

from pyspark.sql import functions as F

from onboardlens.sources.tables import (
    read_raw_csv,
    read_raw_table,
    read_warehouse,
    write_raw_csv,
    write_warehouse,
)
from tests.conftest import data_dir, rows_equal

T = dt.datetime


def test_raw_csv_round_trip_binds_by_name(spark, tmp_path):
    d = data_dir("odd")
    tables = {n: read_raw_table(spark, d, n) for n in ("app_users", "kyc_checks")}
    write_raw_csv(tables, str(tmp_path))
    back = read_raw_csv(spark, str(tmp_path), tables)
    for n, df in tables.items():
        rows_equal(back[n].collect(), df.collect())
    folder = tmp_path / "reordered"
    folder.mkdir()
    (folder / "cards.csv").write_text("card_type,user_id,card_activated_at\nVirtual,7,2024-01-01 10:00:00\n")
    got = read_raw_csv(spark, str(folder), ["card_activations"])["card_activations"].collect()
    rows_equal(got, [(7, T(2024, 1, 1, 10), "Virtual")])
    # Files made up for the test: each has its own column order; one quotes an empty text and has a fraction.
    (folder / "cards_2.csv").write_text("\ufeffuser_id,extra,card_activated_at,card_type\n8,x,2024-01-01 10:00:00.25,\"\"\n9,,,\n")
    got = read_raw_csv(spark, str(folder), ["card_activations"])["card_activations"].collect()
    rows_equal(got, [(7, T(2024, 1, 1, 10), "Virtual"), (8, T(2024, 1, 1, 10, 0, 0, 250_000), ""), (9, None, None)])


def test_warehouse_readers_see_whole_versions(spark, tmp_path):
    import pytest
    out = str(tmp_path / "wh")
    with pytest.raises(FileNotFoundError):
        read_warehouse(spark, out)
    one, two = (spark.range(n).toDF("a") for n in (1, 2))
    write_warehouse({"dim_users": one, "fct_funnel": one}, out)
    broken = two.select(F.raise_error(F.lit("made up for the test")).alias("a"))
    with pytest.raises(Exception):
        write_warehouse({"dim_users": two, "fct_funnel": broken}, out)
    names = ["dim_users", "fct_funnel"]
    assert [df.count() for df in read_warehouse(spark, out, names).values()] == [1, 1]
    write_warehouse({"dim_users": two, "fct_funnel": two}, out)
    assert [df.count() for df in read_warehouse(spark, out, names).values()] == [2, 2]


def test_raw_parquet_must_have_every_column(spark, tmp_path):
    import pytest
    spark.range(1).toDF("user_id").write.parquet(f"{tmp_path}/card_activations.parquet")
    with pytest.raises(ValueError, match="card_type"):
        read_raw_table(spark, str(tmp_path), "card_activations")


def test_shares_and_reshaping(spark):
    from onboardlens.operators import aggregates as A
    df = spark.createDataFrame([("a", 1, 30), ("a", 2, 15), ("b", 1, None), ("b", 2, 4)],
                               "g string, o int, v long")
    rows_equal(A.share_of_first(df, "v", "o", ["g"]).select("g", "o", "pct_of_first").collect(),
               [("a", 1, 100.0), ("a", 2, 50.0), ("b", 1, None), ("b", 2, None)])
    rows_equal(A.share_of_total(df.where("v is not null"), "v").select("o", "pct").collect(),
               [(1, 30 / 49 * 100), (2, 15 / 49 * 100), (2, 4 / 49 * 100)])
    wide = A.pivot_counts(df.withColumn("n", F.lit(1)), ["g"], "o", ["1", "2", "3"],
                          ["one", "two", "three"]).collect()
    rows_equal(wide, [("a", 1, 1, 0), ("b", 1, 1, 0)])
    long_ = A.unpivot_metrics(spark.createDataFrame([(5, 7)], "x long, y long"),
                              [(1, "X", "x"), (2, "Y", "y")], "k", "label", "value").collect()
    rows_equal(long_, [(1, "X", 5), (2, "Y", 7)])


def test_explore_joins_and_step_pivot(spark):
    from onboardlens.plans import funnels, semantic
    dim = spark.createDataFrame([(1, "AT", 10.0), (2, "DE", None)],
                                "user_id long, country string, total_amount_eur double")
    tx = spark.createDataFrame([(1, 5.0), (1, 5.0), (3, 1.0)], "user_id long, amount_eur double")
    assert semantic.users_with_transactions(dim, tx).count() == 3
    assert semantic.transactions_with_users(tx, dim).where("country is null").count() == 1
    ev = spark.createDataFrame([(1, 1, "VIEWED_SIGNUP", T(2024, 1, 2)), (1, 1, "VIEWED_SIGNUP", T(2024, 1, 1)),
                                (1, 9, "OTHER", T(2024, 1, 1))],
                               "user_id long, step_order int, step_name string, event_time timestamp_ntz")
    row = funnels.pivot_step_times(ev).first()
    assert row.VIEWED_SIGNUP == T(2024, 1, 1) and row.FIRST_TOPUP is None


def test_raw_csv_read_fails_on_bad_input(spark, tmp_path):
    import pytest
    bad_value = tmp_path / "bad_value"
    bad_value.mkdir()
    # Made-up malformed drop for the test: a non-numeric id.
    (bad_value / "cards.csv").write_text("user_id,card_activated_at,card_type\nu7,2024-01-01 10:00:00,Virtual\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, str(bad_value), ["card_activations"])["card_activations"].collect()
    missing = tmp_path / "missing"
    missing.mkdir()
    (missing / "cards.csv").write_text("user_id,card_type\n7,Virtual\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, str(missing), ["card_activations"])["card_activations"].collect()
