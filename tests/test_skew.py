"""A key holding a third of all rows: results stay whole and exact."""

from pyspark.sql import functions as F

from onboardlens.plans import spending, warehouse
from tests.conftest import rows_equal


def _facts(spark):
    rows = [(7 if i % 3 == 0 else i % 50, i) for i in range(3000)]
    return spark.createDataFrame(rows, "user_id long, v long")


def test_tenure_shares_with_a_hot_user(spark):
    import datetime as dt
    users = spark.createDataFrame([(k, dt.datetime(2024, 1, 1 + k % 20)) for k in range(50)],
                                  "user_id long, signup_at timestamp_ntz")
    tx = _facts(spark).select(
        "user_id", (F.lit(dt.datetime(2024, 1, 1)) + F.make_interval(days=F.col("v") % 60))
        .cast("timestamp_ntz").alias("transaction_time"),
        F.lit(1.0).alias("amount_eur"), F.lit("Groceries").alias("category"),
        F.lit("DE").alias("merchant_country"),
        F.when(F.col("v") % 2 == 0, "CARD_PAYMENT").otherwise("TRANSFER").alias("transaction_type"))
    fct = warehouse.build_fct_transactions(tx)
    got = spending.transaction_type_share_by_tenure(fct, users).collect()
    assert sum(r.transactions for r in got) == 3000
    for tenure in ("new", "mature"):
        assert abs(sum(r.pct for r in got if r.tenure == tenure) - 100.0) < 1e-9
