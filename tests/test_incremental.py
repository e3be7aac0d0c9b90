"""Merging a batch into the stored dim_users equals a full rebuild."""

from pyspark.sql import functions as F

from onboardlens import jobs
from onboardlens.plans import incremental
from onboardlens.sources.tables import read_raw_table
from tests.conftest import data_dir, rows_equal

TIME_OF = {"app_users": "signup_at", "kyc_checks": "kyc_started_at",
           "card_activations": "card_activated_at", "account_transactions": "transaction_time"}


def test_merge_equals_rebuild_and_is_idempotent(spark, tmp_path):
    d = data_dir("odd")
    cut = F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    early = {t: read_raw_table(spark, d, t).where(F.col(c) < cut) for t, c in TIME_OF.items()}
    late = {t: read_raw_table(spark, d, t).where(~F.coalesce(F.col(c) < cut, F.lit(False)))
            for t, c in TIME_OF.items()}
    root = str(tmp_path / "store")
    incremental.create_store(spark, root, *early.values())
    assert incremental.merge_batch(spark, root, *late.values(), batch_id="b1")
    version = incremental.current_version(spark, root)
    assert not incremental.merge_batch(spark, root, *late.values(), batch_id="b1")
    assert incremental.current_version(spark, root) == version
    rows_equal(incremental.read_dim_users(spark, root).collect(),
               jobs.build_dim_users(spark, d).collect())
