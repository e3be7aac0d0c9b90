"""Results do not depend on row order, file split or partition count."""

import inspect

import pytest
from pyspark.sql import functions as F

from onboardlens import jobs
from tests.conftest import data_dir, rows_equal

TABLES = ("app_users", "kyc_checks", "card_activations", "account_transactions", "funnel_events",
          "funnel_steps", "csv_drop_lines", "experiment_assignments")
SKIP = {"activation_propensity", "export_raw_csv", "ingest_csv_drops", "approx_amount_quartiles",
        "warehouse_preview"}
NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in SKIP)


@pytest.fixture(scope="module")
def shuffled(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("shuffled")
    for t in TABLES:
        (spark.read.parquet(f"{data_dir('odd')}/{t}.parquet")
         .repartition(7).orderBy(F.rand(11)).write.parquet(str(out / f"{t}.parquet")))
    return str(out)


@pytest.mark.parametrize("name", NAMES)
def test_same_result_after_shuffling(spark, shuffled, name):
    fn = getattr(jobs, name)
    rows_equal(fn(spark, shuffled).collect(), fn(spark, data_dir("odd")).collect())
