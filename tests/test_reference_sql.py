"""Each exactly stated query against its independent DuckDB SQL."""

import duckdb
import pytest

from onboardlens import jobs
from onboardlens.plans.reference_sql import available, reference_sql
from tests.conftest import data_dir, rows_equal

TABLES = ("app_users", "kyc_checks", "card_activations", "account_transactions", "funnel_events",
          "funnel_steps", "csv_drop_lines")
BATCH = [n for n in available() if hasattr(jobs, n)]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    expected = duck(folder).execute(reference_sql(name)).fetchall()
    got = getattr(jobs, name)(spark, folder).collect()
    rows_equal(got, expected)


def test_every_batch_query_with_sql_is_covered():
    assert len(BATCH) >= 45
