"""The experiment comparison against a plain-Python count over the same tables."""

import math

import pyarrow.parquet as pq

from onboardlens import jobs
from tests.conftest import data_dir

SCALE = data_dir("sf0.001")


def test_counts_and_conversion(spark):
    got = jobs.ab_test_funnel_comparison(spark, SCALE).collect()
    given = {}
    for r in pq.read_table(f"{SCALE}/experiment_assignments.parquet").to_pylist():
        if r["variant"]:
            given.setdefault(r["user_id"], set()).add(r["variant"].lower())
    variant = {user: min(own) for user, own in given.items() if len(own) == 1}
    steps = sorted((r["step_order"], r["step_name"])
                   for r in pq.read_table(f"{SCALE}/funnel_steps.parquet").to_pylist())
    reached = {}
    for e in pq.read_table(f"{SCALE}/funnel_events.parquet").to_pylist():
        v = variant.get(e["user_id"])
        if v is not None:
            reached.setdefault((v, e["step_name"]), set()).add(e["user_id"])
    for r in got:
        users = len(reached.get((r.variant, r.step_name), set()))
        first = len(reached.get((r.variant, steps[0][1]), set()))
        assert r.users == users
        assert math.isclose(r.conversion, users / first)
        if r.variant == "control":
            assert r.z_score is None
        else:
            assert r.p_value is None or 0.0 <= r.p_value <= 1.0
    assert {r.variant for r in got} == {"control", "treatment"}
    assert len(got) == 2 * len(steps)
