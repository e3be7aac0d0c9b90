"""Exact distributed quantiles against numpy, in one range partition and in many."""

import numpy as np
import pytest

from onboardlens.operators.distributions import exact_quantiles


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_matches_numpy(spark, coalesce):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    rng = np.random.default_rng(3)
    rows = []
    # One hot group with a third of the rows, heavy ties and an outlier tail.
    for i in range(6000):
        g = "hot" if i % 3 == 0 else f"g{i % 7}"
        x = float(np.round(rng.lognormal(3.0, 0.8), 2)) if i % 11 else float(i % 5)
        if i % 97 == 0:
            x *= 150
        rows.append((g, x))
    rows += [("nan_only", float("nan")), ("nan_only", None), ("one", 4.5), (None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    names = ["p0", "p25", "p50", "p90", "p100"]
    got = {r.g: r for r in exact_quantiles(df, "x", probs, names, ["g"]).collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = {}
    for g, x in rows:
        groups.setdefault(g, []).append(x)
    for g, xs in groups.items():
        vals = np.array([x for x in xs if x is not None and not np.isnan(x)])
        assert got[g].n == len(vals)
        for p, nm in zip(probs, names):
            if len(vals) == 0:
                assert got[g][nm] is None
            else:
                assert got[g][nm] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-9)
