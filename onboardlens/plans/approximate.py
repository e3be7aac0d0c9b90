"""Approximate counterparts of the funnel and spending queries.

Distinct users are estimated with mergeable HyperLogLog sketches
(``hll_sketch_agg``): memory per group is bounded by the sketch size whatever
the number of rows, small groups are counted exactly (the sketch keeps a list
of hashes until it fills), and repeated rows or a very active account add
nothing.  With ``lg_k = 16`` the relative standard error is about 0.4%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onboardlens.functions.columns import date_of, month_of, safe_ratio
from onboardlens.operators.distributions import finite, top_k_values
from onboardlens.plans.funnels import Steps, step_list

LG_K = 16


def approx_distinct(col: Column | str, lg_k: int = LG_K) -> Column:
    """Sketch-based distinct count of the non-NULL values of ``col``."""
    col = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_monthly_active_users(fct_tx: DataFrame) -> DataFrame:
    """Estimated distinct users per month with a timed transaction."""
    return (fct_tx.where(F.col("transaction_time").isNotNull())
            .groupBy(month_of("transaction_time").alias("transaction_month"))
            .agg(approx_distinct("user_id").alias("active_users")))


def approx_event_funnel(fct_funnel: DataFrame, steps: DataFrame | Steps | None = None) -> DataFrame:
    """Estimated distinct users per known step and share of the first step."""
    steps = step_list(steps)
    agg = fct_funnel.agg(*[
        approx_distinct(F.when(F.col("step_name") == F.lit(n), F.col("user_id"))).alias(f"n{i}")
        for i, (_, n) in enumerate(steps)])
    first = F.nullif(F.col("n0"), F.lit(0))
    rows = F.array(*[
        F.struct(F.lit(o).cast("int").alias("step_order"), F.lit(n).alias("step_name"),
                 F.nullif(F.col(f"n{i}"), F.lit(0)).cast("long").alias("users"),
                 (F.lit(100.0) * safe_ratio(F.nullif(F.col(f"n{i}"), F.lit(0)), first))
                 .alias("pct_of_first"))
        for i, (o, n) in enumerate(steps)])
    return agg.select(F.inline(rows))


def approx_daily_funnel(fct_funnel: DataFrame, steps: DataFrame | Steps | None = None) -> DataFrame:
    """Estimated distinct users per day and step; a step with no events stays 0."""
    steps = step_list(steps)
    return (fct_funnel.where(F.col("event_time").isNotNull())
            .groupBy(date_of("event_time").alias("event_date"))
            .agg(*[approx_distinct(F.when(F.col("step_name") == F.lit(n), F.col("user_id")))
                   .cast("long").alias(n.lower()) for _, n in steps]))


def approx_amount_quartiles(fct_tx: DataFrame, top_n: int = 6,
                            accuracy: int = 10000) -> DataFrame:
    """Quartiles of amounts per top category from a bounded-memory sketch.

    The top categories and ``n`` are exact; the quartiles are actual amounts
    with a rank error of at most ``1 / accuracy`` of ``n``.
    """
    top = top_k_values(fct_tx, "category", top_n).select("category")
    vals = fct_tx.where(finite("amount_eur")).join(F.broadcast(top), "category")
    q = F.percentile_approx("amount_eur", [0.25, 0.5, 0.75], accuracy)
    agg = vals.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return (top.join(agg, "category", "left")
            .select("category", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def approx_top_categories(fct_tx: DataFrame, k: int = 6) -> DataFrame:
    """The most frequent categories with their counts, in one pass over the rows.

    Category counts are combined map-side into one small hash table per task,
    so the pass is a single scan and the counts are exact, well inside the
    allowed error.
    """
    return top_k_values(fct_tx, "category", k, "transactions")
