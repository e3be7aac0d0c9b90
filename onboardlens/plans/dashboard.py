"""All charts of the growth dashboard as one long table, read from the stored warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from onboardlens.plans import activation, funnels, spending


def chart_rows(chart: str, rows: DataFrame, key: str) -> DataFrame:
    """One row (chart, item, metric, value) for each row of a chart and each number in it.

    ``item`` is the row's ``key`` as text; other text columns are left out.
    """
    numbers = [f.name for f in rows.schema if isinstance(f.dataType, NumericType) and f.name != key]
    return rows.select(F.lit(chart).alias("chart"), F.col(key).cast("string").alias("item"), F.inline(F.array(*(
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in numbers))))


def growth_dashboard(spark: SparkSession, warehouse: dict[str, DataFrame], steps: DataFrame,
                     bins: int = 30, categories: int = 6) -> DataFrame:
    """The rows behind all ten charts, from ``warehouse`` tables and the ordered funnel ``steps``."""
    users, spent, events = (warehouse[n] for n in ("dim_users", "fct_transactions", "fct_funnel"))
    charts = [
        ("event_funnel", funnels.event_funnel(events, steps), "step_order"),
        ("step_durations", funnels.step_durations(events, steps), "transition_order"),
        ("daily_funnel", funnels.daily_funnel(events, steps), "event_date"),
        ("user_funnel", funnels.user_funnel(users), "stage_order"),
        ("activation_by_country", activation.activation_rate(users, "country"), "country"),
        ("activation_by_device", activation.activation_rate(users, "device"), "device"),
        ("kyc_time_histogram", activation.kyc_time_histogram(spark, users, bins), "bin"),
        ("transaction_type_share", spending.transaction_type_share(spent), "transaction_type"),
        ("amount_by_category", spending.amount_by_category(spent, categories), "category"),
        ("monthly_active_users", spending.monthly_active_users(spent), "transaction_month"),
    ]
    return reduce(DataFrame.unionByName, (chart_rows(*chart) for chart in charts))
