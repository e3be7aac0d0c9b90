"""Column-level helpers: every function returns a native Spark ``Column``."""

from onboardlens.functions.columns import (
    clean_amount,
    date_of,
    equals_flag,
    format_value,
    hour_of,
    hours_between,
    latest_value,
    money_mean,
    money_sum,
    money_total,
    month_of,
    parse_timestamp,
    present_flag,
    safe_ratio,
    timeframes,
    week_of,
    year_of,
)
