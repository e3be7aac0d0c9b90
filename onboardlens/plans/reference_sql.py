"""Reference SQL (DuckDB dialect) stating what each exact query returns.

The ``.sql`` files in ``plans/sql`` are written independently of the Spark
plans and read the raw tables by name; tests run both and compare.  Queries
that read ``dim_users`` get its build (``dim_users.sql``) as a common table
expression.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

#: Queries whose result equals another query's, mapped to that query's SQL.
SAME_AS = {
    "upsert_dim_users": "build_dim_users",
}

#: Queries that read dim_users.
NEEDS_DIM_USERS = {
    "build_dim_users", "user_funnel", "activation_by_country", "activation_by_device",
    "activation_by_channel", "activation_rate_intervals", "kyc_time_histogram",
    "kyc_time_by_signup_cohort", "warehouse_reconciliation", "user_measures_by_segment",
    "explore_users_by_signup_month", "explore_transactions_by_user_country",
    "explore_users_by_transaction_month_category", "explore_transactions_by_hour_signup_month",
    "explore_funnel_by_week_channel", "explore_funnel_by_device", "explore_users_filtered_by_category", "user_timeframes",
    "user_funnel_by_channel", "kyc_outcome_by_country", "card_type_share",
    "onboarding_durations_by_device",
}


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    own = {p.stem for p in SQL_DIR.glob("*.sql")} - {"dim_users", "hourly_spend"}
    return sorted(own | set(SAME_AS))


def reference_sql(name: str) -> str:
    """The standalone SQL text for query ``name``."""
    target = SAME_AS.get(name, name)
    text = (SQL_DIR / f"{target}.sql").read_text()
    if target in NEEDS_DIM_USERS:
        dim = (SQL_DIR / "dim_users.sql").read_text()
        text = f"WITH dim_users AS (\n{dim}\n)\n{_strip_leading_comments(text)}"
        if text.count("WITH") > 1:
            text = _merge_with(text)
    return text


def _strip_leading_comments(text: str) -> str:
    lines = text.splitlines()
    while lines and lines[0].startswith("--"):
        lines.pop(0)
    return "\n".join(lines)


def _merge_with(text: str) -> str:
    """Turn ``WITH dim_users AS (...) WITH a AS ...`` into one WITH list."""
    head, sep, rest = text.partition("\n)\nWITH ")
    return f"{head}\n),\n{rest}" if sep else text
