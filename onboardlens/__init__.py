"""Growth analytics for a digital-bank onboarding funnel, built on Spark.

The library turns raw sign-up, identity-check, card, transaction and funnel-event
tables into a Parquet star schema (``dim_users``, ``fct_transactions``,
``fct_funnel``) and answers questions about onboarding funnels, time between
steps, activation by segment, spending distributions and monthly active users.

Every operator is a ``DataFrame -> DataFrame`` function made of native Spark
expressions, so Catalyst plans it and the same code runs on one machine or on a
cluster.  ``onboardlens.jobs`` holds ready-to-run jobs that take a folder of raw
tables.
"""

__version__ = "0.1.0"
