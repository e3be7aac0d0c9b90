"""Data-quality checks on the raw tables and reconciliation of the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onboardlens.functions.columns import money_total


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def orphan_rows_report(users: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct ids per source table whose user id is not a registered user.

    Each source is first reduced to one row per user id with its row count
    (map-side combined), so the anti join moves one row per id.
    """
    known = users.select("user_id")
    frames = []
    for name, df in sources.items():
        per_id = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        orphans = per_id.join(known, "user_id", "left_anti")
        frames.append(orphans.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_users"))
            .select(F.lit(name).alias("table_name"), "orphan_rows", "orphan_users"))
    return _union(frames)


def raw_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, NULL count and distinct non-NULL values of every column.

    One scan and one aggregation per table: Spark plans the per-column
    distinct counts as a single map-side-combined aggregation over (column,
    value) pairs.  NaN is not NULL, and all NaN values count as one value.
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs += [F.count(F.col(c)).alias(f"_c{i}"), F.count_distinct(F.col(c)).alias(f"_d{i}")]
        row = df.agg(*aggs)
        entries = F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     (F.col("_rows") - F.col(f"_c{i}")).alias("nulls"),
                     F.col(f"_d{i}").alias("distinct_values"))
            for i, c in enumerate(cols)])
        frames.append(row.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                 F.inline(entries))
                      .select("table_name", "column_name", "rows", "nulls", "distinct_values"))
    return _union(frames)


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows per table (NULL equals NULL, NaN equals NaN)."""
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        frames.append(groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("n") >= 2).alias("repeated_groups"))
            .select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                    "repeated_groups"))
    return _union(frames)


def warehouse_reconciliation(raw: dict[str, DataFrame], dim_users: DataFrame,
                             fct_transactions: DataFrame, fct_funnel: DataFrame) -> DataFrame:
    """Row counts and totals that must agree between raw inputs and the warehouse.

    Each table is aggregated once (all of its figures in one struct), so the
    warehouse build runs once per table, not once per check.
    """
    users = raw["app_users"].select("user_id")
    tx = raw["account_transactions"]
    known_tx = tx.join(users, "user_id", "left_semi")

    def figures(df: DataFrame, **aggs):
        return df.agg(F.struct(*[c.cast("double").alias(n) for n, c in aggs.items()])).scalar()

    dim = figures(dim_users, rows=F.count(F.lit(1)),
                  timed=F.coalesce(F.sum("total_transactions"), F.lit(0)),
                  spend=money_total("total_amount_eur"))
    known = figures(known_tx, timed=F.count("transaction_time"), spend=money_total("amount_eur"))
    checks = [
        ("dim_users_rows", figures(raw["app_users"], n=F.count(F.lit(1))).getField("n"),
         dim.getField("rows")),
        ("fct_transactions_rows", figures(tx, n=F.count(F.lit(1))).getField("n"),
         figures(fct_transactions, n=F.count(F.lit(1))).getField("n")),
        ("fct_funnel_rows", figures(raw["funnel_events"], n=F.count(F.lit(1))).getField("n"),
         figures(fct_funnel, n=F.count(F.lit(1))).getField("n")),
        ("timed_transactions", known.getField("timed"), dim.getField("timed")),
        ("spend", known.getField("spend"), dim.getField("spend")),
    ]
    spark = dim_users.sparkSession
    names = spark.createDataFrame([(n,) for n, _, _ in checks],
                                  T.StructType([T.StructField("check_name", T.StringType())]))
    expected = F.lit(None).cast("double")
    actual = F.lit(None).cast("double")
    for n, e, a in reversed(checks):
        expected = F.when(F.col("check_name") == F.lit(n), e).otherwise(expected)
        actual = F.when(F.col("check_name") == F.lit(n), a).otherwise(actual)
    out = names.select("check_name", expected.alias("expected"), actual.alias("actual"))
    tol = F.lit(1e-9) * F.greatest(F.abs("expected"), F.abs("actual"), F.lit(1.0))
    return out.withColumn("ok", F.abs(F.col("actual") - F.col("expected")) <= tol)


def warehouse_preview(fct_funnel: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` fct_funnel rows in stored order, ranked 1..n."""
    order = [F.asc("user_id"), F.asc("step_order"), F.asc_nulls_last("event_time"),
             F.asc("step_name")]
    top = fct_funnel.orderBy(*order).limit(n)
    packed = top.agg(F.sort_array(F.collect_list(F.struct(
        F.col("user_id"), F.col("step_order"),
        F.col("event_time").isNull().alias("t_null"), F.col("event_time"), F.col("step_name")))
    ).alias("rows"))
    return packed.select(F.posexplode("rows").alias("pos", "r")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), F.col("r.user_id").alias("user_id"),
        F.col("r.step_order").alias("step_order"), F.col("r.step_name").alias("step_name"),
        F.col("r.event_time").alias("event_time"))


def heavy_accounts_report(users: DataFrame, tx: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``min_share`` of all transaction rows.

    Such accounts (merchant-like or test accounts) skew every per-user join
    and distort per-user averages.  By counting there are at most
    ``1 / min_share`` of them.  Per account: transaction rows, share of all
    rows in percent, spend (NULL and NaN skipped), distinct days with a timed
    transaction, and whether the id is a registered user.
    """
    total = tx.select(F.count(F.lit(1))).scalar()
    counts = tx.groupBy("user_id").agg(F.count(F.lit(1)).alias("transactions"))
    heavy = counts.where(F.col("transactions") >= total * F.lit(min_share))
    # At most 1 / min_share accounts: safe to broadcast for the detail pass.
    details = (tx.join(F.broadcast(heavy.select("user_id")), "user_id", "left_semi")
               .groupBy("user_id").agg(
                   money_total("amount_eur").alias("total_amount_eur"),
                   F.count_distinct(F.to_date("transaction_time")).alias("active_days")))
    registered = users.select("user_id", F.lit(True).alias("is_registered"))
    return (heavy.join(details, "user_id").join(registered, "user_id", "left")
            .select("user_id", "transactions",
                    (F.lit(100.0) * F.col("transactions") / total).alias("share_pct"),
                    "total_amount_eur", "active_days",
                    F.coalesce("is_registered", F.lit(False)).alias("is_registered")))


#: Steps whose events have a source record: the raw table and its time.
RECORDED_STEPS = {
    "VIEWED_SIGNUP": ("app_users", "signup_at"),
    "KYC_COMPLETED": ("kyc_checks", "kyc_completed_at"),
    "CARD_ACTIVATED": ("card_activations", "card_activated_at"),
}


def event_tracking_gaps(raw: dict[str, DataFrame]) -> DataFrame:
    """Source records without their funnel event, and events without a record, per day and step.

    A record and an event match when user and time are equal.  Repeated rows
    change nothing, and unknown users take part.  Both sides are stacked and
    grouped once, in place of a join.
    """
    events = raw["funnel_events"].where(F.col("step_name").isin(*RECORDED_STEPS)).select(
        "step_name", "user_id", F.col("event_time").alias("at"), F.lit(False).alias("recorded"))
    records = [raw[table].select(F.lit(step).alias("step_name"), "user_id", F.col(ts).alias("at"), F.lit(True).alias("recorded"))
               for step, (table, ts) in RECORDED_STEPS.items()]
    seen = (_union([events, *records]).where(F.col("at").isNotNull())
            .groupBy("step_name", "user_id", "at")
            .agg(F.bool_or("recorded").alias("record"), F.bool_or(~F.col("recorded")).alias("event")))
    return seen.groupBy(F.to_date("at").alias("event_date"), "step_name").agg(
        F.count_if("record").alias("records"), F.count_if("event").alias("events"),
        F.count_if(~F.col("event")).alias("lost_events"), F.count_if(~F.col("record")).alias("unexplained_events"))
