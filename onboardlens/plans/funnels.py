"""Onboarding funnel analyses over ``fct_funnel`` and ``dim_users``.

Distinct-user counts per step are computed in two map-side-combined
aggregations: first the distinct (segment, step, user) triples, then a
conditional count per step.  That avoids the row copies Spark makes for several
``count(DISTINCT ...)`` in one aggregate, and a user with very many events
collapses to one row per step in the first, partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onboardlens.functions.columns import date_of, hours_between, micros_between, month_of, safe_ratio
from onboardlens.operators.aggregates import count_true
from onboardlens.schemas import DEFAULT_STEPS

Steps = Sequence[tuple[int, str]]

#: Upper bound on the size of a step list; the list is configuration, and a
#: larger table is rejected rather than pulled into the driver.
MAX_STEPS = 1000


def step_list(steps: DataFrame | Steps | None) -> list[tuple[int, str]]:
    """The ordered step list from a ``(step_order, step_name)`` table or literal.

    A table is read with a hard size bound, since step names become column
    names and pivot values when the plan is built.
    """
    if steps is None:
        return list(DEFAULT_STEPS)
    if isinstance(steps, DataFrame):
        rows = steps.select("step_order", "step_name").limit(MAX_STEPS + 1).collect()
        if len(rows) > MAX_STEPS:
            raise ValueError(f"step table has more than {MAX_STEPS} rows")
        steps = [(int(r.step_order), r.step_name) for r in rows]
    return sorted((int(o), str(n)) for o, n in steps)


def all_present(cols: Sequence[str]) -> Column:
    """True when none of the columns is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _known_step(names: Sequence[str]) -> Column:
    """The event's step name when it is a known step (exact text), else NULL."""
    return F.when(F.col("step_name").isin(list(names)), F.col("step_name"))


def _step_users_wide(presence: DataFrame, by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """From distinct (by, step, user) rows to one row per group with a
    distinct-user count per step (``n0``, ``n1``, ...)."""
    return presence.groupBy(*by).agg(*[
        F.count_if(F.col("step") == F.lit(n)).alias(f"n{i}") for i, n in enumerate(names)])


def funnel_rows(wide: DataFrame, by: Sequence[str], steps: Steps) -> DataFrame:
    """Unpivot per-step counts into step rows with the share of the first step.

    A step without users is NULL, and so is its share.
    """
    first = F.nullif(F.col("n0"), F.lit(0))
    rows = F.array(*[
        F.struct(F.lit(o).cast("int").alias("step_order"), F.lit(n).alias("step_name"),
                 F.nullif(F.col(f"n{i}"), F.lit(0)).cast("long").alias("users"),
                 (F.lit(100.0) * safe_ratio(F.nullif(F.col(f"n{i}"), F.lit(0)), first))
                 .alias("pct_of_first"))
        for i, (o, n) in enumerate(steps)])
    return wide.select(*by, F.inline(rows))


def event_funnel(fct_funnel: DataFrame, steps: DataFrame | Steps | None = None,
                 users: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Distinct users reaching each known step and their share of the first step.

    Steps are counted independently: no ordering, prerequisite or time limit.
    Unknown or differently cased step names are ignored, and the event time
    may be NULL.  With ``by``, segment columns are taken from ``users`` by
    user id; events whose segment is NULL (including unknown users) are left
    out, and each segment with at least one event gets one row per step.
    """
    steps = step_list(steps)
    names = [n for _, n in steps]
    presence = fct_funnel.select("user_id", _known_step(names).alias("step")).distinct()
    if by:
        presence = (presence.join(users.select("user_id", *by), "user_id")
                    .where(all_present(by)))
    wide = _step_users_wide(presence, by, names)
    return funnel_rows(wide, by, steps)


def first_step_times(fct_funnel: DataFrame, steps: Steps) -> DataFrame:
    """One row per user: the earliest non-NULL time of each known step (``t0``..)."""
    names = [n for _, n in steps]
    return (fct_funnel.where(F.col("event_time").isNotNull() & F.col("step_name").isin(names))
            .groupBy("user_id")
            .agg(*[F.min(F.when(F.col("step_name") == F.lit(n), F.col("event_time"))).alias(f"t{i}")
                   for i, n in enumerate(names)]))


def pivot_step_times(fct_funnel: DataFrame, steps: DataFrame | Steps | None = None) -> DataFrame:
    """One row per user, one column per known step (named as the step) holding
    the earliest non-NULL time of that step."""
    steps = step_list(steps)
    times = first_step_times(fct_funnel, steps)
    return times.select("user_id", *[F.col(f"t{i}").alias(n) for i, (_, n) in enumerate(steps)])


def step_durations(fct_funnel: DataFrame, steps: DataFrame | Steps | None = None,
                   users: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Mean signed hours between consecutive steps, over users who have both.

    Each user's time for a step is the earliest event of that exact name.  One
    row per consecutive pair (and per segment with ``by``), with ``users`` the
    number of users having both times and ``avg_hours`` NULL when there are none.
    """
    steps = step_list(steps)
    per_user = first_step_times(fct_funnel, steps)
    if by:
        per_user = (per_user.join(users.select("user_id", *by), "user_id")
                    .where(all_present(by)))
    gaps = [hours_between(f"t{i}", f"t{i + 1}") for i in range(len(steps) - 1)]
    agg = per_user.groupBy(*by).agg(*[
        x for i, g in enumerate(gaps)
        for x in (F.count(g).alias(f"u{i}"), F.avg(g).alias(f"h{i}"))])
    rows = F.array(*[
        F.struct(F.lit(i + 1).cast("int").alias("transition_order"),
                 F.lit(steps[i][1]).alias("from_step"), F.lit(steps[i + 1][1]).alias("to_step"),
                 F.col(f"u{i}").cast("long").alias("users"), F.col(f"h{i}").alias("avg_hours"))
        for i in range(len(gaps))])
    return agg.select(*by, F.inline(rows))


def daily_funnel(fct_funnel: DataFrame, steps: DataFrame | Steps | None = None) -> DataFrame:
    """Distinct users per calendar day and step, one zero-filled column per step.

    Every date with a timed event gets a row, even when none of its events is
    a known step.  Columns are named by the lower-case step names.
    """
    steps = step_list(steps)
    names = [n for _, n in steps]
    presence = (fct_funnel.where(F.col("event_time").isNotNull())
                .select(date_of("event_time").alias("event_date"), "user_id",
                        _known_step(names).alias("step"))
                .distinct())
    wide = _step_users_wide(presence, ["event_date"], names)
    return wide.select("event_date", *[F.col(f"n{i}").cast("long").alias(n.lower())
                                       for i, n in enumerate(names)])


USER_STAGES = (
    (1, "Signed up", None),
    (2, "KYC approved", "has_kyc_approved"),
    (3, "Card activated", "has_card_activated"),
    (4, "First top-up", "has_topup"),
)


def user_funnel(dim_users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """User-level funnel: signed up, KYC approved, card activated, first top-up.

    Each stage is counted on its own (a NULL flag is not true); shares are of
    the sign-ups.  With ``by``, NULL segments are left out.
    """
    df = dim_users
    if by:
        df = df.where(all_present(by))
    agg = df.groupBy(*by).agg(*[
        (F.count(F.lit(1)) if flag is None else count_true(flag)).alias(f"s{o}")
        for o, _, flag in USER_STAGES])
    rows = F.array(*[
        F.struct(F.lit(o).cast("int").alias("stage_order"), F.lit(label).alias("stage"),
                 F.col(f"s{o}").cast("long").alias("users"),
                 (F.lit(100.0) * safe_ratio(F.col(f"s{o}"), F.col("s1"))).alias("pct_of_first"))
        for o, label, _ in USER_STAGES])
    return agg.select(*by, F.inline(rows))


def rolling_signups(fct_funnel: DataFrame, step_name: str = "VIEWED_SIGNUP",
                    days: int = 7) -> DataFrame:
    """Daily distinct users entering ``step_name`` with a trailing moving average.

    The calendar runs from the first to the last date of any timed event, days
    without events included.  The average covers the date and the
    ``days - 1`` dates before it that lie inside the calendar.  Instead of a
    window over the whole calendar, each day's count is sent forward to the
    days whose average it joins and summed there, so the work stays spread
    over tasks.
    """
    timed = fct_funnel.where(F.col("event_time").isNotNull())
    daily = (timed.select(date_of("event_time").alias("event_date"),
                          F.when(F.col("step_name") == F.lit(step_name), F.col("user_id")).alias("u"))
             .distinct()
             .groupBy("event_date").agg(F.count("u").alias("n")))
    bounds = timed.agg(F.min(date_of("event_time")).alias("first_date"),
                       F.max(date_of("event_time")).alias("last_date"))
    calendar = bounds.select("first_date", F.explode(
        F.sequence("first_date", "last_date")).alias("event_date"))
    filled = (calendar.join(daily, "event_date", "left")
              .select("event_date", "first_date",
                      F.coalesce("n", F.lit(0)).cast("long").alias(step_name.lower())))
    sums = (filled.select(F.explode(F.sequence(
        "event_date", F.date_add("event_date", days - 1))).alias("event_date"),
        F.col(step_name.lower()).alias("n"))
        .groupBy("event_date").agg(F.sum("n").alias("window_sum")))
    span = F.least(F.lit(days), F.datediff("event_date", "first_date") + F.lit(1))
    return (filled.join(sums, "event_date")
            .select("event_date", step_name.lower(),
                    (F.col("window_sum") / span).alias(f"avg_{days}d")))


def experiment_groups(assignments: DataFrame) -> DataFrame:
    """One row (user_id, variant) for each user with a single variant, in lower case.

    Rows without a variant say nothing, and users who were given several
    variants belong to no group.
    """
    variant = F.lower("variant")
    return (assignments.groupBy("user_id").agg(F.min(variant).alias("variant"), F.max(variant).alias("other"))
            .where(F.col("variant") == F.col("other")).select("user_id", "variant"))


def funnel_comparison(fct_funnel: DataFrame, assignment: DataFrame,
                      steps: DataFrame | Steps | None = None,
                      control: str = "control") -> DataFrame:
    """Funnel per experiment group, with each group's conversion compared to control.

    ``assignment`` maps ``user_id`` to ``variant``.  Per variant and step:
    distinct users who also have the first step, ``conversion`` (share of the variant's first-step users),
    and against the control group: the difference in conversion, the relative
    lift, and a two-proportion z statistic with its two-sided p-value.
    """
    steps = step_list(steps)
    names = [n for _, n in steps]
    presence = (fct_funnel.select("user_id", _known_step(names).alias("step")).distinct()
                .join(assignment.select("user_id", "variant"), "user_id")
                .where(F.col("variant").isNotNull()))
    # Only users who took the first step can convert; a variant without any keeps its rows, with no users.
    entrants = presence.where(F.col("step") == F.lit(names[0])).select(
        "variant", "user_id", F.lit(True).alias("entrant")).distinct()
    presence = (presence.join(entrants, ["variant", "user_id"], "left")
                .withColumn("step", F.when(F.col("entrant"), F.col("step"))).drop("entrant"))
    wide = _step_users_wide(presence, ["variant"], names)
    rows = funnel_rows(wide, ["variant"], steps).select(
        "variant", "step_order", "step_name", F.coalesce("users", F.lit(0)).alias("users"))
    base = (rows.where(F.col("step_order") == F.lit(steps[0][0]))
            .select("variant", F.col("users").alias("entered")))
    conv = rows.join(base, "variant").withColumn("conversion", safe_ratio("users", "entered"))
    ctrl = conv.where(F.col("variant") == F.lit(control)).select(
        "step_order", F.col("users").alias("c_users"), F.col("entered").alias("c_entered"),
        F.col("conversion").alias("c_conversion"))
    out = conv.join(ctrl, "step_order", "left")
    pooled = safe_ratio(F.col("users") + F.col("c_users"), F.col("entered") + F.col("c_entered"))
    se = F.sqrt(pooled * (F.lit(1.0) - pooled)
                * (F.try_divide(F.lit(1.0), F.col("entered")) + F.try_divide(F.lit(1.0), F.col("c_entered"))))
    z = F.when(F.col("variant") != F.lit(control), safe_ratio(
        F.col("conversion") - F.col("c_conversion"), se))
    return out.select(
        "variant", "step_order", "step_name", F.col("users").cast("long").alias("users"),
        "conversion", (F.col("conversion") - F.col("c_conversion")).alias("diff_vs_control"),
        safe_ratio(F.col("conversion") - F.col("c_conversion"), F.col("c_conversion"))
        .alias("lift_vs_control"),
        z.alias("z_score"), _two_sided_p(z).alias("p_value"))


def _two_sided_p(z: Column) -> Column:
    """Two-sided normal p-value, via the Abramowitz-Stegun 7.1.26 erf formula
    (absolute error below 1.5e-7)."""
    x = F.abs(z) / F.lit(2 ** 0.5)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.3275911) * x)
    poly = t * (F.lit(0.254829592) + t * (F.lit(-0.284496736) + t * (
        F.lit(1.421413741) + t * (F.lit(-1.453152027) + t * F.lit(1.061405429)))))
    erf = F.lit(1.0) - poly * F.exp(-x * x)
    return F.lit(1.0) - erf


def funnel_conversion_by_cohort(fct_funnel: DataFrame, users: DataFrame,
                                steps: DataFrame | Steps | None = None,
                                within_days: int | None = None) -> DataFrame:
    """Share of each monthly sign-up cohort that reached each known step.

    Cohorts come from users with a sign-up time; a user reaches a step with
    any event of exactly that name (time may be NULL).  With ``within_days``,
    only a timed event at most that many × 24 hours after sign-up counts, earlier
    ones included.  Every cohort gets one row per step, 0 when nobody reached it.
    Events collapse to one row per user and step before the join to users.
    """
    steps = step_list(steps)
    names = [n for _, n in steps]
    cohorts = (users.where(F.col("signup_at").isNotNull())
               .select("user_id", "signup_at", month_of("signup_at").alias("cohort_month")))
    in_time = F.lit(True) if within_days is None else (
        micros_between("signup_at", "reached_at") <= F.lit(within_days * 86_400_000_000))
    reached = (fct_funnel.where(F.col("step_name").isin(names))
               .groupBy("user_id", "step_name").agg(F.min("event_time").alias("reached_at"))
               .join(cohorts, "user_id").where(in_time)
               .groupBy("cohort_month", "step_name").agg(F.count(F.lit(1)).alias("users")))
    grid = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users")).select(
        "cohort_month", "cohort_users",
        F.inline(F.array(*[F.struct(F.lit(o).cast("int").alias("step_order"),
                                    F.lit(n).alias("step_name")) for o, n in steps])))
    return (grid.join(reached, ["cohort_month", "step_name"], "left")
            .select("cohort_month", "step_order", "step_name", "cohort_users",
                    F.coalesce("users", F.lit(0)).cast("long").alias("users"))
            .withColumn("conversion", safe_ratio("users", "cohort_users")))


def stalled_onboarding_users(users: DataFrame, events: DataFrame, steps: DataFrame) -> DataFrame:
    """Users who have not reached the last of the ``steps``, with the furthest one they reached.

    An event counts by the exact name of its step, whatever its time; skipped
    steps do not matter.  ``reached_at`` is the earliest known time of that step
    and ``hours_waiting`` the time from then to the latest event of all.  Users
    without a known step stay, with NULLs.
    """
    known = steps.select("step_name", F.col("step_order").cast("int").alias("known_order"))
    last = known.agg(F.max("known_order")).first()[0]
    latest = events.agg(F.max("event_time")).first()[0]
    reached = (events.select("user_id", "step_name", "event_time").join(known, "step_name")
               .groupBy("user_id", "known_order", "step_name").agg(F.min("event_time").alias("reached_at"))
               .groupBy("user_id").agg(F.max(F.struct(F.col("known_order").alias("step_order"), "step_name", "reached_at")).alias("far")))
    return (users.select("user_id").join(reached, "user_id", "left").select("user_id", "far.*")
            .where(F.col("step_order").isNull() | (F.col("step_order") < F.lit(last)))
            .withColumn("hours_waiting", hours_between("reached_at", F.lit(latest).cast("timestamp_ntz"))))


def onboarding_paths(events: DataFrame, steps: DataFrame) -> DataFrame:
    """The orders in which users pass the steps, with users, share and mean duration of each.

    A user reaches a step at the earliest time of an event of exactly its name;
    steps at equal times go by ``step_order``.  ``in_order`` marks paths that are
    the first known steps with none skipped or swapped; ``avg_hours`` runs from a
    user's first to last step.  Events without a time or of other names play no part.
    """
    known = steps.select("step_name", F.col("step_order").cast("int").alias("known_order"))
    ordered = F.array_sort(F.collect_list(F.struct("reached_at", "known_order", "step_name")))
    per_user = (events.where(F.col("event_time").isNotNull()).select("user_id", "step_name", "event_time")
                .groupBy("user_id", "step_name").agg(F.min("event_time").alias("reached_at"))
                .join(known, "step_name").groupBy("user_id").agg(ordered.alias("path")))
    hours = hours_between(F.element_at("path", 1)["reached_at"], F.element_at("path", -1)["reached_at"])
    paths = (per_user.select(F.col("path.step_name").alias("names"), hours.alias("hours"))
             .groupBy("names").agg(F.count(F.lit(1)).alias("users"), F.avg("hours").alias("avg_hours")))
    expected = F.array(*[F.lit(name) for _, name in step_list(steps)]).cast("array<string>")
    return paths.select(
        F.array_join("names", " > ").alias("path"), F.size("names").alias("steps"),
        (F.col("names") == F.slice(expected, F.lit(1), F.size("names"))).alias("in_order"), "users",
        safe_ratio("users", F.sum("users").over(Window.partitionBy())).alias("share"), "avg_hours")
