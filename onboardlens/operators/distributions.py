"""Distributions: histograms, exact and approximate quantiles, box-plot statistics, top-k.

Exact quantiles first collapse equal values into (value, count) pairs with a
map-side-combined aggregation, so repeated values from a very active account
cost nothing extra.  The pairs are then dealt over range partitions, and
running counts over these tell which one holds each target rank, so no task
ever has to hold a whole large group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onboardlens.session import checkpoint_root


def finite(col: str) -> Column:
    """True for a non-NULL, non-NaN value."""
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def value_weights(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (group, value) pairs with their row count ``w``.

    NULL and NaN values are kept as one NULL value per group, so a group whose
    values are all missing still appears; every statistic skips it.
    """
    v = F.col(value)
    clean = F.when(v.isNull() | F.isnan(v), F.lit(None).cast("double")).otherwise(v.cast("double"))
    return df.groupBy(*by, clean.alias(value)).agg(F.count(F.lit(1)).alias("w"))


def ranked_values(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (group, value, count ``w``) rows in order, with the ``part`` of the order they lie in.

    Parts are range partitions of about equal size, so a large group goes over
    several and no task holds it whole.  The rows are checkpointed: their parts
    must not move when a lost executor's work is repeated.
    """
    checkpoint_root(df.sparkSession)
    return (value_weights(df, value, by).repartitionByRange(*by, value)
            .withColumn("part", F.spark_partition_id()).checkpoint())


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                    by: Sequence[str] = (), ranked: DataFrame | None = None) -> DataFrame:
    """Linear-interpolation quantiles (position p × (n − 1)) and the count ``n``.

    Exact for groups of any size: the rows of each part of the order (see
    :func:`ranked_values`, whose result may be passed in as ``ranked``) are
    counted, running counts over the parts tell which one holds each target
    rank, and only these parts are ranked row by row.  A group whose values are
    all NULL or NaN has ``n`` 0 and NULL quantiles.
    """
    ranked = ranked_values(df, value, by) if ranked is None else ranked
    own = [F.col(c).alias(f"_{c}") for c in by]  # groups are joined null-safely
    counts = ranked.groupBy(*by, "part").agg(
        F.coalesce(F.sum(F.when(F.col(value).isNotNull(), F.col("w"))), F.lit(0)).cast("long").alias("m"))
    upto = F.sum("m").over(Window.partitionBy(*by).orderBy("part"))
    parts = counts.withColumns({"before": upto - F.col("m"), "n": F.sum("m").over(Window.partitionBy(*by))})

    # The two 0-based ranks to interpolate between, for each probability.
    targets = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - F.lit(1))
        low = F.floor(pos).cast("long")
        for side, rank in enumerate((low, F.least(low + F.lit(1), F.col("n") - F.lit(1)))):
            targets.append(F.struct(F.lit(i).alias("qi"), F.lit(side).alias("side"), rank.alias("rank"), (pos - low).alias("frac")))
    wanted = (parts.where("m > 0").select(*own, F.col("part").alias("_part"), "before", "m", F.inline(F.array(*targets)))
              .where((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("m"))))
    same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by], F.col("part") == F.col("_part"))
    within = F.sum("w").over(Window.partitionBy(*by, "part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    needed = wanted.select(*[f"_{c}" for c in by], "_part").distinct()
    held = (ranked.where(F.col(value).isNotNull()).join(needed, same, "left_semi").withColumn("upto", within))
    hit = (held.join(wanted, same).where((F.col("upto") - F.col("w") <= F.col("rank") - F.col("before"))
                                         & (F.col("rank") - F.col("before") < F.col("upto"))))

    def at(i: int, side: int, column: str) -> Column:
        return F.max(F.when((F.col("qi") == i) & (F.col("side") == side), F.col(column)))

    found = hit.groupBy(*by).agg(*[
        (at(i, 0, value) + at(i, 0, "frac") * (at(i, 1, value) - at(i, 0, value))).alias(name) for i, name in enumerate(names)])
    sizes = counts.groupBy(*by).agg(F.sum("m").alias("n"))
    if not by:
        return sizes.join(found, how="left")
    found = found.select(*own, *names)
    return (sizes.join(found, reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]), "left")
            .select(*by, "n", *names))


def top_k_values(df: DataFrame, col: str, k: int, count_name: str = "transactions") -> DataFrame:
    """The ``k`` most frequent non-NULL values with their row counts.

    Ties at the cut go to the smaller value in binary order.  The result has at
    most ``k`` rows, which is what makes it safe to broadcast.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.desc(count_name), F.asc(col)).limit(k)


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers and outlier counts per group (Tukey box plot).

    q1, median, q3 interpolate linearly.  ``whisker_low`` is the smallest value
    at or above q1 − 1.5 × IQR (q1 if that value lies above q1), and
    ``whisker_high`` the mirror image; values beyond the whiskers are outliers.
    Values are first reduced to distinct (group, value, count) rows; the
    quartiles of each group are joined back to those rows (one row per
    group, so the join is small) to find whiskers and outliers in one pass.
    """
    vw = ranked_values(df, value, by)
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"], by, ranked=vw)
    iqr = F.col("q3") - F.col("q1")
    fenced = q.withColumns({"_lo": F.col("q1") - F.lit(1.5) * iqr,
                            "_hi": F.col("q3") + F.lit(1.5) * iqr})
    v = F.col(value)
    # From the values to the small statistics, so that these are broadcast or a large group is split; groups
    # without a value come back with the second, small join.
    agg = (vw.join(fenced, list(by)).groupBy(*by).agg(
               F.min(F.when(v >= F.col("_lo"), v)).alias("_wl"),
               F.max(F.when(v <= F.col("_hi"), v)).alias("_wh"),
               F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("w"))).alias("_out")))
    return q.join(agg, list(by), "left").select(
        *by, "n", "q1", "median", "q3",
        F.when(F.col("_wl") <= F.col("q1"), F.col("_wl")).otherwise(F.col("q1")).alias("whisker_low"),
        F.when(F.col("_wh") >= F.col("q3"), F.col("_wh")).otherwise(F.col("q3")).alias("whisker_high"),
        F.when(F.col("n") > 0, F.coalesce(F.col("_out"), F.lit(0))).cast("long").alias("n_outliers"))


def histogram(spark: SparkSession, values: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bin counts over [min, max]; empty bins kept, last bin closed.

    A constant column spans value ± 0.5.  Distinct values are stored with their
    counts; the two bounds come first, as one row, and binning then needs no
    join.  Empty input gives no rows.
    """
    checkpoint_root(spark)
    vals = (value_weights(values.select(F.col(col).cast("double").alias("x")), "x")
            .where(F.col("x").isNotNull()).checkpoint())
    raw_lo, raw_hi = vals.agg(F.min("x"), F.max("x")).first()
    if raw_lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, users bigint")
    lo, hi = (raw_lo - 0.5, raw_hi + 0.5) if raw_lo == raw_hi else (raw_lo, raw_hi)
    width = (hi - lo) / bins
    lo_c, width_c = F.lit(lo), F.lit(width)

    def edge(i: Column) -> Column:
        return i * width_c + lo_c

    i0 = F.least(F.greatest(F.floor((F.col("x") - lo_c) / width_c), F.lit(0)), F.lit(bins - 1))
    i1 = F.when(F.col("x") < edge(i0), i0 - F.lit(1)).otherwise(i0)
    i2 = F.when((i1 < F.lit(bins - 1)) & (F.col("x") >= edge(i1 + F.lit(1))), i1 + F.lit(1)) \
        .otherwise(i1)
    counts = vals.groupBy(i2.cast("int").alias("bin")).agg(F.sum("w").alias("users"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    edge(F.col("bin")).alias("lower"),
                    F.when(F.col("bin") == F.lit(bins - 1), F.lit(hi))
                    .otherwise(edge(F.col("bin") + F.lit(1))).alias("upper"),
                    F.coalesce("users", F.lit(0)).cast("long").alias("users")))
