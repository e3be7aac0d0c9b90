"""Aggregation and reshaping building blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onboardlens.functions.columns import safe_ratio


def count_true(flag: Column | str) -> Column:
    """Rows where the flag is true; NULL adds nothing."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    return F.count_if(flag.eqNullSafe(F.lit(True)))


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Frequency of each non-NULL value (map-side combined, one shuffle)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def share_of_total(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "pct") -> DataFrame:
    """Add 100 × value ÷ the total of ``value`` (within ``by`` when given).

    The overall total is a scalar subquery, so no single-partition window is
    needed; per-group totals use a window partitioned by ``by``.
    """
    if by:
        total = F.sum(value).over(Window.partitionBy(*by))
    else:
        total = df.select(F.sum(value)).scalar()
    return df.withColumn(name, F.lit(100.0) * safe_ratio(F.col(value), total))


def share_of_first(df: DataFrame, value: str, order: str, by: Sequence[str] = (),
                   name: str = "pct_of_first") -> DataFrame:
    """Add 100 × value ÷ the value of the row with the smallest ``order``.

    The base is taken from the first row even when its value is NULL, in which
    case every share is NULL.
    """
    if by:
        first = F.min_by(F.col(value), F.col(order)).over(Window.partitionBy(*by))
    else:
        first = df.select(F.min_by(F.col(value), F.col(order))).scalar()
    return df.withColumn(name, F.lit(100.0) * safe_ratio(F.col(value), first))


def unpivot_metrics(df: DataFrame, labels: Sequence[tuple[int, str, str]],
                    order_name: str, label_name: str, value_name: str,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Turn metric columns of each row into ordered, labelled rows.

    ``labels`` holds (order, label, column) triples.
    """
    entries = F.array(*[
        F.struct(F.lit(o).cast("int").alias(order_name), F.lit(lbl).alias(label_name),
                 F.col(c).alias(value_name))
        for o, lbl, c in labels
    ])
    return df.select(*keep, F.inline(entries))


def pivot_counts(df: DataFrame, by: Sequence[str], col: str, values: Sequence[str],
                 names: Sequence[str], count_col: str = "n") -> DataFrame:
    """Long counts to wide: one zero-filled column per listed value.

    The pivot is a conditional sum in a single aggregate, so no extra job is
    needed to discover the values.
    """
    return df.groupBy(*by).agg(*[
        F.coalesce(F.sum(F.when(F.col(col) == F.lit(v), F.col(count_col))), F.lit(0)).cast("long")
        .alias(n)
        for v, n in zip(values, names)
    ])
