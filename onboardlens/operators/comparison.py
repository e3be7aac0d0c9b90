"""Comparing two versions of a table row by row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onboardlens.functions.columns import clean_amount

#: Buckets of row hashes that are compared by their sums.
BUCKETS = 1 << 14


def compare_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Match equal rows one to one, repeats included, and count the rest.

    One row: ``left_rows``, ``right_rows``, ``matched_rows``, ``left_only_rows``
    and ``right_only_rows``.  Rows are equal on all columns of ``left``, with
    NULLs equal and NaN taken as NULL.  Rows are first summed up by buckets of
    their hashes: where both sides have as many rows with the same sums of two
    64-bit hashes, they match.  Only rows of the other buckets are shuffled, a
    row repeated any number of times as one.
    """
    def sided(df: DataFrame, l_row: int, r_row: int) -> DataFrame:
        cols = [clean_amount(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
                for f in left.schema]
        return df.select(F.struct(*cols).alias("row"), F.lit(l_row).alias("l"), F.lit(r_row).alias("r"))

    # Hashes pass over NULLs, so the places of these are hashed as well.
    fields = [F.col("row")[f.name] for f in left.schema]
    fields += [f.isNull() for f in fields]
    both = sided(left, 1, 0).union(sided(right, 0, 1)).withColumns({"h0": F.xxhash64(*fields), "h1": F.xxhash64(F.lit(1), *fields)})
    both = both.withColumn("bucket", F.pmod("h0", F.lit(BUCKETS)))
    # Halves of 32 bits can be added up without overflow.
    halves = [half for h in ("h0", "h1") for half in (F.shiftrightunsigned(h, 32), F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)))]
    sums = both.groupBy("bucket").agg(F.sum("l").alias("l"), F.sum("r").alias("r"),
                                      *[F.sum(half * (F.col("l") - F.col("r"))).alias(f"d{i}") for i, half in enumerate(halves)])
    same = (F.col("l") == F.col("r")) & reduce(Column.__and__, [F.col(f"d{i}") == 0 for i in range(len(halves))])
    unlike = sums.where(~same).select("bucket")
    pairs = (both.join(F.broadcast(unlike), "bucket", "left_semi").groupBy("row").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
             .select("l", "r").union(sums.where(same).select("l", "r")))

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")
    matched = F.least("l", "r")
    return pairs.agg(total(F.col("l")).alias("left_rows"), total(F.col("r")).alias("right_rows"),
                     total(matched).alias("matched_rows"), total(F.col("l") - matched).alias("left_only_rows"),
                     total(F.col("r") - matched).alias("right_only_rows"))
