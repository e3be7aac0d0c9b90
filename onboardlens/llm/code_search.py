"""Exact nearest neighbours of binary codes under the Hamming distance.

A vector's code has one bit for the sign of each dimension.  Codes are indexed
by each of their 16-bit segments.  A query looks up its own segments first,
then all segment values one bit away, two bits away and so on.  When every
segment has been searched up to ``r`` bits, no code within ``segments * (r + 1)
- 1`` bits can be missing, so a query ends as soon as its k-th neighbour lies
within that distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onboardlens.llm.tables import stored

SEGMENT_BITS = 16


def _segments(vector: str) -> Column:
    """The sign bits of a vector, 16 in each number; the last number may have fewer."""
    return F.expr(f"transform(sequence(0, cast(ceil(size({vector}) / {SEGMENT_BITS}) as int) - 1), s -> aggregate("
                  f"transform(slice({vector}, s * {SEGMENT_BITS} + 1, {SEGMENT_BITS}), (x, i) -> if(x > 0, shiftleft(1, i), 0)), "
                  f"0, (a, b) -> a | b))")


def _distance(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, d: s + d)


def nearest_codes(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Rows (query_id, rank, vec_id, distance): the k nearest other vectors of each query.

    ``vectors`` and ``queries`` have vec_id and embedding, all of one length.
    Equal distances go to the smaller vec_id.  A query has fewer rows if there
    are fewer than k other vectors.  Rows with a null id or a null or empty
    embedding take no part; a null dimension counts as not positive.  Repeated
    ids count once, with the first of their codes.  Other columns are ignored.
    """
    def coded(rows: DataFrame) -> DataFrame:
        return (rows.where("vec_id is not null and size(embedding) > 0")
                .groupBy("vec_id").agg(F.min(_segments("embedding")).alias("code")))

    # Vectors of equal code act as one: k + 1 ids are enough, as one of them may be the query itself.
    order = Window.partitionBy("code").orderBy("vec_id")
    codes = stored(coded(vectors).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
                   .groupBy("code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "codes")
    index = stored(codes.select("code", "ids", F.posexplode("code").alias("segment", "value")), "code-segments")
    total = codes.agg(F.sum(F.size("ids"))).first()[0] or 0
    # A query that is itself in the table has one other vector less.
    own = codes.select(F.explode("ids").alias("query_id"), F.lit(1).alias("own"))
    open_queries = stored(coded(queries).select(F.col("vec_id").alias("query_id"), F.col("code").alias("asked"))
                          .join(own, "query_id", "left")
                          .select("query_id", "asked", (F.lit(total) - F.coalesce("own", F.lit(0))).alias("others")), "code-queries")
    segments = open_queries.agg(F.max(F.size("asked"))).first()[0] or 0

    kind = "query_id long, vec_id long, distance int"
    spark = vectors.sparkSession
    found, done = spark.createDataFrame([], kind), spark.createDataFrame([], kind)
    nearest = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    for radius in range(SEGMENT_BITS + 1):
        flips = spark.range(1 << SEGMENT_BITS).where(F.bit_count("id") == radius).select(
            F.col("id").cast("int").alias("flip"), F.lit(radius).alias("radius"))
        probes = (open_queries.select("query_id", "asked", F.posexplode("asked").alias("segment", "own"))
                  .withColumn("radius", F.lit(radius)).join(F.broadcast(flips), "radius")  # 65,536 rows at most
                  .select("query_id", "asked", "segment", F.col("own").bitwiseXOR(F.col("flip")).alias("value")))
        fresh = (probes.join(index, ["segment", "value"])
                 .select("query_id", _distance("asked", "code").alias("distance"), F.explode("ids").alias("vec_id"))
                 .where("vec_id != query_id").select("query_id", "vec_id", "distance"))
        found = stored(found.union(fresh).distinct().withColumn("rank", F.row_number().over(nearest))
                       .where(F.col("rank") <= k).drop("rank"), "code-neighbours")
        covered = segments * (radius + 1) - 1
        ready = (found.groupBy("query_id").agg(F.count("*").alias("n"), F.max("distance").alias("far"))
                 .join(open_queries.select("query_id", "others"), "query_id")
                 .where((F.col("n") >= F.least("others", F.lit(k))) & (F.col("far") <= covered)).select("query_id"))
        ready = stored(ready, "code-ready")
        done = done.union(found.join(ready, "query_id", "left_semi"))
        found = found.join(ready, "query_id", "left_anti")
        open_queries = open_queries.join(ready, "query_id", "left_anti")
        if open_queries.isEmpty():
            break
    return (done.union(found).withColumn("rank", F.row_number().over(nearest))
            .select("query_id", "rank", "vec_id", "distance"))
