"""Intermediate tables kept in the session's shared folder, so a lost executor cannot take them along."""

from __future__ import annotations

from pyspark.sql import DataFrame

from onboardlens.session import work_dir


#: Whether Spark deletes what a query shuffled at its end; else it does when the driver collects garbage.
_DROP_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows once under the shared checkpoint folder and read them from there.

    What was shuffled to make them is deleted as soon as they are written, so
    that a job of several steps needs disk for one step at a time.
    """
    spark, path = rows.sparkSession, work_dir(rows.sparkSession, name)
    before = spark.conf.get(_DROP_SHUFFLED)
    spark.conf.set(_DROP_SHUFFLED, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLED, before)
    return spark.read.schema(rows.schema).parquet(path)
