"""Reading raw tables and reading/writing the warehouse as Parquet."""

from __future__ import annotations

import csv
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onboardlens.operators.comparison import compare_rows
from onboardlens.schemas import CSV_KIND_OF_TABLE, RAW_SCHEMAS
from onboardlens.sources.csv_export import NO_TEXT, TIME_FORMAT, write_csv
from onboardlens.sources.store import table_exists

WAREHOUSE_TABLES = ("dim_users", "fct_transactions", "fct_funnel")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a raw table's fixed columns, in order, with their fixed types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name]])


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<data_dir>/<name>.parquet``.

    Columns are bound by name and get their fixed types; a file without one of
    them is an error.  The scan stays lazy, so later projections and filters are
    pushed into the Parquet reader.
    """
    stored = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if missing := [f.name for f in RAW_SCHEMAS[name] if f.name not in stored.columns]:
        raise ValueError(f"{name} lacks the columns {missing}")
    return conform(stored, name)


def read_raw_tables(spark: SparkSession, data_dir: str,
                    names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_raw_table(spark, data_dir, n) for n in names}


#: Under a warehouse folder: which versions were published, in order.
PUBLISHED = "_published"


def write_warehouse(tables: dict[str, DataFrame], out_dir: str,
                    partition_by: dict[str, list[str]] | None = None) -> None:
    """Write all tables as a new version of the warehouse, then publish it.

    Readers of ``out_dir`` see the earlier version until the last table is
    complete, and then all new tables at once.  A failed run publishes nothing.
    Earlier versions stay in their folders.  ``partition_by`` maps a table name
    to partition columns (for example
    ``{"fct_transactions": ["transaction_date"]}``), so that readers filtering on
    them skip whole folders.  Partition columns must exist in the table.
    """
    out_dir, version = out_dir.rstrip("/"), uuid.uuid4().hex
    for name, df in tables.items():
        writer = df.write
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(f"{out_dir}/{version}/{name}")
    spark = next(iter(tables.values())).sparkSession
    last = _published(spark, out_dir)
    (spark.createDataFrame([(last[0] + 1 if last else 1, version)], "number long, version string")
     .coalesce(1).write.mode("append").parquet(f"{out_dir}/{PUBLISHED}"))


def _published(spark: SparkSession, out_dir: str) -> tuple[int, str] | None:
    """Number and folder of the version that readers see."""
    if not table_exists(spark, f"{out_dir}/{PUBLISHED}"):
        return None
    last = spark.read.schema("number long, version string").parquet(f"{out_dir}/{PUBLISHED}").agg(
        F.max(F.struct("number", "version")).alias("last")).first().last
    return tuple(last)


def read_warehouse(spark: SparkSession, out_dir: str,
                   names: Iterable[str] = WAREHOUSE_TABLES) -> dict[str, DataFrame]:
    """The tables of the latest version that :func:`write_warehouse` published under ``out_dir``."""
    out_dir = out_dir.rstrip("/")
    last = _published(spark, out_dir)
    if last is None:
        raise FileNotFoundError(f"no warehouse was published under {out_dir}")
    return {n: spark.read.parquet(f"{out_dir}/{last[1]}/{n}") for n in names}


def register_tables(tables: dict[str, DataFrame]) -> None:
    """Make each table queryable by name from ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def _headers(spark: SparkSession, path: str) -> list[tuple[str, list[str]]]:
    """The distinct first lines of the files at ``path``, each with its files."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("start"),
                                         F.monotonically_increasing_id().alias("place"))
    firsts = (lines.where("start = 0").groupBy("file")
              .agg(F.min_by("value", "place").alias("header")))
    return [(r.header, r.files) for r in firsts.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()]


def read_raw_csv(spark: SparkSession, raw_dir: str,
                 names: Iterable[str] = ("app_users", "kyc_checks", "card_activations",
                                         "account_transactions", "funnel_events")
                 ) -> dict[str, DataFrame]:
    """Read headered raw CSV drops (``<raw_dir>/<kind>.csv`` or folders of them).

    Columns are bound by each file's own header: files are read in one scan
    for each distinct header, so they may order their columns differently.
    Times use ``yyyy-MM-dd HH:mm:ss`` with an optional fraction; an unquoted
    empty field is NULL.  A missing column or a malformed value fails the read.
    """
    out = {}
    for name in names:
        parts = []
        for header, files in _headers(spark, f"{raw_dir.rstrip('/')}/{CSV_KIND_OF_TABLE[name]}*"):
            columns = next(csv.reader([header.removeprefix("\ufeff")]))
            if missing := [f.name for f in RAW_SCHEMAS[name] if columns.count(f.name) != 1]:
                raise ValueError(f"{files[0]} must have each of the columns {missing} once")
            # Other columns may repeat or be empty, so all go by their place.
            places = {c: f"field_{i}" for i, c in enumerate(columns)}
            schema = ", ".join(f"field_{i} string" for i in range(len(columns)))
            text = (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").option("multiLine", True)
                    .option("escape", '"').option("nullValue", NO_TEXT).csv(files))
            cols = []
            for f in RAW_SCHEMAS[name]:
                c = F.col(places[f.name])
                if f.dataType.typeName() == "timestamp_ntz":
                    cols.append(F.to_timestamp_ntz(c, F.lit(TIME_FORMAT)).alias(f.name))
                else:
                    cols.append(c.cast(f.dataType).alias(f.name))
            parts.append(text.select(*cols))
        out[name] = reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], RAW_SCHEMAS[name])
    return out


def restore_raw_tables(spark: SparkSession, csv_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Restore the raw tables as ``<out_dir>/<table>.parquet`` from the CSV files under ``csv_dir`` alone.

    Files are read as by :func:`read_raw_csv`, so one without a needed column or
    with a value that does not fit its type fails the run.  Returns the stored tables.
    """
    restored = read_raw_csv(spark, csv_dir)
    for name, df in restored.items():
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}.parquet")
    return read_raw_tables(spark, out_dir, restored)


def restoration_report(original: dict[str, DataFrame], restored: dict[str, DataFrame]) -> DataFrame:
    """Per table: original and restored rows, and those without a counterpart on the other side."""
    return reduce(DataFrame.unionByName, [
        compare_rows(df, restored[name]).select(
            F.lit(name).alias("table_name"), F.col("left_rows").alias("original_rows"),
            F.col("right_rows").alias("restored_rows"), F.col("left_only_rows").alias("missing_rows"),
            F.col("right_only_rows").alias("extra_rows"))
        for name, df in original.items()])


def write_raw_csv(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write raw tables as headered CSV under ``<out_dir>/<kind>``."""
    for name, df in tables.items():
        write_csv(df, f"{out_dir.rstrip('/')}/{CSV_KIND_OF_TABLE[name]}")
