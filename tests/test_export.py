"""CSV export: exact round trip and line format."""

import pytest
from pyspark.sql import functions as F

from onboardlens.schemas import RAW_TABLES
from onboardlens.sources import csv_export
from onboardlens.sources.tables import read_raw_table
from tests.conftest import data_dir, rows_equal


def _without_nan(df):
    return df.select([F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


@pytest.mark.parametrize("table", RAW_TABLES)
def test_round_trip(spark, tmp_path, table):
    df = read_raw_table(spark, data_dir("odd"), table)
    out = str(tmp_path / table)
    csv_export.write_csv(df, out, files=3)
    back = csv_export.read_csv(spark, out, df.schema)
    rows_equal(back.collect(), _without_nan(df).collect(), rel=0, abs_=0)


def test_field_format(spark):
    df = spark.createDataFrame(
        [(1.0e10, 'a,b', 1), (1.5e-5, 'q"x', 2), (float("nan"), None, None), (-2.5e21, "x\ny", 5),
         (0.1, " plain ", 6)], "d double, s string, i long")
    # Times keep their fraction without trailing zeros, and an empty text differs from NULL.
    times = spark.sql("select '' s, timestamp_ntz'2024-01-01 10:00:00' a, timestamp_ntz'2024-01-01 10:00:10.50' b")
    assert [r.line for r in csv_export.csv_lines(times, "t").collect()][1] == '"",2024-01-01 10:00:00,2024-01-01 10:00:10.5'
    got = [r.line for r in csv_export.csv_lines(df, "t").collect()]
    assert got == ["d,s,i", '10000000000.0,"a,b",1', '0.000015,"q""x",2', ",,",
                   '-2500000000000000000000.0,"x\ny",5', "0.1, plain ,6"]


@pytest.mark.parametrize("rows", [0, 50])
def test_rows_are_written_where_they_are(spark, tmp_path, rows):
    out = str(tmp_path / "t")
    df = spark.range(0, rows, 1, 4).where("id % 50 < 30").select("id", F.lit("a,b").alias("s"))
    spark.sparkContext.setJobGroup(out, "export")
    csv_export.write_csv(df, out)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    assert [len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup(out)] == [1]
    files = [f.read_text().splitlines() for f in tmp_path.glob("t/part-*")]
    assert files and all(f[0] == "id,s" and "id,s" not in f[1:] for f in files)
    assert sorted(line for f in files for line in f[1:]) == sorted(f'{i},"a,b"' for i in range(min(rows, 30)))
