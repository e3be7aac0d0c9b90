"""Export raw tables as headered CSV that reads back to the same rows.

Fields: NULL and NaN are empty; timestamps ``yyyy-MM-dd HH:mm:ss``, with the
fraction of the second if there is one; integers
plain digits; doubles the shortest plain decimal that reads back to the same
value (at least one digit after the point, never an exponent); text as
stored, quoted with doubled inner quotes only when it is empty or holds a
comma, quote, carriage return or line feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for NULL where the reader wants a text for it: no field holds it, so only unquoted empty fields are NULL.
NO_TEXT = "\x00\x00"
#: How times are read; they are written without trailing zeros.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def plain_double(c: Column) -> Column:
    """Shortest round-tripping decimal of a double, written without exponent."""
    s = c.cast("string")
    neg = s.startswith("-")
    body = F.regexp_replace(s, "^-", "")
    mantissa = F.split(body, "E").getItem(0)
    exponent = F.split(body, "E").getItem(1).cast("int")
    digits = F.regexp_replace(mantissa, r"\.", "")
    point = F.instr(mantissa, ".") - F.lit(1) + exponent
    n = F.length(digits)
    expanded = (F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
                .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
                .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                                    F.substring(digits, point + F.lit(1), n))))
    # Drop zeros the shift left at the end, keeping one digit after the point.
    trimmed = F.regexp_replace(F.regexp_replace(expanded, r"0+$", ""), r"\.$", ".0")
    trimmed = F.regexp_replace(trimmed, r"^0+(\d)", "$1")
    plain = F.when(body.contains("E"), F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")),
                                                  trimmed)).otherwise(s)
    return F.when(c.isNull() | F.isnan(c), F.lit("")).otherwise(plain)


def quote_text(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("")).when(
        (c == "") | c.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    ).otherwise(c)


def csv_field(c: Column, dtype: T.DataType) -> Column:
    """The CSV text of one value."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.coalesce(F.regexp_replace(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), r"\.?0+$", ""), F.lit(""))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return plain_double(c.cast("double"))
    if isinstance(dtype, T.StringType):
        return quote_text(c)
    return F.coalesce(c.cast("string"), F.lit(""))


def csv_line(df: DataFrame) -> Column:
    """One CSV data line per row, fields in column order."""
    return F.concat_ws(",", *[csv_field(F.col(f.name), f.dataType) for f in df.schema.fields])


def csv_lines(df: DataFrame, table_name: str) -> DataFrame:
    """The header line and one line per row, as ``(table_name, line)``; repeats kept."""
    header = df.sparkSession.createDataFrame([(table_name, ",".join(df.columns))],
                                             "table_name string, line string")
    return header.unionByName(df.select(F.lit(table_name).alias("table_name"),
                                        csv_line(df).alias("line")))


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace ``path`` with headered CSV files, each starting with the header.

    Rows are written where they are, one file for each partition with rows, or
    are dealt to ``files`` partitions first.  The header goes before the first
    line of a partition, so nothing is sorted, and one more file has the header
    alone, so that a table without rows has it too.  Read the table back with
    ``header`` set.
    """
    if files:
        df = df.repartition(files)
    header = ",".join(df.columns)
    opens = F.monotonically_increasing_id() % F.lit(1 << 33) == 0  # ids count from a multiple of 2**33 in each partition
    lines = df.select(F.concat(F.when(opens, F.lit(f"{header}\n")).otherwise(F.lit("")), csv_line(df)).alias("value"))
    (df.sparkSession.range(0, 1, 1, 1).select(F.lit(header).alias("value")).union(lines)
     .write.mode("overwrite").option("lineSep", "\n").option("maxRecordsPerFile", 0).text(path))


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read a table written by :func:`write_csv`, binding columns by header name."""
    return (spark.read.option("header", True).option("recursiveFileLookup", True)
            .option("multiLine", True).option("escape", '"').option("enforceSchema", False)
            .option("nullValue", NO_TEXT).option("timestampNTZFormat", TIME_FORMAT).schema(schema).csv(path))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
