"""Scalar and ordered-aggregate column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

MICROS_PER_HOUR = 3.6e9


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _micros_of_day(ts: Column) -> Column:
    """Microseconds since local midnight, read from the timestamp's own fields."""
    return ((F.hour(ts).cast("long") * F.lit(3600) + F.minute(ts).cast("long") * F.lit(60))
            * F.lit(1_000_000)
            + (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long"))


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Signed wall-clock microseconds from ``start`` to ``end``, NULL when either is NULL.

    Computed from calendar fields (day difference plus time of day), so it
    never passes through a time zone: a zone-less timestamp inside a
    daylight-saving gap of the session's zone still counts exactly.
    """
    start, end = _col(start), _col(end)
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return days * F.lit(86_400_000_000) + _micros_of_day(end) - _micros_of_day(start)


def hours_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Signed, fractional wall-clock hours from ``start`` to ``end``, neither rounded nor clamped."""
    return micros_between(start, end) / F.lit(MICROS_PER_HOUR)


def parse_timestamp(c: ColumnLike, fmt: str | None = None) -> Column:
    """A zone-less timestamp from a string or date (``fmt`` as in Spark's datetime patterns)."""
    return F.to_timestamp_ntz(_col(c), F.lit(fmt)) if fmt else F.to_timestamp_ntz(_col(c))


def date_of(ts: ColumnLike) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def hour_of(ts: ColumnLike) -> Column:
    """Hour of day, 0-23, as an integer."""
    return F.hour(_col(ts)).cast("int")


def week_of(ts: ColumnLike) -> Column:
    """The Monday on or before the timestamp's date."""
    return F.trunc(F.to_date(_col(ts)), "week")


def month_of(ts: ColumnLike) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def year_of(ts: ColumnLike) -> Column:
    """Calendar year as an integer."""
    return F.year(_col(ts)).cast("int")


_FRAMES = {
    "raw": lambda c: c,
    "date": date_of,
    "week": week_of,
    "month": month_of,
    "year": year_of,
    "hour_of_day": hour_of,
}


def timeframes(ts: str, frames: tuple[str, ...]) -> list[Column]:
    """Expand a timestamp column into ``<name>_<frame>`` columns.

    Frames: raw, date, week (Monday start), month, year, hour_of_day.
    """
    return [_FRAMES[f](F.col(ts)).alias(f"{ts}_{f}") for f in frames]


def safe_ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """True division, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def equals_flag(c: ColumnLike, value) -> Column:
    """Exact, case-sensitive equality as a boolean; a NULL value gives false."""
    return _col(c).eqNullSafe(F.lit(value))


def present_flag(c: ColumnLike) -> Column:
    """True when the value is present."""
    return _col(c).isNotNull()


def clean_amount(c: ColumnLike = "amount_eur") -> Column:
    """A double amount with NaN turned into NULL."""
    c = _col(c).cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def money_sum(c: ColumnLike = "amount_eur") -> Column:
    """Aggregate: the sum of amounts (NaN skipped), NULL when there are none.

    A double sum: its last bits depend on the order rows are added, which
    display labels absorb by rounding to micro-euros first (see
    :func:`format_value`).
    """
    return F.sum(clean_amount(c))


def money_total(c: ColumnLike = "amount_eur") -> Column:
    """Aggregate: the sum of amounts as a double, 0.0 when there are none."""
    return F.coalesce(money_sum(c).cast("double"), F.lit(0.0))


def money_mean(c: ColumnLike = "amount_eur") -> Column:
    """Aggregate: mean of the amounts, NULL when there are none."""
    return F.avg(clean_amount(c))


def latest_value(value: ColumnLike, order: ColumnLike) -> Column:
    """Aggregate: the value of the row that sorts last on ``order``.

    Rows with a NULL value are skipped; a NULL ``order`` sorts after every
    time; ties go to the greatest value.  It is a plain ``max`` over a struct,
    so the result does not depend on row order or partitioning.
    """
    value, order = _col(value), _col(order)
    key = F.when(value.isNotNull(), F.struct(order.isNull().alias("o_null"),
                                             order.alias("o"), value.alias("v")))
    return F.max(key).getField("v")


def format_value(c: ColumnLike, style: str) -> Column:
    """Display label for a number; the number itself is not changed.

    Styles: ``eur_0`` ('€1,234', '-€5'), ``decimal_1`` ('1,234.6'),
    ``percent_1`` ('12.3%'), ``hours_1`` ('12.3h').  Rounding is half to even
    on the stored double, with comma thousands separators.
    """
    c = _col(c)
    if style == "eur_0":
        # Sums of doubles carry noise in their last bits that depends on row
        # order; rounding to six decimals first keeps a label stable when the
        # true value sits exactly on a rounding tie.  Other styles show no sums,
        # and a value just below a tie must round down.
        c = F.bround(c, 6)
    if style == "eur_0":
        text = F.format_number(c, 0)
        return F.when(text.startswith("-"), F.concat(F.lit("-€"), F.substring(text, 2, 1 << 20))) \
            .otherwise(F.concat(F.lit("€"), text))
    if style == "decimal_1":
        return F.format_number(c, 1)
    if style == "percent_1":
        return F.concat(F.format_number(c, 1), F.lit("%"))
    if style == "hours_1":
        return F.concat(F.format_number(c, 1), F.lit("h"))
    raise ValueError(f"unknown label style {style!r}")
