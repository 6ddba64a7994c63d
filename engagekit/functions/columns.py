"""Column expressions shared by the operators.

All are built from Spark's own functions so they stay inside whole-stage
code generation.  Ratios that are published with two decimals are
rounded with integer arithmetic, so the result does not depend on how an
engine rounds binary floating point.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for "never active" in engagement tables.
NEVER_ACTIVE_DATE = date(9999, 12, 31)
# Recency reported for a month without activity.
IDLE_RECENCY_DAYS = 999


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(c) -> Column:
    """'yyyy-MM' label of a date or timestamp."""
    return F.date_format(col_(c), "yyyy-MM")


def day_label(c) -> Column:
    """'yyyy-MM-dd' label of a date."""
    return F.date_format(col_(c), "yyyy-MM-dd")


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col_(c)), "month")


def surrogate_key(*parts) -> Column:
    """MD5 hex of the parts joined with no separator; NULL if any part is NULL."""
    return F.md5(F.concat(*[col_(p).cast("string") for p in parts]))


def whole_number(c) -> Column:
    """Round to a whole number, halves away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(col_(c), 0).cast("long")


def half_up_ratio(num, den, scale: int = 2, precision: int = 16) -> Column:
    """num / den rounded half away from zero to `scale` decimals, as a decimal.

    Computed on integers: |num| * 10^scale * 2 + |den|, integer-divided by
    2 * |den|, then signed.  NULL when den is 0 or NULL.
    """
    n = col_(num).cast("long")
    d = col_(den).cast("long")
    factor = 10 ** scale
    mag = int_div(F.abs(n) * F.lit(2 * factor) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -mag).otherwise(mag)
    value = (signed.cast(f"decimal(38,0)") / F.lit(factor)).cast(f"decimal({precision},{scale})")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast(f"decimal({precision},{scale})")).otherwise(value)


def int_div(a, b) -> Column:
    """Integer quotient of two non-negative whole numbers, exact."""
    a, b = col_(a).cast("long"), col_(b).cast("long")
    return ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")


def round_decimal(c, scale: int = 2, precision: int = 16) -> Column:
    """Round a decimal half away from zero and publish it as decimal(precision, scale)."""
    return F.round(col_(c), scale).cast(f"decimal({precision},{scale})")


def exact_mean(sum_col, count_col) -> Column:
    """Unrounded mean as a high-precision decimal; NULL when the count is 0."""
    return F.try_divide(col_(sum_col).cast("decimal(20,0)"), col_(count_col).cast("decimal(20,0)"))


def ntz(value: datetime) -> Column:
    """A timestamp-without-zone literal, independent of the session and machine time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def epoch_micros(c) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without zone.

    Built from the wall-clock fields alone (day number, hour, minute,
    fractional second), so no session time zone is ever applied; a zone
    with daylight saving would otherwise shift times inside its gap.
    """
    t = col_(c).cast("timestamp_ntz")
    days = F.datediff(F.to_date(t), F.lit(date(1970, 1, 1))).cast("long")
    seconds = F.extract(F.lit("SECOND"), t)
    return (days * F.lit(86_400_000_000) + F.hour(t).cast("long") * F.lit(3_600_000_000)
            + F.minute(t).cast("long") * F.lit(60_000_000) + (seconds * 1_000_000).cast("long"))


def hour_start(c) -> Column:
    """The start of the hour of a timestamp without zone, as a timestamp without zone."""
    t = col_(c).cast("timestamp_ntz")
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def day_of_micros(c) -> Column:
    """The calendar day of a count of microseconds since 1970-01-01 00:00."""
    return F.date_add(F.lit(date(1970, 1, 1)), F.floor(col_(c) / F.lit(86_400_000_000)).cast("int"))


def audit_stamp(run_ts: datetime) -> Column:
    """The `_updated_at` column: the run time without time zone."""
    return ntz(run_ts)


def trend(current, prior) -> Column:
    """'upward', 'downward' or 'flat' against the prior value; NULL if current is NULL."""
    cur, pri = col_(current), col_(prior)
    return (F.when(cur > pri, "upward")
            .when(cur < pri, "downward")
            .when(cur == pri, "flat"))


def null_safe_join_condition(left, right, cols) -> Column:
    cond = None
    for c in cols:
        piece = left[c].eqNullSafe(right[c])
        cond = piece if cond is None else cond & piece
    return cond
