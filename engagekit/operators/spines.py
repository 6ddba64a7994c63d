"""Gap-free period spines and the calendar.

A spine gives an entity one row per period from its first period up to
the reporting date.  It is built with `explode(sequence(...))` on the
entity's own row, so it needs neither a shuffle nor a range join (a
range join would plan as a nested loop).  Rows with no first period, or
a first period after the reporting date, yield nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.columns import audit_stamp, month_label


def month_spine(df: DataFrame, first_month_col: str, start: date | None, as_of: date,
                out_col: str = "month") -> DataFrame:
    """One row per input row and month, from its first month (clamped to `start`) to `as_of`'s month."""
    last = F.lit(as_of.replace(day=1))
    first = F.trunc(F.col(first_month_col), "month")
    if start is not None:
        first = F.greatest(first, F.lit(start.replace(day=1)))
    return (df.filter(F.col(first_month_col).isNotNull() & (first <= last))
            .withColumn(out_col, F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))))


def day_spine(df: DataFrame, first_day_col: str, as_of: date, out_col: str = "day") -> DataFrame:
    """One row per input row and day, from its first day to `as_of`."""
    last = F.lit(as_of)
    first = F.col(first_day_col)
    return (df.filter(first.isNotNull() & (first <= last))
            .withColumn(out_col, F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY")))))


def calendar(spark: SparkSession, start: date, as_of: date, years_ahead: int = 50,
             run_ts=None) -> DataFrame:
    """The day calendar from `start` to `as_of` plus `years_ahead` years, inclusive.

    Generated with `spark.range`, so it is a distributed scan of a
    bounded number of days rather than a recursive query.
    """
    end = date(as_of.year + years_ahead, as_of.month, min(as_of.day, 28)) if (as_of.month, as_of.day) == (2, 29) \
        else date(as_of.year + years_ahead, as_of.month, as_of.day)
    n_days = (end - start).days + 1
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    df = spark.range(n_days).select(day.alias("calendar_date"))
    out = df.select(
        F.md5(F.col("calendar_date").cast("string")).alias("core_calendar_id"),
        "calendar_date",
        month_label("calendar_date").alias("year_month"),
        F.trunc("calendar_date", "month").alias("month_start"),
        F.last_day("calendar_date").alias("month_end"),
        F.concat(F.year("calendar_date").cast("string"), F.lit("-q"),
                 F.quarter("calendar_date").cast("string")).alias("year_quarter"),
        F.weekofyear("calendar_date").cast("long").alias("week_number"),
        F.year("calendar_date").cast("long").alias("calendar_year"),
    )
    if run_ts is not None:
        out = out.withColumn("_updated_at", audit_stamp(run_ts))
    return out


def reporting_months(spark: SparkSession, start: date, as_of: date) -> DataFrame:
    """Distinct months from `start` through the month of `as_of`, with their start and end."""
    first, last = start.replace(day=1), as_of.replace(day=1)
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return months.select(month_label("month_start").alias("year_month"), "month_start",
                         F.last_day("month_start").alias("month_end"))
