"""Data-quality checks as Spark jobs that return small report DataFrames.

Every check reads its table once: NULL counts of all columns come from a
single aggregation, duplicate keys from one grouping on the key, accepted
values from one grouping on the value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import epoch_micros, ntz

US = 1_000_000


def null_counts(table_name: str, df: DataFrame) -> DataFrame:
    """One row per column: NULL count and row count (NaN and blank strings are not NULL)."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                      for i, c in enumerate(df.columns)])
    return (agg.select(F.col("_rows").alias("row_count"), F.explode(pairs).alias("p"))
            .select(F.lit(table_name).alias("table_name"), "p.column_name",
                    F.col("p.null_count").cast("long").alias("null_count"),
                    F.col("row_count").cast("long")))


def duplicate_keys(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values occurring in two or more rows, with their row counts."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"),
                    F.col(key).cast("string").alias("key_value"), "occurrences"))


def accepted_value_violations(table_name: str, df: DataFrame, column: str,
                              values: list[str]) -> DataFrame:
    """Values outside the accepted list (exact comparison; NULL passes) with their counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "occurrences"))


def key_constraint_violations(table_name: str, df: DataFrame, key: str,
                              not_null: list[str]) -> DataFrame:
    """Primary-key and not-null violations of one table, zero-violation rows included.

    Primary key: rows whose non-NULL key repeats plus rows with a NULL key.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(not_null)])
    tot = per_key.agg(
        F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(0)).alias("_pk"),
        *[F.sum(f"_z{i}").alias(f"_z{i}") for i in range(len(not_null))])
    items = [F.struct(F.lit("primary_key").alias("constraint_kind"), F.lit(key).alias("column_name"),
                      F.col("_pk").alias("violations"))]
    items += [F.struct(F.lit("not_null").alias("constraint_kind"), F.lit(c).alias("column_name"),
                       F.col(f"_z{i}").alias("violations")) for i, c in enumerate(not_null)]
    return (tot.select(F.explode(F.array(*items)).alias("v"))
            .select(F.lit(table_name).alias("table_name"), "v.constraint_kind", "v.column_name",
                    F.coalesce(F.col("v.violations"), F.lit(0)).cast("long").alias("violations")))


def source_freshness(table_name: str, df: DataFrame, ts_col: str, check_time: datetime,
                     max_age_hours: float = 24.0) -> DataFrame:
    """Age of the newest value at or before the check time, rows dated after it, and a status."""
    ts = F.col(ts_col)
    check = ntz(check_time)
    g = df.agg(F.max(F.when(ts <= check, ts)).alias("newest_at"),
               F.count_if(ts > check).alias("future_rows"))
    age = (epoch_micros(check) - epoch_micros("newest_at")) / F.lit(3600.0 * US)
    return g.select(F.lit(table_name).alias("table_name"), F.col("newest_at").cast("timestamp_ntz"),
                    F.col("future_rows").cast("long"), age.alias("age_hours"),
                    F.when(age <= max_age_hours, "fresh").otherwise("stale").alias("status"))
