"""Publishing tables: constraint checks, partitioned Parquet writes and merges.

`publish_table` writes a table beside its place, checks its key and
not-null constraints there, and puts it in place only if they hold.  Tables are
written as Parquet partitioned by month so later reads prune to the
months they need.  `overwrite_partitions` replaces only the partitions
present in a DataFrame (dynamic partition overwrite), which is how
incremental jobs restate the months that received late rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class ConstraintError(ValueError):
    """A table violates its key or not-null constraints."""


def constraint_violations(df: DataFrame, key: list[str] | None, not_null: list[str] | None,
                          null_safe_key: bool = False) -> dict:
    """Counts of key duplicates (rows whose non-NULL key repeats, plus NULL keys) and NULLs.

    With `null_safe_key`, NULL key parts compare equal and are not
    violations by themselves.

    One shuffle on the key: per-key row counts and NULL counts are
    aggregated together, then summed.
    """
    key = key or []
    not_null = not_null or []
    if key:
        null_key = None
        for k in key:
            null_key = F.col(k).isNull() if null_key is None else (null_key | F.col(k).isNull())
        if null_safe_key:
            null_key = F.lit(False)
        per_key = df.groupBy(*key).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(not_null)])
        total = per_key.agg(
            F.sum(F.when(null_key | (F.col("_n") > 1), F.col("_n")).otherwise(0)).alias("_dup"),
            *[F.sum(f"_null_{i}").alias(f"_null_{i}") for i in range(len(not_null))]).first()
    else:
        total = df.agg(F.lit(0).alias("_dup"),
                       *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}")
                         for i, c in enumerate(not_null)]).first()
    out = {"primary_key": int(total["_dup"] or 0)}
    for i, c in enumerate(not_null):
        out[f"not_null:{c}"] = int(total[f"_null_{i}"] or 0)
    return out


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  key: list[str] | None = None, not_null: list[str] | None = None,
                  null_safe_key: bool = False) -> DataFrame:
    """Write `df` as Parquet at `path` if it keeps its constraints; return the written table.

    The rows go to a folder beside `path` first, and NULLs are counted on the
    way.  Then only the key columns are read again to find repeated keys.  A
    violation leaves an older table at `path` as it is.
    """
    spark = df.sparkSession
    if not key and not not_null:
        _write(df, path, partition_by)
        return spark.read.parquet(path)
    beside = f"{path.rstrip('/')}_pending-{uuid.uuid4().hex[:12]}"
    nulls = Observation()
    counted = df.observe(nulls, *[F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in not_null]) if not_null else df
    try:
        _write(counted, beside, partition_by)
        violations = dict(nulls.get) if not_null else {}
        written = spark.read.schema(df.schema).parquet(beside)
        if key:
            violations |= constraint_violations(written.select(*key), key, None, null_safe_key)
        failed = {k: v for k, v in violations.items() if v}
        if failed:
            raise ConstraintError(f"not written, constraints violated: {failed}")
        if table_exists(spark, path):
            _write(written, path, partition_by)
        else:
            _rename(spark, beside, path)
    finally:
        remove_own(spark, beside)
    return spark.read.parquet(path)


def _write(df: DataFrame, path: str, partition_by: list[str] | None) -> None:
    writer = df.write.mode("overwrite")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def _rename(spark: SparkSession, source: str, target: str) -> None:
    files, where = _file_system(spark, target)
    files.mkdirs(where.getParent())
    if not files.rename(spark._jvm.org.apache.hadoop.fs.Path(source), where):
        raise OSError(f"could not move the written table to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has made, if it is still there."""
    files, where = _file_system(spark, path)
    files.delete(where, True)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written at `path`, on any file system; other errors are raised."""
    files, where = _file_system(spark, path)
    return files.exists(where)


def merge_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions of `path` that occur in `df`, in a way that a stop can't spoil.

    The new partitions are written beside the table and noted in a journal
    before the table is touched.  If the job stops halfway, `finish_merge`
    puts them in place from there.
    """
    spark = df.sparkSession
    number = _last_merge(spark, path)[0] + 1
    pending = f"{path}_pending/{number}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(pending)
    _note_merge(spark, path, number, pending)
    overwrite_partitions(spark.read.parquet(pending), path, partition_by)
    _note_merge(spark, path, number + 1, None)


def finish_merge(spark: SparkSession, path: str, partition_by: list[str]) -> None:
    """Complete a merge into `path` that was stopped; call it before reading the table to change it."""
    number, pending = _last_merge(spark, path)
    if pending:
        overwrite_partitions(spark.read.parquet(pending), path, partition_by)
        _note_merge(spark, path, number + 1, None)


def _last_merge(spark: SparkSession, path: str) -> tuple[int, str | None]:
    journal = f"{path}_journal"
    if not table_exists(spark, journal):
        return 0, None
    last = spark.read.schema("number long, pending string").json(journal).orderBy(F.desc("number")).first()
    return (last["number"], last["pending"]) if last else (0, None)


def _note_merge(spark: SparkSession, path: str, number: int, pending: str | None) -> None:
    (spark.createDataFrame([(number, pending)], "number long, pending string").coalesce(1)
     .write.mode("append").json(f"{path}_journal"))


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of `path` that occur in `df` (dynamic overwrite of this write only)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def expose(df: DataFrame, alias: str) -> DataFrame:
    """Make a published table queryable by its alias in this session (a temporary view)."""
    df.createOrReplaceTempView(alias)
    return df
