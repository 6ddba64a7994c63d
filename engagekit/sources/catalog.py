"""Tables by catalog name: sources that others keep there, and models published for them.

A published table's files lie in a fresh folder for each run.  The catalog name
is pointed at them only when they are complete and keep their constraints, so
readers of the earlier version are not disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from engagekit.settings import new_output_dir
from engagekit.sources.tables import publish_table


def quoted(*names: str) -> str:
    return ".".join(f"`{name.replace('`', '``')}`" for name in names)


def point_to(spark: SparkSession, database: str, table: str, path: str, schema: T.StructType,
             partition_by: list[str] | None = None) -> DataFrame:
    """Let a catalog name stand for the Parquet files at `path`, instead of what it stood for before."""
    name, place = quoted(database, table), path.replace("\\", "\\\\").replace("'", "\\'")
    columns = ", ".join(f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema)
    parts = f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})" if partition_by else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    # The files of a dropped table with a location of its own stay.
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{parts} LOCATION '{place}'")
    if partition_by and spark.conf.get("spark.sql.hive.manageFilesourcePartitions", "true") == "true":
        # The catalog keeps a list of partitions, which is empty at first.
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def publish_to(database: str, table: str, df: DataFrame, partition_by: list[str] | None = None,
               key: list[str] | None = None, not_null: list[str] | None = None, null_safe_key: bool = False) -> DataFrame:
    """Write `df`, check it, and let the catalog name stand for it; return the table as read from the catalog."""
    path = new_output_dir(df.sparkSession, table)
    publish_table(df, path, partition_by, key, not_null, null_safe_key)
    return point_to(df.sparkSession, database, table, path, df.schema, partition_by)
