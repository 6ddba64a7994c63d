"""Raw schema drift check, run before staging.

Compares the columns and types stored in each raw table's files with the
declared raw schema.  The comparison reads only file footers (schema
metadata), never rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from engagekit.sources.raw import RAW_SCHEMAS, read_as_delivered


class SchemaDriftError(ValueError):
    """A raw table's columns or types differ from its declared schema."""


def type_name(t: T.DataType) -> str:
    """Lower-case Spark type name; timestamps with or without zone are both 'timestamp'."""
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(t, T.DecimalType):
        return t.simpleString()
    return t.typeName()


def compare_schema(table: str, actual: T.StructType, declared: T.StructType) -> list[tuple]:
    exp = {f.name: type_name(f.dataType) for f in declared.fields}
    act = {f.name: type_name(f.dataType) for f in actual.fields}
    rows = []
    for name in list(exp) + [c for c in act if c not in exp]:
        e, a = exp.get(name), act.get(name)
        status = ("missing" if a is None else "extra" if e is None
                  else "ok" if a == e else "type_mismatch")
        rows.append((table, name, e, a, status))
    return rows


def stored_schemas(spark: SparkSession, files: list[str]) -> list[tuple[str, T.StructType]]:
    """The different schemas stored in Parquet files, each with the first file that has it.

    One Spark job reads the files' footers in its tasks.  Files that only
    Spark's own readers can open are read one by one from the driver.
    """
    if not files:
        return []
    listed = spark.createDataFrame([(file,) for file in files], "file string")
    # A footer takes one or two small reads, so a task handles many of them.
    tasks = max(1, min(len(files), max(spark.sparkContext.defaultParallelism, len(files) // 1000)))
    read = listed.repartition(tasks).mapInArrow(_read_footers, "file string, stored string")
    found = {row["stored"]: row["file"] for row in read.groupBy("stored").agg(F.min("file").alias("file")).collect()}
    schemas = [(file, T.StructType.fromJson(json.loads(stored))) for stored, file in found.items() if stored]
    if None in found:
        schemas += [(row["file"], spark.read.parquet(row["file"]).schema)
                    for row in read.where("stored is null").select("file").toLocalIterator()]
    return sorted(schemas, key=lambda pair: pair[0])


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stored = []
        for file in batch.column("file").to_pylist():
            try:
                # Local files may be listed with one slash, which the reader doesn't take for a location.
                files, path = FileSystem.from_uri(re.sub("^file:/+", "file:///", file))
            except (pa.ArrowInvalid, OSError):
                stored.append(None)
                continue
            with files.open_input_file(path) as opened:
                stored.append(from_arrow_schema(pq.read_schema(opened), prefer_timestamp_ntz=True).json())
        yield pa.record_batch({"file": batch.column("file"), "stored": pa.array(stored, pa.string())})


def compare_files(spark: SparkSession, table: str, files: list[str], declared: T.StructType) -> list[tuple]:
    """Compare every file's own schema; a column's first deviation in any file counts for the table."""
    found: dict[str, tuple] = {}
    for _, schema in stored_schemas(spark, files):
        for row in compare_schema(table, schema, declared):
            if row[1] not in found or found[row[1]][4] == "ok":
                found[row[1]] = row
    return list(found.values())


RAW_SCHEMA_REPORT = ("table_name string, column_name string, expected_type string, "
                     "actual_type string, status string")


def raw_schema_check(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    """One row per declared or delivered column of each raw table with its status."""
    rows = []
    for t in tables or list(RAW_SCHEMAS):
        rows += compare_files(spark, t, read_as_delivered(spark, data_dir, t).inputFiles(), RAW_SCHEMAS[t])
    return spark.createDataFrame(rows, RAW_SCHEMA_REPORT)


def assert_raw_schema(spark: SparkSession, data_dir: str, table: str) -> None:
    """Stop staging when a raw table drifted from its declared schema."""
    bad = [r for r in compare_files(spark, table, read_as_delivered(spark, data_dir, table).inputFiles(),
                                    RAW_SCHEMAS[table]) if r[4] != "ok"]
    if bad:
        raise SchemaDriftError(f"{table}: {bad}")
