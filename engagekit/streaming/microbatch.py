"""Structured Streaming plumbing shared by the stream jobs.

Telemetry arrives as Parquet files in a landing folder, in delivery
order.  A job reads the folder with `readStream` and the declared raw
schema, and handles each micro-batch in `foreachBatch`:

* Outputs are written into a `batch_id=<n>` partition with dynamic
  partition overwrite, so a batch replayed after a restart replaces its
  own output instead of adding to it.  Together with the query's
  checkpoint this gives exactly-once results.
* State that must span batches (session ids already emitted, users
  already counted for a day) is the job's own output of earlier batches,
  read back with partition pruning on `batch_id`.
* Each batch's input files are checked against the declared schema, and
  a drifted file stops the query before anything of its batch is written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.plans.schema_checks import SchemaDriftError, compare_files
from engagekit.settings import new_output_dir
from engagekit.sources.raw import RAW_SCHEMAS
from engagekit.sources.tables import remove_own, table_exists

BATCH_COLUMN = "batch_id"
FILE_COLUMN = "_landing_file"


def read_event_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The landing folder as a stream of raw telemetry rows, oldest files first."""
    return (spark.readStream.schema(RAW_SCHEMAS["telemetry_events"])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .parquet(landing_dir)
            .withColumn(FILE_COLUMN, F.col("_metadata.file_path")))


def check_batch_schema(batch: DataFrame, table: str = "telemetry_events") -> None:
    """Reject a micro-batch whose files differ from the declared schema."""
    files = [row[0] for row in batch.select(FILE_COLUMN).distinct().collect()]
    bad = [r for r in compare_files(batch.sparkSession, table, files, RAW_SCHEMAS[table]) if r[4] != "ok"]
    if bad:
        raise SchemaDriftError(f"{table}: {bad}")


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one batch's rows into its own partition of `sink`, replacing any earlier attempt."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(sink))


def earlier_batches(spark: SparkSession, sink: str, schema: T.StructType | str, batch_id: int) -> DataFrame:
    """Rows that batches before `batch_id` wrote to `sink` (empty when there are none)."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    if not table_exists(spark, sink):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(sink).filter(F.col(BATCH_COLUMN) < batch_id)


def read_sink(spark: SparkSession, sink: str, schema: T.StructType | str) -> DataFrame:
    """Everything written to `sink` so far (empty when nothing was)."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    if not table_exists(spark, sink):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(sink)


class BatchFiles:
    """Intermediates of one micro-batch, written while the batch runs and removed after.

    A written table has as many parts as its size needs.  A cached one keeps
    every shuffle partition, so each later step of a small batch would run
    hundreds of almost empty tasks and write as many files.
    """

    def __init__(self) -> None:
        self._written: list[tuple[SparkSession, str]] = []

    def __call__(self, df: DataFrame) -> DataFrame:
        spark, path = df.sparkSession, new_output_dir(df.sparkSession, "batch")
        self._written.append((spark, path))
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        for spark, path in self._written:
            remove_own(spark, path)
        self._written.clear()


def run_available(stream: DataFrame, checkpoint_dir: str,
                  process: Callable[[DataFrame, int, BatchFiles], None]) -> None:
    """Process everything currently in the landing folder, batch by batch, then stop.

    `process(batch, batch_id, keep)` may write intermediates with `keep`;
    they are removed when the batch ends.
    """
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        keep = BatchFiles()
        try:
            check_batch_schema(batch)
            process(batch.drop(FILE_COLUMN), batch_id, keep)
        finally:
            keep.release()

    query = (stream.writeStream.foreachBatch(run_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
