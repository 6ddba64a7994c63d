"""Drop repeated and near-repeated events.

Two events are repeats when their composite key is equal (NULL equals
NULL) and the later one comes at most `tolerance` after the previous one
of that key, kept or not.  Ordering a key's whole history in one task
would put a heavy integration account's rows into a single partition, so
rows are windowed per (key, time bucket) with buckets at least as wide as
the tolerance.  Only a bucket's first rows can repeat a row of another
bucket, and then one from the last moments of the bucket just before.  Rows
of those moments are copied into the next bucket, so each event is moved once
and only few are moved twice.

A session id is one interaction.  When the input carries the delivery
time (`ingested_at`), each session id is first reduced to its earliest
delivery, so a re-delivery whose payload was altered in transit cannot
survive as a second row of the same interaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import epoch_micros


DEDUPE_KEY = ["user_id", "event_id", "event_type", "event_name", "number_of_documents",
              "feedback_score"]


def dedupe_events(events: DataFrame, tolerance_seconds: float = 3.0,
                  key: list[str] | None = None, bucket_seconds: int = 60,
                  slot: str | None = None) -> DataFrame:
    """Staged events without repeats; the columns of the input are kept.

    NULL parts of the key are equal to each other.  With `slot`, a column of
    that name numbers the time buckets, and the events of a user's bucket lie
    in one partition, so work on users' buckets needn't move them again.  The
    key must then hold `user_id`.
    """
    key = key or DEDUPE_KEY
    out_cols = [c for c in events.columns if c != "ingested_at"]
    if "ingested_at" in events.columns:
        events = first_delivery(events)
    width_us = int(max(bucket_seconds, tolerance_seconds, 1) * 1_000_000)
    tol_us = int(tolerance_seconds * 1_000_000)
    ts = epoch_micros("created_at")
    near_end = F.pmod(ts, F.lit(width_us)) >= F.lit(width_us - tol_us)
    rows = (events.select(*out_cols, F.explode(F.when(near_end, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
                          .alias("_carry"))
            .withColumn("_bucket", F.floor(ts / F.lit(width_us)) + F.col("_carry")))
    if slot:
        rows = rows.repartition("user_id", "_bucket")
    w = Window.partitionBy(*key, "_bucket").orderBy("created_at", F.desc("_carry"), "session_id")
    since = ts - F.lag(ts).over(w)
    return (rows.withColumn("_since", since)
            .filter((F.col("_carry") == 0) & (F.col("_since").isNull() | (F.col("_since") > F.lit(tol_us))))
            .select(*out_cols, *([F.col("_bucket").alias(slot)] if slot else [])))


def first_delivery(events: DataFrame) -> DataFrame:
    """One row per session id: the earliest delivery.  Rows are moved and sorted once."""
    w = Window.partitionBy("session_id").orderBy(F.col("ingested_at").asc_nulls_last())
    return events.withColumn("_later", F.lag(F.lit(True)).over(w)).where("_later is null").drop("_later")
