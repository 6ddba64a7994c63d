"""Delivery gaps: how long a table waits for its next arrival, and which waits are unusual.

Arrivals are first reduced to distinct times, so a table whose rows all carry
one time costs one row.  The gaps between them are then taken minute by
minute, between the minutes of an hour, and between hours.  Only the last
step orders a whole table, with one row per hour of the observed span.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import day_of_micros, epoch_micros

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DIRECTIONS = ("spike", "drop", "both")


def _micros(day: date) -> int:
    return (day - date(1970, 1, 1)).days * 24 * HOUR


def _coarser(spans: DataFrame, width: int) -> DataFrame:
    """Join spans of arrivals into one per `width`, with the longest wait between arrivals in it."""
    slot = F.floor(F.col("first") / F.lit(width))
    since = F.col("first") - F.lag("last").over(Window.partitionBy(slot).orderBy("first"))
    return (spans.select("first", "last", F.greatest("gap", since).alias("gap"), slot.alias("slot"))
            .groupBy("slot").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                 F.max("gap").alias("gap"))
            .drop("slot"))


def hourly_waits(arrivals: DataFrame, ts_col: str, first_day: date, last_day: date) -> DataFrame:
    """Per hour with arrivals: `last` arrival and longest wait that ended in it (`gap`), in microseconds.

    Covers `first_day` to `last_day`.  Of earlier arrivals only the last one
    is kept, from which the first wait counts.
    """
    start, end = _micros(first_day), _micros(last_day + timedelta(days=1))
    times = (arrivals.select(epoch_micros(ts_col).alias("u")).where(F.col("u") < end)
             .groupBy(F.when(F.col("u") >= start, F.col("u")).alias("at")).agg(F.max("u").alias("first")))
    spans = times.select("first", F.col("first").alias("last"), F.lit(None).cast("long").alias("gap"))
    hours = _coarser(_coarser(spans, MINUTE), HOUR)
    since = F.col("first") - F.lag("last").over(Window.orderBy("first"))
    return hours.select("first", "last", F.greatest("gap", since).alias("gap"))


def bucket_waits(spark: SparkSession, hours: DataFrame, first_day: date, last_day: date,
                 bucket_hours: int = 24) -> DataFrame:
    """Longest wait per bucket of `bucket_hours`: bucket (number since 1970), bucket_date, gap_seconds.

    A wait is measured at each arrival and at the bucket's end.  Buckets
    before the first arrival have NULL.
    """
    if bucket_hours < 1 or 24 % bucket_hours:
        raise ValueError("bucket_hours must divide a day")
    width = bucket_hours * HOUR
    found = (hours.groupBy(F.floor(F.col("first") / F.lit(width)).alias("bucket"))
             .agg(F.max("gap").alias("gap"), F.max("last").alias("last")))
    first, end = _micros(first_day) // width, _micros(last_day + timedelta(days=1)) // width
    every = spark.range(first, end).withColumnRenamed("id", "bucket").join(found, "bucket", "full")
    so_far = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_end = (F.col("bucket") + 1) * F.lit(width) - F.max("last").over(so_far)
    return (every.select("bucket", F.greatest("gap", at_end).alias("gap")).where(F.col("bucket") >= first)
            .select("bucket", day_of_micros(F.col("bucket") * F.lit(width)).alias("bucket_date"),
                    (F.col("gap") / F.lit(float(SECOND))).alias("gap_seconds")))


def training_start(first_checked: date, months: int) -> date:
    """The day `months` months before the first checked day; a missing day of the month becomes its last."""
    years, month = divmod(first_checked.year * 12 + first_checked.month - 1 - months, 12)
    return date(years, month + 1, min(first_checked.day, monthrange(years, month + 1)[1]))


def is_anomaly(gap, mean, stddev, sensitivity: float, direction: str):
    """Whether a gap is above ('spike'), below ('drop') or outside ('both') the usual range."""
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {', '.join(DIRECTIONS)}")
    spike = gap > mean + F.lit(sensitivity) * stddev
    drop = gap < mean - F.lit(sensitivity) * stddev
    return F.coalesce({"spike": spike, "drop": drop, "both": spike | drop}[direction], F.lit(False))


def freshness_anomalies(spark: SparkSession, arrivals: DataFrame, ts_col: str, as_of: date,
                        detection_days: int = 2, training_months: int = 2, sensitivity: float = 4.0,
                        bucket_hours: int = 24, direction: str = "spike") -> DataFrame:
    """Flag buckets whose longest arrival gap is unusual against the training buckets.

    Detection covers the `detection_days` ending at as_of; training the
    `training_months` before them.  A gap is unusual beyond `sensitivity`
    sample standard deviations from the training mean.  With fewer than two
    training buckets the status is 'insufficient_history'.  Severity is warn
    only: the check never fails a run.  Buckets shorter than a day share
    their bucket_date and come in order of time.
    """
    det_first = as_of - timedelta(days=detection_days - 1)
    train_last = det_first - timedelta(days=1)
    first = training_start(det_first, training_months)
    buckets = bucket_waits(spark, hourly_waits(arrivals, ts_col, first, as_of), first, as_of, bucket_hours)
    # Training statistics ride along as window aggregates over the (bounded) bucket table.
    training_gap = F.when(F.col("bucket_date") <= F.lit(train_last), F.col("gap_seconds"))
    everything = Window.partitionBy()
    j = (buckets.select("bucket", "bucket_date", "gap_seconds",
                        F.count(training_gap).over(everything).alias("n"),
                        F.avg(training_gap).over(everything).alias("m"),
                        F.stddev_samp(training_gap).over(everything).alias("s"))
         .where(F.col("bucket_date") >= F.lit(det_first)).orderBy("bucket"))
    enough = F.col("n") >= 2
    mean, std = F.when(enough, F.col("m")), F.when(enough, F.col("s"))
    anomaly = is_anomaly(F.col("gap_seconds"), mean, std, sensitivity, direction)
    return j.select("bucket_date", "gap_seconds", mean.alias("training_mean"), std.alias("training_stddev"),
                    anomaly.alias("is_anomaly"),
                    F.when(~enough, "insufficient_history").when(anomaly, "warn").otherwise("pass")
                    .alias("status"))


def freshness_backtest(spark: SparkSession, arrivals: DataFrame, ts_col: str, first_run: date, last_run: date,
                       bucket_hours: tuple[int, ...] = (1, 6, 24), detection_days: int = 2,
                       training_months: int = 2, sensitivity: float = 4.0) -> DataFrame:
    """What the freshness check would have said on each day, per bucket size and direction.

    Waits are worked out once for the whole span.  Each run date then joins
    the buckets of its own days, at most 24 a day.
    """
    first = training_start(first_run - timedelta(days=detection_days - 1), training_months)
    hours = hourly_waits(arrivals, ts_col, first, last_run)
    sized = [bucket_waits(spark, hours, first, last_run, size).where("gap_seconds is not null")
             .select("bucket_date", "gap_seconds", F.lit(size).cast("long").alias("bucket_hours"))
             for size in bucket_hours]
    buckets = sized[0]
    for more in sized[1:]:
        buckets = buckets.union(more)
    run = F.date_add(F.lit(first_run), F.col("id").cast("int"))
    train_last = F.date_sub("run_date", detection_days)
    days = (spark.range((last_run - first_run).days + 1).select(run.alias("run_date"))
            .select("run_date", F.explode(F.sequence(F.add_months(F.date_add(train_last, 1), -training_months),
                                                     F.col("run_date"))).alias("bucket_date"),
                    train_last.alias("train_last")))
    sizes = F.explode(F.array(*[F.lit(size).cast("long") for size in bucket_hours])).alias("bucket_hours")
    training = F.col("bucket_date") <= F.col("train_last")
    runs = (days.select("*", sizes).join(buckets, ["bucket_date", "bucket_hours"], "left")
            .groupBy("run_date", "bucket_hours")
            .agg(F.count(F.when(training, F.col("gap_seconds"))).alias("n"),
                 F.avg(F.when(training, F.col("gap_seconds"))).alias("m"),
                 F.stddev_samp(F.when(training, F.col("gap_seconds"))).alias("s"),
                 F.collect_list(F.when(~training, F.col("gap_seconds"))).alias("checked")))
    enough = F.col("n") >= 2
    mean, std = F.when(enough, F.col("m")), F.when(enough, F.col("s"))

    def unusual(direction: str):
        found = F.filter("checked", lambda gap: is_anomaly(gap, mean, std, sensitivity, direction))
        return F.struct(F.lit(direction).alias("direction"), F.size(found).cast("long").alias("found"))

    return (runs.select("run_date", "bucket_hours", mean.alias("training_mean"), std.alias("training_stddev"),
                        F.explode(F.array(*map(unusual, DIRECTIONS))).alias("by"), enough.alias("enough"))
            .select("run_date", "bucket_hours", "by.direction", "training_mean", "training_stddev",
                    F.col("by.found").alias("anomalous_buckets"),
                    F.when(~F.col("enough"), "insufficient_history").when(F.col("by.found") > 0, "warn")
                    .otherwise("pass").alias("status")))
