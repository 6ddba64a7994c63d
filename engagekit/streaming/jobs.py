"""Stream jobs over the telemetry landing folder.

Every job processes all files present in the landing folder (available-
now trigger), keeps its progress in a checkpoint folder, and can be
stopped and restarted at any point without losing or double-counting
rows (see `microbatch`).  Each returns its final result as a DataFrame
read from its sinks.

Lateness: a row of event day D counts for daily results only when it is
delivered before 00:00 of day D + 3 (48 hours after the day ends); a day
is closed, and its row emitted to the `closed` sink, once deliveries
have passed that time.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import epoch_micros, hour_start, month_label, ntz, whole_number
from engagekit.operators import validation
from engagekit.operators.staging import stage_events
from engagekit.settings import DEFAULT_SETTINGS, ReportSettings
from engagekit.sources.contracts import CONTRACTS
from engagekit.sources.raw import RAW_SCHEMAS
from engagekit.sources.tables import finish_merge, merge_partitions, table_exists
from engagekit.streaming.microbatch import (BATCH_COLUMN, earlier_batches,
                                            read_event_stream, read_sink, run_available, write_batch)

S = DEFAULT_SETTINGS
EVENT_DDL = CONTRACTS["events"]
EVENT_COLUMNS = [c.split()[0] for c in EVENT_DDL.split(", ")]
RAW_COLUMNS = [f.name for f in RAW_SCHEMAS["telemetry_events"].fields]
SESSION_DDL = "session_id string"
CLOSE_AFTER_DAYS = 2


def _paths(output_dir: str, *names: str) -> list[str]:
    return [f"{output_dir.rstrip('/')}/{n}" for n in names]


def _new_keys(spark: SparkSession, keys: DataFrame, sink: str, ddl: str, batch_id: int, period: str) -> DataFrame:
    """Distinct keys of this batch that no earlier batch wrote to `sink`.

    Earlier keys are moved only for the periods (days, hours) this batch
    touches, so the state stays bounded by those.  The periods themselves are
    few enough for every task to hold them.
    """
    keys = keys.distinct()
    prev = (earlier_batches(spark, sink, ddl, batch_id).drop(BATCH_COLUMN)
            .join(F.broadcast(keys.select(period).distinct()), period, "left_semi"))
    return keys.join(prev, keys.columns, "left_anti")


def _first_deliveries(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """Flag `_repeat`: not the earliest delivery of its session id in this batch, or seen in `earlier`.

    A session counts as seen however long ago it was delivered.
    """
    w = Window.partitionBy("session_id").orderBy("ingested_at")
    first_here = batch.withColumn("_again", F.lag(F.lit(True), 1, False).over(w))
    seen = earlier.select("session_id").distinct().withColumn("_seen", F.lit(True))
    return (first_here.join(seen, "session_id", "left")
            .withColumn("_repeat", F.col("_again") | F.coalesce(F.col("_seen"), F.lit(False)))
            .drop("_again", "_seen"))


# --- staging with quarantine --------------------------------------------------------

def stage_events_stream(spark: SparkSession, landing_dir: str, users: DataFrame, output_dir: str,
                        settings: ReportSettings = S, max_files_per_trigger: int = 1) -> DataFrame:
    """Stage the stream: clean rows to `events`, invalid rows to `quarantine` with a reason."""
    clean_sink, q_sink, cp = _paths(output_dir, "events", "quarantine", "_checkpoint")
    user_ids = users.select("user_id")

    def process(batch: DataFrame, batch_id: int, kept) -> None:
        staged = stage_events(batch, settings.run_ts, keep_ingested_at=True)
        # Every earlier row is in one of the two sinks, so together they hold all session ids seen.
        earlier = [earlier_batches(spark, sink, SESSION_DDL, batch_id) for sink in (clean_sink, q_sink)]
        flagged = _first_deliveries(validation.known_user_flag(staged, user_ids), earlier[0].unionByName(earlier[1]))
        classified = kept(flagged.withColumn(
            "reason", validation.quarantine_reason(F.col("_known_user"), F.col("_repeat"), settings.as_of))
            .drop("_known_user", "_repeat"))
        write_batch(validation.clean(classified, EVENT_COLUMNS), clean_sink, batch_id)
        write_batch(validation.quarantined(classified), q_sink, batch_id)

    run_available(read_event_stream(spark, landing_dir, max_files_per_trigger), cp, process)
    return read_sink(spark, clean_sink, EVENT_DDL).select(*EVENT_COLUMNS)


# --- session dedupe ---------------------------------------------------------------------

def session_dedupe_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """Emit the first delivery of each session id; later deliveries are dropped."""
    sink, s_sink, cp = _paths(output_dir, "sessions_first", "sessions", "_checkpoint")
    raw_ddl = RAW_SCHEMAS["telemetry_events"]

    def process(batch: DataFrame, batch_id: int, kept) -> None:
        b = batch.withColumn("session_id", F.col("sessionid")).withColumn("ingested_at", F.col("ingestedat"))
        firsts = _first_deliveries(b, earlier_batches(spark, s_sink, SESSION_DDL, batch_id)).filter(~F.col("_repeat"))
        write_batch(firsts.select(*RAW_COLUMNS), sink, batch_id)
        emitted = read_sink(spark, sink, raw_ddl).filter(F.col(BATCH_COLUMN) == batch_id)
        write_batch(emitted.select(F.col("sessionid").alias("session_id")), s_sink, batch_id)

    run_available(read_event_stream(spark, landing_dir, max_files_per_trigger), cp, process)
    return read_sink(spark, sink, raw_ddl).select(*RAW_COLUMNS)


# --- daily counts with the closing rule -----------------------------------------------------

def _user_days(batch: DataFrame, *keys: str) -> DataFrame:
    """Per `keys`, event day and user: rows that count, rows that came too late, and the last delivery."""
    day = F.to_date("eventts")
    counted = F.col("ingestedat") < F.date_add(day, CLOSE_AFTER_DAYS + 1).cast("timestamp_ntz")
    return (batch.groupBy(*keys, day.alias("activity_date"), "userid")
            .agg(F.count_if(counted).alias("event_rows"), F.count_if(~counted).alias("dropped_late"),
                 F.max("ingestedat").alias("ingestedat")))


def _close_days(spark: SparkSession, batch: DataFrame, progress_sink: str, batch_id: int) -> tuple:
    """Delivery high-water marks before and after this batch (for emitting closed days)."""
    prev = earlier_batches(spark, progress_sink, "high_water timestamp_ntz", batch_id)
    before = prev.agg(F.max("high_water")).first()[0]
    here = batch.agg(F.max("ingestedat")).first()[0]
    after = max([t for t in (before, here) if t is not None], default=None)
    write_batch(spark.createDataFrame([(after,)], "high_water timestamp_ntz").coalesce(1), progress_sink, batch_id)
    return before, after


def _newly_closed(before: datetime | None, after: datetime) -> Column:
    """Whether a day closed between the two marks, as a range of days that file scans can skip by."""
    open_days = timedelta(days=CLOSE_AFTER_DAYS + 1)
    newly = F.col("activity_date") <= F.lit(after.date() - open_days)
    return newly if before is None else newly & (F.col("activity_date") > F.lit(before.date() - open_days))


def daily_event_counts_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                              max_files_per_trigger: int = 1) -> DataFrame:
    """Rows and distinct users per event kind and day, with late rows counted apart."""
    part_sink, pair_sink, prog_sink, closed_sink, cp = _paths(
        output_dir, "partials", "user_days", "progress", "closed", "_checkpoint")
    part_ddl = "event_id string, activity_date date, event_rows long, dropped_late long"
    pair_ddl = "event_id string, activity_date date, userid string"

    def process(batch: DataFrame, batch_id: int, kept) -> None:
        b = kept(_user_days(batch.withColumnRenamed("eventid", "event_id"), "event_id"))
        partial = b.groupBy("event_id", "activity_date").agg(
            F.sum("event_rows").alias("event_rows"), F.sum("dropped_late").alias("dropped_late"))
        write_batch(partial, part_sink, batch_id)
        pairs = (b.filter((F.col("event_rows") > 0) & F.col("userid").isNotNull())
                 .select("event_id", "activity_date", "userid"))
        write_batch(_new_keys(spark, pairs, pair_sink, pair_ddl, batch_id, "activity_date"), pair_sink, batch_id)
        before, after = _close_days(spark, b, prog_sink, batch_id)
        if after is not None:
            _emit_closed_days(spark, part_sink, pair_sink, closed_sink, batch_id, before, after)

    run_available(read_event_stream(spark, landing_dir, max_files_per_trigger), cp, process)
    return _daily_counts(read_sink(spark, part_sink, part_ddl), read_sink(spark, pair_sink, pair_ddl))


def _daily_counts(partials: DataFrame, pairs: DataFrame) -> DataFrame:
    users = pairs.groupBy("event_id", "activity_date").agg(F.count(F.lit(1)).alias("unique_users"))
    totals = partials.groupBy("event_id", "activity_date").agg(
        F.sum("event_rows").cast("long").alias("event_rows"),
        F.sum("dropped_late").cast("long").alias("dropped_late"))
    return (totals.join(users, ["event_id", "activity_date"], "left")
            .select("event_id", "activity_date", "event_rows",
                    F.coalesce("unique_users", F.lit(0)).cast("long").alias("unique_users"),
                    "dropped_late"))


def _emit_closed_days(spark, part_sink, pair_sink, closed_sink, batch_id, before, after) -> None:
    """Write the final rows of days that closed between the two high-water marks."""
    newly = _newly_closed(before, after)
    parts = spark.read.parquet(part_sink).filter(F.col(BATCH_COLUMN) <= batch_id).filter(newly)
    pairs = spark.read.parquet(pair_sink).filter(F.col(BATCH_COLUMN) <= batch_id).filter(newly)
    write_batch(_daily_counts(parts.drop(BATCH_COLUMN), pairs.drop(BATCH_COLUMN)), closed_sink, batch_id)


def daily_active_users_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                              max_files_per_trigger: int = 1) -> DataFrame:
    """Distinct users per event day among rows that arrived before the day closed.

    Each day's final count is emitted to the `closed` sink once deliveries
    pass its closing time.
    """
    pair_sink, prog_sink, closed_sink, cp = _paths(output_dir, "user_days", "progress", "closed",
                                                   "_checkpoint")
    pair_ddl = "activity_date date, userid string"

    def process(batch: DataFrame, batch_id: int, kept) -> None:
        b = kept(_user_days(batch))
        counted = b.filter((F.col("event_rows") > 0) & F.col("userid").isNotNull())
        write_batch(_new_keys(spark, counted.select("activity_date", "userid"), pair_sink, pair_ddl, batch_id,
                              "activity_date"), pair_sink, batch_id)
        before, after = _close_days(spark, b, prog_sink, batch_id)
        if after is not None:
            newly = _newly_closed(before, after)
            pairs = spark.read.parquet(pair_sink).filter(F.col(BATCH_COLUMN) <= batch_id).filter(newly)
            write_batch(pairs.groupBy("activity_date").agg(F.count(F.lit(1)).cast("long").alias("dau")),
                        closed_sink, batch_id)

    run_available(read_event_stream(spark, landing_dir, max_files_per_trigger), cp, process)
    return (read_sink(spark, pair_sink, pair_ddl).groupBy("activity_date")
            .agg(F.count(F.lit(1)).cast("long").alias("dau")))


# --- delivery monitor -----------------------------------------------------------------------

def delivery_monitor_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                            max_files_per_trigger: int = 1, late_after_hours: int = 24) -> DataFrame:
    """Hourly delivered rows, largest lag, late rows and distinct sessions of the feed."""
    part_sink, pair_sink, cp = _paths(output_dir, "hourly", "hour_sessions", "_checkpoint")
    part_ddl = "hour_start timestamp_ntz, delivered_rows long, max_lag_seconds double, late_rows long"
    pair_ddl = "hour_start timestamp_ntz, sessionid string"
    lag = (epoch_micros("ingestedat") - epoch_micros("eventts")) / F.lit(1e6)

    def process(batch: DataFrame, batch_id: int, kept) -> None:
        # Read twice, as each use needs few columns.
        b = batch.withColumn("hour_start", hour_start("ingestedat")).withColumn("_lag", lag)
        write_batch(b.groupBy("hour_start").agg(
            F.count(F.lit(1)).alias("delivered_rows"), F.max("_lag").alias("max_lag_seconds"),
            F.count_if(F.col("_lag") > late_after_hours * 3600).alias("late_rows")), part_sink, batch_id)
        write_batch(_new_keys(spark, b.select("hour_start", "sessionid"), pair_sink, pair_ddl, batch_id,
                              "hour_start"), pair_sink, batch_id)

    run_available(read_event_stream(spark, landing_dir, max_files_per_trigger), cp, process)
    sessions = read_sink(spark, pair_sink, pair_ddl).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("distinct_sessions"))
    totals = read_sink(spark, part_sink, part_ddl).groupBy("hour_start").agg(
        F.sum("delivered_rows").cast("long").alias("delivered_rows"),
        F.max("max_lag_seconds").alias("max_lag_seconds"),
        F.sum("late_rows").cast("long").alias("late_rows"))
    return (totals.join(sessions, "hour_start", "left")
            .select("hour_start", "delivered_rows", "max_lag_seconds", "late_rows",
                    F.coalesce("distinct_sessions", F.lit(0)).cast("long").alias("distinct_sessions")))


# --- monthly activity with upserts ------------------------------------------------------------

ACTIVITY_COLUMNS = ["user_id", "activity_month", "event_rows", "last_active_date", "unique_query_types",
                    "documents", "feedbacks_submitted", "feedback_sum"]


def monthly_user_activity_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                                 max_files_per_trigger: int = 1) -> DataFrame:
    """Per user and month totals, upserted into a month-partitioned table batch by batch.

    Each row remembers the last batch merged into it, so a batch replayed
    after a stop is not added twice to rows it already reached.
    """
    table, cp = _paths(output_dir, "monthly_user_activity", "_checkpoint")

    def process(batch: DataFrame, batch_id: int, kept) -> None:
        # Reduced by event type first: a few rows per user and month are left to collect their types from.
        by_type = (batch.filter(F.col("userid").isNotNull())
                   .groupBy(F.col("userid").alias("user_id"), month_label("eventts").alias("activity_month"), "eventtype")
                   .agg(F.count(F.lit(1)).alias("p_rows"), F.max(F.to_date("eventts")).alias("p_last"),
                        F.sum(whole_number("numdocs")).alias("p_docs"),
                        F.count("feedbackscore").alias("p_fb_n"),
                        F.sum(whole_number("feedbackscore")).alias("p_fb_sum")))
        partial = kept(by_type.groupBy("user_id", "activity_month").agg(
            F.max("p_last").alias("p_last"), F.collect_set("eventtype").alias("p_types"),
            *[F.sum(c).alias(c) for c in ("p_rows", "p_docs", "p_fb_n", "p_fb_sum")]))
        months = F.broadcast(partial.select("activity_month").distinct())
        finish_merge(spark, table, ["activity_month"])
        current = (spark.read.parquet(table).join(months, "activity_month", "left_semi")
                   if table_exists(spark, table) else None)
        if current is None:
            merged = partial.select(
                "user_id", "activity_month", F.col("p_rows").alias("event_rows"),
                F.col("p_last").alias("last_active_date"), F.col("p_types").alias("types"),
                F.coalesce("p_docs", F.lit(0)).alias("documents"),
                F.col("p_fb_n").alias("feedbacks_submitted"),
                F.coalesce("p_fb_sum", F.lit(0)).alias("feedback_sum"),
                F.lit(batch_id).cast("long").alias("last_batch"))
        else:
            applied = current.filter(F.col("last_batch") >= batch_id).select("user_id", "activity_month")
            todo = partial.join(applied, ["user_id", "activity_month"], "left_anti")
            j = current.join(todo, ["user_id", "activity_month"], "full")
            has = F.col("p_rows").isNotNull()
            merged = j.select(
                "user_id", "activity_month",
                (F.coalesce("event_rows", F.lit(0)) + F.coalesce("p_rows", F.lit(0))).alias("event_rows"),
                F.greatest("last_active_date", "p_last").alias("last_active_date"),
                F.array_union(F.coalesce("types", F.array().cast("array<string>")),
                              F.coalesce("p_types", F.array().cast("array<string>"))).alias("types"),
                (F.coalesce("documents", F.lit(0)) + F.coalesce("p_docs", F.lit(0))).alias("documents"),
                (F.coalesce("feedbacks_submitted", F.lit(0)) + F.coalesce("p_fb_n", F.lit(0))).alias("feedbacks_submitted"),
                (F.coalesce("feedback_sum", F.lit(0)) + F.coalesce("p_fb_sum", F.lit(0))).alias("feedback_sum"),
                F.when(has, F.lit(batch_id).cast("long")).otherwise(F.col("last_batch")).alias("last_batch"))
        merge_partitions(merged, table, ["activity_month"])

    run_available(read_event_stream(spark, landing_dir, max_files_per_trigger), cp, process)
    t = spark.read.parquet(table)
    return t.select("user_id", "activity_month", F.col("event_rows").cast("long"), "last_active_date",
                    F.size("types").cast("long").alias("unique_query_types"),
                    F.col("documents").cast("long"), F.col("feedbacks_submitted").cast("long"),
                    F.col("feedback_sum").cast("long"))
