"""Row validation of staged events: clean rows and quarantined rows with a reason.

Reasons, first match wins: a missing user id, a user id unknown to the
directory, an event type outside the accepted list, an event dated after
the reporting date, and a repeated session (every delivery of a session
id except its earliest).  Clean and quarantined rows always add up to the
input rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.operators.joins import salted_left_join
from engagekit.settings import materialize
from engagekit.sources.contracts import ACCEPTED_VALUES

EVENT_TYPES = ACCEPTED_VALUES[("events", "event_type")]
# Up to this many user ids are held by every task (about 10 MB).
FEW_USERS = 100_000
QUARANTINE_COLUMNS = ["session_id", "reason", "created_at", "ingestedat"]


def quarantine_reason(known_user: Column, repeat: Column, as_of: date) -> Column:
    return (F.when(F.col("user_id").isNull(), "null_user")
            .when(~known_user, "unknown_user")
            .when(F.col("event_type").isNull() | ~F.col("event_type").isin(*EVENT_TYPES), "bad_event_type")
            .when(F.col("activity_date") > F.lit(as_of), "future_event")
            .when(repeat, "repeat_session"))


def known_user_flag(events: DataFrame, users: DataFrame) -> DataFrame:
    """Add `_known_user`: whether the (non-NULL) user id exists in the directory.

    The user ids of the events are looked up first, so that the events only
    have to be compared with the ids that the directory lacks.  As long as
    these are few, every task holds them and no event moves.  Otherwise the
    join is salted on the session id, so a user id that delivers a large share
    of all events is spread over many tasks.
    """
    known = users.select("user_id")
    unknown = materialize(events.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
                          .join(known, "user_id", "left_anti"), "unknown_users").withColumn("_unknown", F.lit(True))
    flagged = (events.join(F.broadcast(unknown), "user_id", "left") if unknown.count() <= FEW_USERS
               else salted_left_join(events, unknown, "user_id", "session_id"))
    return (flagged.withColumn("_known_user", F.col("user_id").isNotNull() & F.col("_unknown").isNull())
            .drop("_unknown"))


def classify_events(events: DataFrame, users: DataFrame, as_of: date) -> DataFrame:
    """Staged events (with `ingested_at`) plus a `reason` column, NULL for clean rows."""
    w = Window.partitionBy("session_id").orderBy("ingested_at")
    flagged = known_user_flag(events, users).withColumn("_repeat", F.row_number().over(w) > 1)
    return (flagged.withColumn("reason", quarantine_reason(F.col("_known_user"), F.col("_repeat"), as_of))
            .drop("_known_user", "_repeat"))


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(
        "session_id", "reason", "created_at", F.col("ingested_at").alias("ingestedat"))


def clean(classified: DataFrame, columns: list[str]) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*columns)
