"""Repair of broken references and values, where only one meaning is possible.

A reference that matches no row exactly may still name one: user ids arrive in
other case or with white space around them, and account ids in their short
form.  Such a reference is followed only if a single row fits it.  Matching
runs on distinct references, never on the events themselves.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import col_
from engagekit.operators.joins import salted_left_join
from engagekit.sources.contracts import ACCEPTED_VALUES

WHITE_SPACE = " \t\r\n"
SHORT_ID_LENGTH = 15
FIRM_CATEGORIES = ["practice_area", "client_base", "market_segment"]
CLEAN_EVENT_COLUMNS = ["session_id", "activity_date", "user_id", "firm_id", "event_id", "event_type",
                       "number_of_documents", "feedback_score", *FIRM_CATEGORIES, "created_at"]


def plain_form(value: str | Column) -> Column:
    """A value without outer white space and without the difference between A-Z and a-z."""
    return F.translate(F.btrim(col_(value), F.lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase)


def conformed(value: str | Column, declared: list[str]) -> Column:
    """The declared value that equals `value` but for case and outer white space, else NULL."""
    form = plain_form(value)
    result = F.lit(None).cast("string")
    for one in declared:
        result = F.when(form == plain_form(F.lit(one)), one).otherwise(result)
    return result


def follow_references(references: DataFrame, column: str, targets: DataFrame, target: str,
                      loose_reference: Column, loose_target: Column, out: str) -> DataFrame:
    """Each distinct non-NULL reference with the target it names (column `out`), or NULL.

    An equal target comes first.  Failing that, the loose forms must agree with exactly one target.
    """
    given = references.where(F.col(column).isNotNull()).select(column).distinct().select(
        column, loose_reference.alias("_loose"))
    known = targets.where(F.col(target).isNotNull()).select(F.col(target).alias("_target")).distinct()
    single = (targets.where(F.col(target).isNotNull()).select(F.col(target).alias("_single"), loose_target.alias("_loose"))
              .distinct().groupBy("_loose").agg(F.min("_single").alias("_single"), F.count("*").alias("_fits"))
              .where("_fits = 1").drop("_fits"))
    return (given.join(known, F.col(column) == F.col("_target"), "left").join(single, "_loose", "left")
            .select(column, F.coalesce("_target", "_single").alias(out)))


def attributed_users(events: DataFrame, users: DataFrame, firms: DataFrame) -> DataFrame:
    """For each delivered user_id: the user it names, that user's firm and the firm's declared categories."""
    named = follow_references(events, "user_id", users, "user_id", plain_form("user_id"), plain_form("user_id"), "found_user")
    short = F.when(F.length("firm_id") == SHORT_ID_LENGTH, F.col("firm_id"))
    employers = follow_references(users, "firm_id", firms, "firm_id", short, F.substring("firm_id", 1, SHORT_ID_LENGTH), "found_firm")
    categories = firms.select(F.col("firm_id").alias("found_firm"),
                              *[conformed(c, ACCEPTED_VALUES["firms", c]).alias(c) for c in FIRM_CATEGORIES])
    members = (users.select(F.col("user_id").alias("found_user"), "firm_id").join(employers, "firm_id", "left")
               .join(categories, "found_firm", "left").drop("firm_id"))
    return named.join(members, "found_user", "left")


def attribute_events(events: DataFrame, attributed: DataFrame) -> DataFrame:
    """The events with repaired users and event types and with the firm attached; every event stays.

    `attributed` comes from `attributed_users`.
    """
    joined = salted_left_join(events, attributed, "user_id", "session_id")
    return joined.select(*[{
        "user_id": F.col("found_user").alias("user_id"),
        "firm_id": F.col("found_firm").alias("firm_id"),
        "event_type": conformed("event_type", ACCEPTED_VALUES["events", "event_type"]).alias("event_type"),
    }.get(c, F.col(c)) for c in CLEAN_EVENT_COLUMNS])


def unresolved(events: DataFrame, users: DataFrame, firms: DataFrame, attributed: DataFrame) -> DataFrame:
    """References and values that could not be repaired: table_name, column_name, value and the rows that hold it."""
    short = F.when(F.length("firm_id") == SHORT_ID_LENGTH, F.col("firm_id"))
    employers = follow_references(users, "firm_id", firms, "firm_id", short, F.substring("firm_id", 1, SHORT_ID_LENGTH), "found_firm")

    def listed(table: str, column: str, rows: DataFrame) -> DataFrame:
        return (rows.groupBy(column).agg(F.count("*").alias("rows"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).alias("value"), "rows"))

    def off_list(table: str, column: str, rows: DataFrame) -> DataFrame:
        return listed(table, column, rows.where(
            F.col(column).isNotNull() & conformed(column, ACCEPTED_VALUES[table, column]).isNull()))

    lost_users = (listed("events", "user_id", events.where("user_id is not null"))
                  .join(attributed.where("found_user is null").select(F.col("user_id").alias("value")), "value", "left_semi"))
    lost_firms = (listed("users", "firm_id", users.where("firm_id is not null"))
                  .join(employers.where("found_firm is null").select(F.col("firm_id").alias("value")), "value", "left_semi"))
    parts = [lost_users.select("table_name", "column_name", "value", "rows"),
             lost_firms.select("table_name", "column_name", "value", "rows"),
             off_list("events", "event_type", events), *[off_list("firms", c, firms) for c in FIRM_CATEGORIES]]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionAll(part)
    return result
