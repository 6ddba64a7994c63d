"""Exact usage figures at every level of period, product area and firm group.

Distinct counts can't be added up, so users and firms are numbered and kept as
bitmaps.  A bitmap of a larger group is the union of those of its parts, which
gives exact counts at every level from one pass over the events.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import half_up_ratio, month_label
from engagekit.settings import materialize

FIRM_GROUPS = ["practice_area", "client_base", "market_segment"]
GROUPS = ["event_type", *FIRM_GROUPS]
LEVELS = ["period", *GROUPS]
ALL, UNKNOWN = "all", "unknown"


def _with_subtotals(parts: DataFrame, keys: list[str], totals: list) -> DataFrame:
    """Add the rows of all higher levels, one column of LEVELS after another, merging by `totals`."""
    quarter = F.concat(F.substring("period", 1, 4), F.lit("-q"),
                       F.ceil(F.substring("period", 6, 2).cast("int") / 3).cast("string"))
    for level in LEVELS:
        above = [quarter, F.lit(ALL)] if level == "period" else [F.lit(ALL)]
        parts = (parts.withColumn(level, F.explode(F.array(F.col(level), *above)))
                 .groupBy(*LEVELS, *keys).agg(*totals))
    return parts


def numbered(usage: DataFrame, column: str) -> DataFrame:
    """A number for each non-NULL value of `column`, close to those of its own firm group.

    The members of a group then share few bitmaps, however many members there are in all.
    """
    ordered = (usage.where(F.col(column).isNotNull()).groupBy(column).agg(F.min(F.struct(*FIRM_GROUPS)).alias("home"))
               .orderBy("home", column))
    return ordered.select(column, (F.monotonically_increasing_id() + 1).alias("number"))


def distinct_by_level(usage: DataFrame, column: str, name: str) -> DataFrame:
    """The number of different non-NULL values of `column` at each level."""
    # Written, so that the numbers stay the same if a task runs again.
    numbers = materialize(numbered(usage, column), "cube-numbers")
    parts = (usage.select(*LEVELS, column).distinct().join(numbers, column)
             .groupBy(*LEVELS, F.bitmap_bucket_number("number").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members")))
    merged = _with_subtotals(parts, ["bucket"], [F.bitmap_or_agg("members").alias("members")])
    return merged.groupBy(*LEVELS).agg(F.sum(F.bitmap_count("members")).alias(name))


def usage_cube(events: DataFrame, as_of: date) -> DataFrame:
    """Events, users, firms, documents and mean feedback for each combination of levels that has events.

    `events` has the columns of the clean event table.  A period is a month, a quarter or 'all'; the
    other levels are a value or 'all'.  NULL forms a group 'unknown'.
    """
    usage = materialize(
        events.where(F.col("activity_date") <= F.lit(as_of))
        .groupBy(month_label("activity_date").alias("period"),
                 *[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in GROUPS], "user_id", "firm_id")
        .agg(F.count("*").alias("events"), F.sum("number_of_documents").alias("documents"),
             F.sum("feedback_score").alias("scores"), F.count("feedback_score").alias("answers")), "cube-usage")
    sums = [F.sum(c).alias(c) for c in ("events", "documents", "scores", "answers")]
    figures = _with_subtotals(usage.groupBy(*LEVELS).agg(*sums), [], sums)
    counts = [distinct_by_level(usage, "user_id", "unique_users"), distinct_by_level(usage, "firm_id", "unique_firms")]
    joined = reduce(lambda rows, more: rows.join(more, LEVELS, "left"), counts, figures)
    return joined.select(
        *LEVELS, "events", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("unique_users", "unique_firms", "documents")],
        F.coalesce(half_up_ratio("scores", "answers"), F.lit(0).cast("decimal(16,2)")).alias("average_feedback_score"))
