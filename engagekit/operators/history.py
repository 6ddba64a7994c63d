"""Type-2 history of firm headcount and the size in force at a date.

Monthly snapshots are first reduced to the latest capture per firm and
date (a partial aggregation with `max_by`), then consecutive equal sizes
are merged into versions with a window per firm.  A firm's window holds
one row per captured month, so no partition grows with the event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import month_label


def latest_captures(snapshots: DataFrame) -> DataFrame:
    """One row per (firm, snapshot date): the size of the latest capture."""
    return (snapshots.groupBy("firm_id", "snapshot_date")
            .agg(F.max_by("firm_size", "captured_at").alias("firm_size")))


def firm_size_history(snapshots: DataFrame) -> DataFrame:
    """One row per run of equal size (NULL equals NULL) with its validity interval."""
    caps = latest_captures(snapshots)
    w = Window.partitionBy("firm_id").orderBy("snapshot_date")
    prev_size = F.lag("firm_size").over(w)
    is_first = F.lag(F.lit(1)).over(w).isNull()
    starts = caps.withColumn("_new", (is_first | ~F.col("firm_size").eqNullSafe(prev_size)).cast("int"))
    versioned = starts.withColumn("_version", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = (versioned.groupBy("firm_id", "_version")
                .agg(F.min("snapshot_date").alias("valid_from"),
                     F.min_by("firm_size", "snapshot_date").alias("firm_size")))
    wv = Window.partitionBy("firm_id").orderBy("valid_from")
    return versions.select(
        "firm_id", "valid_from", F.lead("valid_from").over(wv).alias("valid_to"),
        F.col("firm_size").cast("long").alias("firm_size"),
        F.lead("valid_from").over(wv).isNull().alias("is_current"))


def size_at_month_end(firm_months: DataFrame, history: DataFrame) -> DataFrame:
    """Attach the headcount in force at each month end to (firm_id, month) rows.

    An equi-join on the firm with the validity interval as a residual
    condition; a firm has few versions, so the residual filter is cheap.
    """
    fm = firm_months.alias("fm")
    h = history.alias("h")
    month_end = F.last_day(F.col("fm.month"))
    cond = ((F.col("fm.firm_id") == F.col("h.firm_id"))
            & (F.col("h.valid_from") <= month_end)
            & (F.col("h.valid_to").isNull() | (month_end < F.col("h.valid_to"))))
    return fm.join(h, cond, "left").select("fm.*", F.col("h.firm_size").alias("size_at_month_end"))


def firm_size_at_month_end(firm_months: DataFrame, history: DataFrame) -> DataFrame:
    """Per active firm month: size in force at month end beside the current CRM size."""
    j = size_at_month_end(firm_months.select("firm_id", "month", F.col("firm_size").alias("current_size")),
                          history)
    return j.select(month_label("month").alias("reporting_month"), "firm_id",
                    F.col("size_at_month_end").cast("long"), F.col("current_size").cast("long"))
