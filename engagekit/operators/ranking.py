"""Exact quantiles and ranks computed from value counts.

A group (a segment of firms, a firm's users) can hold a large share of
all rows.  Instead of sorting a whole group in one task, rows are first
counted per (group, value) with partial aggregation; a window then runs
over the distinct values of each group only, giving cumulative counts
from which the exact linearly interpolated quantile and the rank of every
value follow.  Results are joined back on (group, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import null_safe_join_condition
from engagekit.settings import materialize


def value_counts(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Rows per (group, non-NULL value) with cumulative counts in ascending value order."""
    vc = (df.filter(F.col(value_col).isNotNull())
          .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_cnt")))
    w_cum = (Window.partitionBy(*group_cols).orderBy(value_col)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_all = Window.partitionBy(*group_cols)
    return (vc.withColumn("_cum", F.sum("_cnt").over(w_cum))
            .withColumn("_n", F.sum("_cnt").over(w_all)))


def exact_quantile(df: DataFrame, group_cols: list[str], value_col: str, p: float,
                   out_col: str = "quantile", counts: DataFrame | None = None) -> DataFrame:
    """Per group, the p-quantile with linear interpolation between closest ranks.

    position = p * (n - 1) over the ascending values; the result is
    lower + (position - floor) * (upper - lower), as Spark's `percentile`.
    """
    vc = counts if counts is not None else value_counts(df, group_cols, value_col)
    pos = F.lit(p) * (F.col("_n") - 1)
    lo_idx = F.floor(pos)
    hi_idx = F.ceil(pos)
    # A value covers 0-based positions [cum - cnt, cum - 1].
    covers = lambda idx: (F.col("_cum") - F.col("_cnt") <= idx) & (idx <= F.col("_cum") - 1)
    v = F.col(value_col).cast("double")
    picked = vc.groupBy(*group_cols).agg(
        F.max(F.when(covers(lo_idx), v)).alias("_lo"),
        F.max(F.when(covers(hi_idx), v)).alias("_hi"),
        F.first(pos).alias("_pos"))
    position = F.col("_pos")
    value = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(
        (F.ceil(position) - position) * F.col("_lo") + (position - F.floor(position)) * F.col("_hi"))
    return picked.select(*group_cols, value.alias(out_col))


def exact_median_by_ranges(df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "median",
                           bits: int = 12) -> DataFrame:
    """Per group, the exact median of whole numbers (the mean of the middle two for an even count).

    For groups with so many different values that even these should not meet in one task.  Values are
    counted by range, at most 2 ** `bits` ranges a group; the ranges that hold the middle values are
    split again until each is a single value.  `df` is read once per split, so pass a written table.
    """
    bounds = df.where(F.col(value_col).isNotNull()).agg(F.min(value_col), F.max(value_col)).first()
    if bounds[0] is None:
        return df.select(*group_cols, F.lit(None).cast("double").alias(out_col)).limit(0)
    low, spread = bounds[0], bounds[1] - bounds[0]
    group = F.struct(*group_cols)
    rows = df.where(F.col(value_col).isNotNull()).select(group.alias("_group"), (F.col(value_col) - F.lit(low)).alias("_value"))
    # Of each group, one or two wanted places: their range so far and how many values of that range come before them.
    count = F.count("*")
    wanted = (rows.groupBy("_group").agg(F.array_distinct(F.array(F.floor((count - 1) / 2), F.floor(count / 2))).alias("_places"))
              .select("_group", F.explode("_places").alias("_place"), F.lit(0).cast("long").alias("_range"))
              .withColumn("_before", F.col("_place")))
    shift = max(0, -(-int(spread).bit_length() // bits)) * bits
    while shift:
        narrower = shift - bits
        ranges = wanted.select("_group", "_range").distinct()
        counts = (rows.select("_group", F.shiftright("_value", shift).alias("_range"), F.shiftright("_value", narrower).alias("_part"))
                  .join(ranges, ["_group", "_range"], "left_semi").groupBy("_group", "_range", "_part").agg(F.count("*").alias("_rows")))
        up_to = Window.partitionBy("_group", "_range").orderBy("_part")
        counts = counts.withColumn("_end", F.sum("_rows").over(up_to))
        wanted = (wanted.join(counts, ["_group", "_range"])
                  .where((F.col("_before") < F.col("_end")) & (F.col("_before") >= F.col("_end") - F.col("_rows")))
                  .select("_group", "_place", F.col("_part").alias("_range"),
                          (F.col("_before") - F.col("_end") + F.col("_rows")).alias("_before")))
        # Each split depends on the one before, so its plan is cut here; two rows a group are left.
        wanted = materialize(wanted, "ranges")
        shift = narrower
    return (wanted.groupBy("_group").agg((F.avg("_range") + F.lit(low)).alias(out_col))
            .select("_group.*", out_col))


def rank_desc(df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "rank",
              counts: DataFrame | None = None) -> DataFrame:
    """Add the rank of each row's value within its group, highest first (ties share, gaps follow).

    NULL values rank after all others, together.
    """
    vc = counts if counts is not None else value_counts(df, group_cols, value_col)
    ranks = vc.select(*group_cols, value_col,
                      (F.col("_n") - F.col("_cum") + 1).cast("long").alias(out_col))
    null_rank = vc.groupBy(*group_cols).agg(F.max("_n").alias("_nonnull"))
    a, r, z = df.alias("_a"), ranks.alias("_r"), null_rank.alias("_z")
    cond = null_safe_join_condition(a, r, group_cols) & (a[value_col] == r[value_col])
    out = a.join(r, cond, "left").select("_a.*", F.col(f"_r.{out_col}").alias(out_col))
    if df.schema[value_col].nullable:
        o = out.alias("_o")
        out = (o.join(z, null_safe_join_condition(o, z, group_cols), "left")
               .select("_o.*", F.col("_z._nonnull").alias("_nonnull"))
               .withColumn(out_col, F.when(F.col(value_col).isNull(),
                                           F.coalesce(F.col("_nonnull"), F.lit(0)) + 1)
                           .otherwise(F.col(out_col)).cast("long"))
               .drop("_nonnull"))
    return out


def attach(df: DataFrame, small: DataFrame, group_cols: list[str]) -> DataFrame:
    """Left-join per-group results back onto rows, NULL-safe on the group columns."""
    a, s = df.alias("_a"), small.alias("_s")
    extra = [c for c in small.columns if c not in group_cols]
    return a.join(s, null_safe_join_condition(a, s, group_cols), "left").select(
        "_a.*", *[F.col(f"_s.{c}").alias(c) for c in extra])
