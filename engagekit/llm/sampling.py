"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def training_fold(doc_id: str | Column = "doc_id") -> Column:
    """True for rows that models may learn from; the other third is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 3 != 1,
                      F.lit(False))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About `most` rows chosen by a hash of `key`, or all rows if there are no more.

    The same rows are chosen on every run and however the table is split.
    """
    there = rows.count()
    if there <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit(11), key), F.lit(1 << 30)) < int(most / there * (1 << 30)))


def bounded_sample_per_label(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About `most` rows of each label chosen by a hash of `key`; labels with no more rows keep them all.

    Only labels with more rows are brought to the driver.  The same rows are
    chosen on every run and however the table is split.
    """
    large = rows.groupBy(label).count().where(F.col("count") > most).collect()
    if not large:
        return rows
    limits = F.create_map(*[F.lit(v) for name, there in large for v in (name, int(most / there * (1 << 30)))])
    limit = F.coalesce(limits[F.col(label)], F.lit(1 << 30))
    return rows.where(F.pmod(F.xxhash64(F.lit(11), key), F.lit(1 << 30)) < limit)
