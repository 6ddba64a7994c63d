"""Joins of the event table to per-user tables that stay balanced under a hot key.

One account may deliver a large share of all events.  In a plain
shuffled join every row of that user id lands in one task.  Here each
event row gets a salt from a hash of a row-level column (so a retried
task salts the same way), and each row of the small side is repeated
once per salt value with `explode(sequence(...))`; the hot key's rows are
then spread over `salt_buckets` tasks.

The copies of the small side are never broadcast.  Size estimates don't
count them, so a table that seems small would fill every executor's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 16


def salted_left_join(big: DataFrame, small: DataFrame, key: str, salt_from: str,
                     salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """`big` left-joined to `small` on `key`; `small` must be unique on `key`."""
    salt = F.pmod(F.xxhash64(F.col(salt_from)), F.lit(salt_buckets)).cast("int")
    b = big.withColumn("_salt", salt)
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return b.join(s.hint("merge"), [key, "_salt"], "left").drop("_salt")
