"""Keeping the current version of each complaint.

The newest version wins: the latest ``published_at``; among versions
published at the same instant, the one largest when comparing columns in
table order with NULL lowest. ``max`` over a struct compares exactly that
way, so "current version" is one grouped aggregate over the rows whose key
occurs more than once. The rule is associative, commutative and idempotent:
merging batches in any order, any split, or twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "complaint_id"
VERSION_TIME = "published_at"
# 8 MB at most, however many keys are repeated.
MAP_BITS = 1 << 26


def spot(key: str) -> Column:
    """The bit, from 1 on, that stands for a key in the map of repeated keys."""
    return F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(MAP_BITS)) + 1


def split_repeated(df: DataFrame, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose key surely occurs once, and all others.

    Only keys are shuffled to find the repeated ones. They go to every task as
    a bit map of bounded size; a key that shares its bit with a repeated one
    counts as repeated. Rows with a NULL key are left out."""
    rows = df.where(F.col(f"`{key}`").isNotNull())
    repeated = rows.groupBy(F.col(f"`{key}`").alias("_key")).count().where("count > 1")
    marks = repeated.groupBy(F.bitmap_bucket_number(spot("_key")).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(spot("_key"))).alias("_bits"))
    met = rows.join(F.broadcast(marks), F.bitmap_bucket_number(spot(key)) == F.col("_bucket"), "left")
    bit = F.bitmap_bit_position(spot(key))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return met.where(~marked).drop("_bucket", "_bits"), met.where(marked).drop("_bucket", "_bits")


def latest_versions(df: DataFrame, key: str = KEY, version_col: str = VERSION_TIME,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL ``key``: its newest version. Columns named in
    ``carry`` are bookkeeping: each keeps its minimum over the versions.

    Rows whose key occurs once stay where they are; only the others are
    shuffled and compared whole."""
    cols = [c for c in df.columns if c not in carry]
    alone, repeated = split_repeated(df, key)
    newest = F.max(F.struct(F.col(version_col).alias("_t"), *[F.col(f"`{c}`") for c in cols])).alias("_row")
    aggs = [newest] + [F.min(c).alias(c) for c in carry]
    out = repeated.groupBy(F.col(key).alias("_key")).agg(*aggs)
    merged = out.select(*[F.col(f"_row.`{c}`").alias(c) for c in cols], *carry)
    return alone.select(*[F.col(f"`{c}`") for c in cols], *carry).union(merged)


def merge_current(current: DataFrame, batch: DataFrame, key: str = KEY, version_col: str = VERSION_TIME,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """The current table after merging ``batch`` into it."""
    return latest_versions(current.unionByName(batch), key, version_col, carry)
