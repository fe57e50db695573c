"""Monthly resampling and alignment of macroeconomic series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch.functions.dates import month_start, parse_iso_date
from lendwatch.operators.cleaning import date_range_filter, require_columns

AGGREGATIONS = ("mean", "last")


def monthly_series(df: DataFrame, value_col: str, out_name: str, start: date | None = None,
                   end: date | None = None, date_col: str = "observation_date",
                   agg: str = "mean") -> DataFrame:
    """Resample an observation series to one row per month.

    Dates that do not parse as ``yyyy-MM-dd`` are dropped; months outside
    ``start..end`` (month keys, inclusive) are dropped. ``mean`` averages the
    non-NULL values of a month; ``last`` takes the last non-NULL value by
    date, the larger value on equal dates. A month of only NULLs gives NULL.
    Months are not filled in."""
    require_columns(df, [date_col, value_col], "macro series")
    if agg not in AGGREGATIONS:
        raise ValueError(f"agg must be one of {AGGREGATIONS}, not {agg!r}")
    obs = df.select(parse_iso_date(date_col).alias("_d"), F.col(value_col).cast("double").alias("_v")).where(
        F.col("_d").isNotNull()
    ).withColumn("month_start", month_start("_d"))
    if start is not None and end is not None:
        obs = date_range_filter(obs, "month_start", start, end)
    elif start is not None:
        obs = obs.where(F.col("month_start") >= F.lit(start))
    elif end is not None:
        obs = obs.where(F.col("month_start") <= F.lit(end))
    if agg == "mean":
        value = F.avg("_v")
    else:
        # Ordering key NULL for NULL values, so max_by only picks a real value.
        value = F.max_by("_v", F.when(F.col("_v").isNotNull(), F.struct("_d", "_v")))
    return obs.groupBy("month_start").agg(value.alias(out_name))


def align_series(anchor: DataFrame, *others: DataFrame, key: str = "month_start") -> DataFrame:
    """Left-join each other series to the anchor on the month key.

    Every series holds at most one row per calendar month, so each side is
    bounded by the length of the window and is broadcast."""
    out = anchor
    for other in others:
        out = out.join(F.broadcast(other), on=key, how="left")
    return out
