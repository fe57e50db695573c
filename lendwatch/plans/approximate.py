"""Approximate answers for books and feeds too large for exact ones.

Quantiles use ``percentile_approx`` (Greenwald-Khanna sketches merged
across partitions, rank error ``1 / accuracy``); distinct counts use
HyperLogLog++ via ``approx_count_distinct``; heavy hitters use Spark's
``approx_top_k`` sketch. All keep a bounded amount of state per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch.functions.dates import month_start
from lendwatch.operators.sketches import heavy_hitters

QUARTILES = (0.25, 0.5, 0.75)


def approx_income_quantiles(guarded: DataFrame, accuracy: int = 10000, qs=QUARTILES) -> DataFrame:
    """Quartiles of guarded income with rank error at most ``1/accuracy``."""
    g = F.col("annual_income")
    agg = guarded.agg(F.percentile_approx(g, F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v"))
    return agg.select(F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "q"), "_v").select(
        "q", F.element_at("_v", F.col("_i") + 1).alias("value"))


def approx_distinct_companies_monthly(processed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct companies per month of receipt (HyperLogLog++)."""
    return processed.where(F.col("date_received").isNotNull()).groupBy(
        month_start("date_received").alias("month_start")).agg(
        F.approx_count_distinct("company", rsd).alias("distinct_companies"))


def approx_complaint_heavy_hitters(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Companies with at least ``min_share`` of all complaint rows."""
    return heavy_hitters(raw, "company", min_share)


def approx_rate_percentiles_by_grade(loans: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of the rate per clean grade."""
    r = F.col("interest_rate")
    agg = loans.groupBy("grade_clean").agg(
        F.count(r).alias("loans"),
        F.percentile_approx(r, F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy).alias("_p"),
    )
    return agg.select("grade_clean", "loans", F.element_at("_p", 1).alias("p50"), F.element_at("_p", 2).alias("p90"),
                      F.element_at("_p", 3).alias("p99"))
