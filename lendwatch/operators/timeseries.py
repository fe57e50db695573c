"""Month-over-month change, growth and exponential smoothing.

These run over tables with one row per month, so a window ordered by month
without partitioning touches at most a few hundred rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def month_over_month(monthly: DataFrame, value: str = "complaints_count", key: str = "month_start",
                     digits: int = 4) -> DataFrame:
    """Adds ``mom_change`` (value minus the previous row's value; missing
    months are skipped) and ``mom_growth_rate`` (change over the previous
    value, rounded half away from zero; NULL when that value is 0 or
    absent)."""
    w = Window.orderBy(key)
    prev = F.lag(value).over(w)
    out = monthly.withColumn("_prev", prev).withColumn("mom_change", F.col(value) - F.col("_prev"))
    growth = F.round(
        F.try_divide(F.col("mom_change").cast("decimal(20,0)"), F.col("_prev").cast("decimal(20,0)")), digits
    ).cast("double")
    return out.withColumn("mom_growth_rate", growth).drop("_prev")


def ewma(monthly: DataFrame, value: str, alpha: float = 0.3, key: str = "month_start",
         out: str = "ewma") -> DataFrame:
    """Exponentially weighted moving average in row order by ``key``:
    ``s_0 = x_0``, ``s_t = alpha x_t + (1 - alpha) s_(t-1)``.

    The recurrence is folded with the ``aggregate`` higher-order function
    over the values up to each row, so it stays in the JVM."""
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be in (0, 1]")
    w = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    hist = F.collect_list(F.col(value).cast("double")).over(w)
    a = F.lit(float(alpha))
    fold = F.aggregate(
        F.slice("_hist", 2, F.greatest(F.size("_hist") - 1, F.lit(0))),
        F.element_at("_hist", 1),
        lambda acc, x: a * x + (F.lit(1.0) - a) * acc,
    )
    return monthly.withColumn("_hist", hist).withColumn(out, fold).drop("_hist")
