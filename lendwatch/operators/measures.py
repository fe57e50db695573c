"""Portfolio measures shared by the reporting views and dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exposure_measures(amount: str = "loan_amount", flag: str = "high_risk_flag",
                      count_name: str = "loan_count", exposure_name: str = "exposure",
                      high_risk_name: str = "high_risk_exposure") -> list[Column]:
    """``COUNT(*)``, ``SUM(amount)`` and the sum of high-risk amounts, where
    other loans add 0 (so it is 0 for a group without high-risk loans)."""
    return [
        F.count(F.lit(1)).alias(count_name),
        F.sum(amount).alias(exposure_name),
        F.sum(F.when(F.col(flag) == 1, F.col(amount)).otherwise(F.lit(0))).alias(high_risk_name),
    ]


def rounded_mean(c: str, digits: int) -> Column:
    """Mean of the non-NULL values of a decimal column, rounded once half
    away from zero: the sum is exact and the division keeps spare digits."""
    v = F.col(c)
    return F.round(F.try_divide(F.sum(v), F.count(v).cast("decimal(20,0)")), digits).cast("double")


def rounded_flag_rate(flag: str, digits: int) -> Column:
    """Mean of a 0/1 flag over all rows, rounded once half away from zero."""
    v = F.col(flag).cast("decimal(3,0)")
    return F.round(F.try_divide(F.sum(v), F.count(F.lit(1)).cast("decimal(20,0)")), digits).cast("double")


def mean_flag(flag: str) -> Column:
    return F.avg(F.col(flag).cast("double"))
