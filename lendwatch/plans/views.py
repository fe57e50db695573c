"""The five reporting views over the typed star tables.

Amounts, rates and macro values arrive as decimals (``plans.star``), so the
sums are exact and each rounded measure is rounded once, half away from
zero. None of the views filters or sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch.functions.text import fill_default
from lendwatch.functions.risk import UNKNOWN
from lendwatch.operators.measures import exposure_measures, rounded_flag_rate, rounded_mean
from lendwatch.operators.timeseries import month_over_month

SEGMENT_KEYS = ("income_band", "emp_length_bucket", "homeownership", "verified_income", "grade")
PRODUCT_KEYS = ("loan_purpose", "term_bucket", "grade")


def portfolio_monthly(fact_loans: DataFrame, fact_macro: DataFrame) -> DataFrame:
    """Per issue month: exposure, high-risk share, mean rate and behavioural
    rate beside the month's macro values. Loans with no month form a group.

    Loans are aggregated first (partial then final hash aggregate); the
    result, one row per month, is then joined to the macro table, which is
    bounded by the number of months and broadcast."""
    monthly = fact_loans.groupBy(F.col("issue_month_start").alias("month_start")).agg(
        *exposure_measures(count_name="loan_count", exposure_name="total_exposure"),
        rounded_mean("interest_rate", 3).alias("avg_interest_rate"),
        rounded_flag_rate("behavioral_risk_flag", 4).alias("behavioral_risk_rate"),
    )
    macro = fact_macro.select(
        F.col("month_start").alias("_m"),
        F.col("unemployment_rate").cast("double").alias("unemployment_rate"),
        F.col("cpi_inflation_proxy").cast("double").alias("cpi_proxy"),
        F.col("fed_funds_rate_avg").cast("double").alias("fed_funds_rate"),
    )
    joined = monthly.join(F.broadcast(macro), monthly["month_start"] == macro["_m"], "left")
    share = F.round(F.try_divide(F.col("high_risk_exposure"), F.col("total_exposure")), 4)
    return joined.select(
        "month_start",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        F.col("loan_count").cast("long").alias("loan_count"),
        F.col("total_exposure").cast("double").alias("total_exposure"),
        F.col("high_risk_exposure").cast("double").alias("high_risk_exposure"),
        share.cast("double").alias("high_risk_exposure_pct"),
        "avg_interest_rate",
        "behavioral_risk_rate",
        "unemployment_rate",
        "cpi_proxy",
        "fed_funds_rate",
    )


def _risk_by(fact_loans: DataFrame, keys) -> DataFrame:
    labelled = fact_loans.withColumns({k: fill_default(k, UNKNOWN) for k in keys})
    grouped = labelled.groupBy(F.col("issue_month_start").alias("month_start"), *keys).agg(
        *exposure_measures(),
        rounded_mean("interest_rate", 3).alias("avg_interest_rate"),
        rounded_flag_rate("high_risk_flag", 4).alias("high_risk_rate"),
        rounded_flag_rate("behavioral_risk_flag", 4).alias("behavioral_risk_rate"),
    )
    return grouped.select(
        "month_start", *keys,
        F.col("loan_count").cast("long").alias("loan_count"),
        F.col("exposure").cast("double").alias("exposure"),
        "avg_interest_rate", "high_risk_rate", "behavioral_risk_rate",
        F.col("high_risk_exposure").cast("double").alias("high_risk_exposure"),
    )


def risk_by_segment(fact_loans: DataFrame) -> DataFrame:
    """Exposure and risk per month and borrower segment; NULL labels become
    ``Unknown`` before grouping."""
    return _risk_by(fact_loans, SEGMENT_KEYS)


def risk_by_product(fact_loans: DataFrame) -> DataFrame:
    """Exposure and risk per month, purpose, term bucket and grade."""
    return _risk_by(fact_loans, PRODUCT_KEYS)


def complaints_monthly(fact_monthly: DataFrame) -> DataFrame:
    """Monthly complaint volume with month-over-month change and growth."""
    base = fact_monthly.select("month_start", F.col("complaints_count").cast("long").alias("complaints_count"))
    return month_over_month(base).select(
        "month_start", "complaints_count", F.col("mom_change").cast("long").alias("mom_change"), "mom_growth_rate"
    )


def complaints_product_month(fact_by_product: DataFrame) -> DataFrame:
    """Product-month counts as served; a NULL product shows as ``Unknown``."""
    return fact_by_product.select(
        "month_start",
        fill_default("product", UNKNOWN).alias("product"),
        F.col("complaints_count").cast("long").alias("complaints_count"),
    )
