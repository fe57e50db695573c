"""Datasets behind the dashboard charts.

Loan measures are computed from the unrounded loan fact, not by averaging
the views' rounded rates. Windows without partitioning run only over
already-aggregated tables (one row per purpose, product or month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.functions.dates import quarter_label
from lendwatch.functions.numeric import safe_ratio
from lendwatch.functions.risk import UNKNOWN
from lendwatch.functions.text import fill_default
from lendwatch.operators.measures import mean_flag


def executive_kpis(fact_loans: DataFrame) -> DataFrame:
    """One row: loans, exposure, high-risk exposure and its share, and the
    high-risk, behavioural and mean interest rates."""
    hr = F.when(F.col("high_risk_flag") == 1, F.col("loan_amount")).otherwise(0.0)
    agg = fact_loans.agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("loan_amount").alias("total_exposure"),
        F.sum(hr).alias("high_risk_exposure"),
        mean_flag("high_risk_flag").alias("high_risk_rate"),
        mean_flag("behavioral_risk_flag").alias("behavioral_risk_rate"),
        F.avg("interest_rate").alias("avg_interest_rate"),
    )
    return agg.select(
        "loan_count", "total_exposure", "high_risk_exposure",
        safe_ratio("high_risk_exposure", "total_exposure").alias("high_risk_exposure_share"),
        "high_risk_rate", "behavioral_risk_rate", "avg_interest_rate",
    )


def macro_overlay(portfolio: DataFrame) -> DataFrame:
    """Monthly high-risk share and behavioural rate beside unemployment and
    the funds rate."""
    return portfolio.where(F.col("month_start").isNotNull()).select(
        "month_start", "high_risk_exposure_pct", "behavioral_risk_rate", "unemployment_rate", "fed_funds_rate"
    )


def risk_heatmap(fact_loans: DataFrame) -> DataFrame:
    """Count, exposure and risk rates per income band and raw grade."""
    keys = {"income_band": fill_default("income_band", UNKNOWN), "grade": fill_default("grade", UNKNOWN)}
    return fact_loans.withColumns(keys).groupBy("income_band", "grade").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("loan_amount").alias("exposure"),
        mean_flag("high_risk_flag").alias("high_risk_rate"),
        mean_flag("behavioral_risk_flag").alias("behavioral_risk_rate"),
        F.avg("interest_rate").alias("avg_interest_rate"),
    )


def product_concentration(fact_loans: DataFrame) -> DataFrame:
    """Exposure per loan purpose, its share of the book and its rank."""
    per = fact_loans.withColumn("loan_purpose", fill_default("loan_purpose", UNKNOWN)).groupBy(
        "loan_purpose").agg(F.sum("loan_amount").alias("exposure"))
    # One row per purpose: the unpartitioned windows see only these rows.
    everything = Window.partitionBy()
    return per.select(
        "loan_purpose", "exposure",
        safe_ratio(F.col("exposure"), F.sum("exposure").over(everything)).alias("share_of_total"),
        F.rank().over(Window.orderBy(F.col("exposure").desc_nulls_last())).cast("int").alias("exposure_rank"),
    )


def rate_vs_risk(fact_loans: DataFrame) -> DataFrame:
    """Per loan purpose: loans, exposure, mean rate and high-risk rate."""
    return fact_loans.withColumn("loan_purpose", fill_default("loan_purpose", UNKNOWN)).groupBy(
        "loan_purpose").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("loan_amount").alias("exposure"),
        F.avg("interest_rate").alias("avg_interest_rate"),
        mean_flag("high_risk_flag").alias("high_risk_rate"),
    )


def latest_complaint_change(monthly_view: DataFrame) -> DataFrame:
    """The monthly view's row with the largest month (none when empty)."""
    return monthly_view.where(F.col("month_start").isNotNull()).orderBy(F.col("month_start").desc()).limit(1)


def top_complaint_product(by_product: DataFrame) -> DataFrame:
    """The product with the most complaints (ties: smallest text) with its
    share of all complaints, rounded half away from zero to 4 places."""
    per = by_product.groupBy("product").agg(F.sum("complaints_count").cast("long").alias("complaints"))
    # One row per product, so the unpartitioned window sees only those rows.
    with_total = per.withColumn("total", F.sum("complaints").over(Window.partitionBy()).cast("long"))
    top = with_total.orderBy(F.col("complaints").desc(), F.col("product").asc_nulls_first()).limit(1)
    share = F.round(F.try_divide(F.col("complaints").cast("decimal(20,0)"), F.col("total").cast("decimal(20,0)")), 4)
    return top.select("product", "complaints", "total", share.cast("double").alias("share"))


def complaint_intensity(by_product: DataFrame) -> DataFrame:
    """Product-month counts with each product's share of its month."""
    w = Window.partitionBy("month_start")
    return by_product.select(
        "month_start", "product", F.col("complaints_count").cast("long").alias("complaints_count"),
        safe_ratio(F.col("complaints_count").cast("double"), F.sum("complaints_count").over(w)).alias("month_share"),
    )


def complaint_trend(monthly_view: DataFrame) -> DataFrame:
    """The monthly view with calendar labels."""
    return monthly_view.select(
        "month_start",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        quarter_label("month_start").alias("quarter"),
        "complaints_count", "mom_change", "mom_growth_rate",
    )
