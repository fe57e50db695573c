"""Loan-portfolio analytics over the processed loans and the loan fact."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.functions.numeric import pearson, safe_ratio
from lendwatch.operators.measures import mean_flag

CHARGED_OFF = "Charged Off"
FULLY_PAID = "Fully Paid"
# Statuses of loans behind on payments, from the grace period on.
DELINQUENT_STATUSES = ("In Grace Period", "Late (16-30 days)", "Late (31-120 days)")


def vintage_charge_off_rates(loans: DataFrame) -> DataFrame:
    """Charge-off rate and exposure per issue year and clean grade."""
    co = F.col("loan_status") == CHARGED_OFF
    agg = loans.where(F.col("issue_month_start").isNotNull()).groupBy(
        F.year("issue_month_start").alias("vintage"), "grade_clean").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(co).alias("charged_off"),
        F.sum("loan_amount").alias("exposure"),
        F.sum(F.when(co, F.col("loan_amount")).otherwise(F.lit(0.0))).alias("charged_off_exposure"),
    )
    return agg.select("vintage", "grade_clean", "loans", "charged_off",
                      (F.col("charged_off") / F.col("loans")).alias("charge_off_rate"), "exposure",
                      "charged_off_exposure")


def loan_status_mix_monthly(loans: DataFrame) -> DataFrame:
    """Loans, exposure and balance per issue month and status, with the
    status's share of the month's loans."""
    per = loans.groupBy("issue_month_start", "loan_status").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("exposure"), F.sum("balance").alias("balance"))
    # One row per (month, status): the month partitions hold a few rows each.
    w = Window.partitionBy("issue_month_start")
    return per.withColumn("share_of_month", F.col("loans") / F.sum("loans").over(w))


def exposure_concentration_hhi(loans: DataFrame, dimensions=("loan_purpose", "state", "grade_clean")) -> DataFrame:
    """Herfindahl index and top share of exposure per issue year across the
    categories of each dimension (NULL a category of its own)."""
    base = loans.where(F.col("issue_month_start").isNotNull() & F.col("loan_amount").isNotNull()).withColumn(
        "year", F.year("issue_month_start"))
    # One aggregate per dimension over (year, category), stacked by dimension.
    stacked = base.select(
        "year", "loan_amount",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("category"))
                            for d in dimensions])).alias("_d"),
    ).select("year", "_d.dimension", "_d.category", "loan_amount")
    per_cat = stacked.groupBy("year", "dimension", "category").agg(F.sum("loan_amount").alias("_e"))
    w = Window.partitionBy("year", "dimension")
    shares = per_cat.withColumn("_s", F.col("_e") / F.sum("_e").over(w))
    return shares.groupBy("year", "dimension").agg(
        F.count(F.lit(1)).alias("categories"),
        F.sum(F.col("_s") * F.col("_s")).alias("hhi"),
        F.max("_s").alias("top_share"),
    )


def state_risk_complaint_overlay(loans: DataFrame, complaints_current: DataFrame) -> DataFrame:
    """Per state and year: loans, exposure and high-risk share beside
    complaints and complaints per thousand loans. Both sides are aggregated
    to (state, year) before the full outer join."""
    hr = F.when(F.col("high_risk_flag") == 1, F.col("loan_amount")).otherwise(F.lit(0.0))
    lside = loans.where(F.col("state").isNotNull() & F.col("issue_month_start").isNotNull()).groupBy(
        "state", F.year("issue_month_start").alias("year")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("exposure"), F.sum(hr).alias("_hr"))
    cside = complaints_current.where(F.col("state").isNotNull() & F.col("date_received").isNotNull()).groupBy(
        "state", F.year("date_received").alias("year")).agg(F.count(F.lit(1)).alias("complaints"))
    joined = lside.join(cside, on=["state", "year"], how="full_outer")
    return joined.select(
        "state", "year",
        F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
        "exposure",
        safe_ratio("_hr", "exposure").alias("high_risk_share"),
        F.coalesce("complaints", F.lit(0)).cast("long").alias("complaints"),
        safe_ratio(F.lit(1000.0) * F.coalesce("complaints", F.lit(0)), F.coalesce("loans", F.lit(0))).alias(
            "complaints_per_1000_loans"),
    )


def risk_macro_correlation(portfolio: DataFrame, macro_columns=("unemployment_rate", "cpi_proxy", "fed_funds_rate"),
                           min_months: int = 3) -> DataFrame:
    """Pearson correlation over months between the high-risk exposure share
    and each macro column, NULL below ``min_months`` months or when a side
    is constant."""
    df = portfolio.where(F.col("month_start").isNotNull())
    y = F.col("high_risk_exposure_pct")
    rows = []
    for c in macro_columns:
        both = y.isNotNull() & F.col(c).isNotNull()
        xs, ys = F.when(both, F.col(c)), F.when(both, y)
        n = F.count_if(both)
        r = F.when((n >= min_months) & (F.stddev_pop(xs) > 0) & (F.stddev_pop(ys) > 0), pearson(xs, ys))
        rows.append(F.struct(F.lit(c).alias("macro_column"), n.alias("months"), r.alias("pearson_r")))
    return df.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))


def rate_outliers(loans: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Loans whose rate is more than ``threshold`` population standard
    deviations from their sub-grade's mean. Sub-grade statistics are one row
    per sub-grade; the join lets adaptive execution broadcast them once
    their measured size is known."""
    stats = loans.where(F.col("interest_rate").isNotNull()).groupBy("sub_grade").agg(
        F.avg("interest_rate").alias("sub_grade_mean"), F.stddev_pop("interest_rate").alias("_sd"))
    joined = loans.where(F.col("interest_rate").isNotNull()).join(stats, on="sub_grade", how="inner", )
    z = (F.col("interest_rate") - F.col("sub_grade_mean")) / F.col("_sd")
    return joined.where((F.col("_sd") > 0) & (F.abs(F.col("interest_rate") - F.col("sub_grade_mean")) > F.lit(threshold) * F.col("_sd"))).select(
        "loan_id", "sub_grade", "interest_rate", "sub_grade_mean", z.alias("z"))


def _measures_by_dim(loans: DataFrame, dim: DataFrame, attrs, id_col: str, measures) -> DataFrame:
    """``measures`` of the loans behind each id of ``dim``, which holds every
    attribute tuple once; NULL matches NULL. Loans are aggregated per tuple
    first, so the join sees one row for each however many loans share it."""
    per_tuple = loans.groupBy(*[F.col(a).alias(f"_{a}") for a in attrs]).agg(*measures)
    cond = reduce(and_, [per_tuple[f"_{a}"].eqNullSafe(dim[a]) for a in attrs])
    return per_tuple.join(dim, cond).select(id_col, *[c for c in per_tuple.columns if not c.startswith("_")])


def segment_exposure_by_dim(loans: DataFrame, dim: DataFrame, attrs) -> DataFrame:
    """Exposure and risk rates per borrower segment id."""
    return _measures_by_dim(loans, dim, attrs, "borrower_segment_id", [
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("exposure"),
        mean_flag("high_risk_flag").alias("high_risk_rate"), mean_flag("behavioral_risk_flag").alias("behavioral_risk_rate")])


def product_exposure_by_dim(loans: DataFrame, dim: DataFrame, attrs) -> DataFrame:
    """Exposure, mean rate and charge-offs per loan product id."""
    return _measures_by_dim(loans, dim, attrs, "loan_product_id", [
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("exposure"),
        F.avg("interest_rate").alias("avg_interest_rate"),
        F.count_if(F.col("loan_status") == CHARGED_OFF).alias("charged_off")])


def delinquency_by_grade(loans: DataFrame) -> DataFrame:
    """Per clean grade (NULL a group): loans, loans behind on payments (in
    grace period or late) and their share, charged-off share, and the
    outstanding balance of the loans behind -- the early-warning view of
    where the book is slipping."""
    late = F.col("loan_status").isin(*DELINQUENT_STATUSES)
    n = F.count(F.lit(1))
    return loans.groupBy("grade_clean").agg(
        n.alias("loans"),
        F.count_if(late).alias("delinquent"),
        (F.count_if(late) / n).alias("delinquent_share"),
        (F.count_if(F.col("loan_status") == CHARGED_OFF) / n).alias("charged_off_share"),
        F.sum(F.when(late, F.col("balance")).otherwise(F.lit(0.0))).alias("delinquent_balance"),
    )


def runoff_projection(loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per future month and risk band: the open loans, the interest and
    principal they pay and the balance left; and, as a second frame, number
    and balance of the open loans left out because they would never be repaid
    or lack a rate or an installment.

    A loan of balance B at monthly rate i with installment P still owes
    B (1+i)^k - P ((1+i)^k - 1) / i after k payments, so its whole schedule
    follows without stepping through the months."""
    i, b, p = F.col("interest_rate") / 1200, F.col("balance"), F.col("installment")
    payable = F.coalesce((p > b * i) & (i >= 0), F.lit(False))
    opened = loans.where(b > 0).select("risk_band", b.alias("b"), p.alias("p"), i.alias("i"), payable.alias("payable"))
    left_out = opened.where("not payable").agg(F.count(F.lit(1)).alias("loans"), F.coalesce(F.sum("b"), F.lit(0.0)).alias("balance"))

    i, b, p, k = F.col("i"), F.col("b"), F.col("p"), F.col("months_ahead")
    exact = F.when(i == 0, b / p).otherwise(-F.log1p(-b * i / p) / F.log1p(i))
    # A balance that the last installment just repays must not leave a month of rounding.
    payments = F.greatest(F.ceil(exact - 1e-9), F.lit(1)).cast("int")
    months = opened.where("payable").withColumn("payments", payments).withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.col("payments"))))

    def owed(n: Column) -> Column:
        growth = F.expm1(n * F.log1p(i))
        return F.when(i == 0, b - n * p).otherwise(b + growth * (b - p / i))

    before = owed(k - 1)
    after = F.when(k == F.col("payments"), 0.0).otherwise(owed(k))
    paid = months.select("months_ahead", "risk_band", (before * i).alias("interest"), (before - after).alias("principal"), after.alias("after"))
    plan = paid.groupBy("months_ahead", "risk_band").agg(
        F.count(F.lit(1)).alias("open_loans"), F.sum("interest").alias("interest"), F.sum("principal").alias("principal"), F.sum("after").alias("closing_balance"))
    return plan, left_out
