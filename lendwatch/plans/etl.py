"""Cleaning, risk features and the star-schema tables.

Each builder takes DataFrames and returns a DataFrame; nothing is written
here (see ``plans.pipeline``). The loan features are one projection over the
deduplicated loan book; the only data-dependent constants are the loan
month window and the income quartile edges, each a handful of scalars
computed by a distributed aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from lendwatch.functions.dates import month_start, parse_feed_date, parse_issue_month, quarter_label
from lendwatch.functions.risk import (
    FIXED_INCOME_EDGES,
    INCOME_BANDS,
    UNKNOWN,
    band_by_edges,
    behavioral_risk_flag,
    emp_length_bucket,
    grade_score,
    high_risk_flag,
    risk_band,
)
from lendwatch.functions.text import grade_clean, term_bucket
from lendwatch.operators.cleaning import (
    clean_cells,
    drop_columns,
    ensure_columns,
    one_row_per_key,
    range_guards,
    require_columns,
    resolve_aliases,
    select_present,
)
from lendwatch.operators.dims import build_dimension, union_months
from lendwatch.operators.macro import align_series, monthly_series
from lendwatch.operators.quantiles import exact_quantile_list
from lendwatch.sources.tables import CPI, DFF, MACRO_VALUE_COLUMNS, UNRATE, RawInputs

LOAN_KEY = "loan_id"

# Joint-application fields, dropped from the processed loans.
JOINT_COLUMNS = ("annual_income_joint", "verification_income_joint", "debt_to_income_joint")

# Behaviour inputs; absent ones are added as all-NULL.
BEHAVIOUR_COLUMNS = (
    "months_since_last_delinqu",
    "months_since_90d_late",
    "num_accounts_120d_past_due",
    "num_historical_failed_to_pay",
    "account_never_delinqu_percent",
)

# Monthly macro output names per series.
MACRO_OUTPUT_NAMES = {
    UNRATE: "unemployment_rate",
    CPI: "cpi_inflation_proxy",
    DFF: "fed_funds_rate_avg",
}
MACRO_COLUMNS = tuple(MACRO_OUTPUT_NAMES.values())

# Complaint feed headers mapped to processed names. Both the feed's
# published headers and their lower-case underscore forms are accepted.
COMPLAINT_RENAMES: dict[str, str] = {
    "Date received": "date_received",
    "Product": "product",
    "Sub-product": "sub_product",
    "Issue": "issue",
    "Sub-issue": "sub_issue",
    "Consumer complaint narrative": "complaint_narrative",
    "Company public response": "company_public_response",
    "Company": "company",
    "State": "state",
    "ZIP code": "zip_code",
    "Tags": "tags",
    "Consumer consent provided?": "consumer_consent_provided",
    "Submitted via": "submitted_via",
    "Date sent to company": "date_sent_to_company",
    "Company response to consumer": "company_response",
    "Timely response?": "timely_response",
    "Consumer disputed?": "consumer_disputed",
    "Complaint ID": "complaint_id",
    "consumer_complaint_narrative": "complaint_narrative",
    "company_response_to_consumer": "company_response",
}

# Columns of the loan fact, in order.
FACT_LOANS_COLUMNS = (
    "loan_id", "issue_month_start", "loan_amount", "interest_rate", "installment", "balance",
    "loan_status", "high_risk_flag", "behavioral_risk_flag", "risk_band", "income_band",
    "emp_length_bucket", "term", "term_bucket", "loan_purpose", "grade", "sub_grade",
    "homeownership", "verified_income", "debt_to_income", "unemployment_rate",
    "cpi_inflation_proxy", "fed_funds_rate_avg",
)

BORROWER_ATTRS = ("homeownership", "verified_income", "income_band", "emp_length_bucket", "state")
PRODUCT_ATTRS = ("loan_purpose", "term", "term_bucket", "grade", "sub_grade", "disbursement_method",
                 "application_type")


# ---------------------------------------------------------------- loans

def standard_loans(loans: DataFrame) -> DataFrame:
    """Raw loans with standard column names and missing markers as NULL;
    every delivered row kept."""
    return clean_cells(resolve_aliases(loans))


def distinct_loans(loans: DataFrame) -> DataFrame:
    """One row per loan; re-delivered copies are identical."""
    df = standard_loans(loans)
    return one_row_per_key(df, LOAN_KEY) if LOAN_KEY in df.columns else df.distinct()


@dataclass(frozen=True)
class MonthWindow:
    first: date
    last: date


def loan_month_window(loans: DataFrame) -> MonthWindow:
    """First and last parsed issue month. Raises ``ValueError`` when the
    column is absent or no month parses. Two dates reach the driver."""
    require_columns(loans, ["issue_month"], "loan book")
    m = month_start(parse_issue_month("issue_month"))
    row = loans.agg(F.min(m).alias("lo"), F.max(m).alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("no issue_month value could be parsed")
    return MonthWindow(row["lo"], row["hi"])


def loan_month_window_frame(loans: DataFrame) -> DataFrame:
    w = loan_month_window(loans)
    schema = StructType([StructField("min_month", DateType()), StructField("max_month", DateType())])
    return loans.sparkSession.createDataFrame([(w.first, w.last)], schema)


def macro_monthly(inputs: RawInputs, window: MonthWindow, agg: str = "mean") -> DataFrame:
    """Monthly macro table inside the loan window, on the unemployment months."""
    series = {UNRATE: inputs.unrate, CPI: inputs.cpi, DFF: inputs.dff}
    monthly = {
        name: monthly_series(df, MACRO_VALUE_COLUMNS[name], MACRO_OUTPUT_NAMES[name], window.first,
                             window.last, agg=agg)
        for name, df in series.items()
    }
    return align_series(monthly[UNRATE], monthly[CPI], monthly[DFF]).select("month_start", *MACRO_COLUMNS)


def loan_features(df: DataFrame) -> DataFrame:
    """Adds the parsed issue month and the per-loan risk features."""
    df = ensure_columns(df, BEHAVIOUR_COLUMNS)
    cols: dict = {}
    if "issue_month" in df.columns:
        cols["issue_month_dt"] = parse_issue_month("issue_month")
        cols["issue_month_start"] = month_start(parse_issue_month("issue_month"))
    if "grade" in df.columns:
        gc = grade_clean("grade")
        cols["grade_clean"] = gc
        cols["grade_score"] = grade_score(gc)
        band = risk_band(gc)
    else:
        cols["grade_clean"] = F.lit(None).cast("string")
        cols["grade_score"] = F.lit(None).cast("int")
        band = F.lit(UNKNOWN)
    cols["risk_band"] = band
    cols["high_risk_flag"] = high_risk_flag(band)
    cols["behavioral_risk_flag"] = behavioral_risk_flag()
    df = df.withColumns(cols)
    if "emp_length" in df.columns:
        df = df.withColumn("emp_length_bucket", emp_length_bucket("emp_length"))
    if "term" in df.columns:
        df = df.withColumn("term_bucket", term_bucket("term"))
    return df


def guarded_loans(loans: DataFrame) -> DataFrame:
    """Distinct loans, joint fields dropped, value guards applied."""
    return range_guards(drop_columns(distinct_loans(loans), JOINT_COLUMNS))


def income_edges(guarded: DataFrame, income: str = "annual_income") -> list:
    """The exact 0, 0.25, 0.5, 0.75 and 1 quantiles of the guarded income
    over one row per loan (NULL entries when no income is valid)."""
    if income not in guarded.columns:
        return [None] * 5
    return exact_quantile_list(guarded, income, [0.0, 0.25, 0.5, 0.75, 1.0])


def income_rule(edges: list) -> str:
    """``quartile`` when the five edges are distinct numbers, else ``fixed``."""
    if any(e is None for e in edges) or len(set(edges)) < len(edges):
        return "fixed"
    return "quartile"


def with_income_band(guarded: DataFrame, edges: list | None = None, income: str = "annual_income") -> DataFrame:
    """Bands guarded income by the quartile edges, or by the fixed edges
    when quartile edges repeat. Right-closed; NULL income gives NULL."""
    if income not in guarded.columns:
        return guarded.withColumn("income_band", F.lit(None).cast("string"))
    if edges is None:
        edges = income_edges(guarded, income)
    inner = edges[1:4] if income_rule(edges) == "quartile" else list(FIXED_INCOME_EDGES)
    return guarded.withColumn("income_band", band_by_edges(income, inner, INCOME_BANDS))


def loans_processed(inputs: RawInputs, macro: DataFrame | None = None, income_band: bool = True,
                    macro_values: bool = True) -> DataFrame:
    """Processed loans: one row per loan with guards, features, income band
    and the macro values of the issue month.

    ``income_band=False`` leaves the band column out, which spares the
    whole-book quartile passes; ``macro_values=False`` leaves out the macro
    columns and their join, which spares the month window and the macro
    aggregates. Both are for work that does not read those columns."""
    require_columns(inputs.loans, ["issue_month"], "loan book")
    if macro is None and macro_values:
        macro = macro_monthly(inputs, loan_month_window(inputs.loans))
    guarded = guarded_loans(inputs.loans)
    featured = loan_features(with_income_band(guarded) if income_band else guarded)
    ordered = featured.select(
        *[c for c in featured.columns if c not in ("income_band", "emp_length_bucket", "term_bucket")],
        *[c for c in ("income_band", "emp_length_bucket", "term_bucket") if c in featured.columns],
    )
    if not macro_values:
        return ordered
    macro_side = macro.select(F.col("month_start"), *MACRO_COLUMNS)
    # The macro table has one row per month of the loan window: broadcast.
    return ordered.join(
        F.broadcast(macro_side), ordered["issue_month_start"] == macro_side["month_start"], "left"
    )


def fact_loans(processed: DataFrame) -> DataFrame:
    """The loan fact: the listed columns that exist, unchanged values."""
    return select_present(processed, FACT_LOANS_COLUMNS)


# ----------------------------------------------------------- complaints

def complaints_processed(complaints: DataFrame) -> DataFrame:
    """Renamed columns, missing markers as NULL and parsed dates; every row kept."""
    renames = {k: v for k, v in COMPLAINT_RENAMES.items() if k in complaints.columns}
    df = clean_cells(complaints.withColumnsRenamed(renames))
    require_columns(df, ["date_received"], "complaint feed")
    parsed = {"date_received": parse_feed_date("date_received")}
    if "date_sent_to_company" in df.columns:
        parsed["date_sent_to_company"] = parse_feed_date("date_sent_to_company")
    return df.withColumns(parsed)


def fact_complaints_monthly(processed: DataFrame) -> DataFrame:
    """Complaints per month of receipt: rows with a non-NULL id (or all rows
    when there is no id column); rows without a date are left out."""
    m = month_start("date_received")
    counted = F.count("complaint_id") if "complaint_id" in processed.columns else F.count(F.lit(1))
    return (
        processed.where(F.col("date_received").isNotNull())
        .groupBy(m.alias("month_start"))
        .agg(counted.alias("complaints_count"))
    )


def fact_complaints_by_product_month(processed: DataFrame) -> DataFrame:
    """Complaints per month and product as delivered; empty when there is no
    product column."""
    m = month_start("date_received")
    if "product" not in processed.columns:
        spark = processed.sparkSession
        return spark.createDataFrame([], "month_start date, product string, complaints_count bigint")
    counted = F.count("complaint_id") if "complaint_id" in processed.columns else F.count(F.lit(1))
    return (
        processed.where(F.col("date_received").isNotNull() & F.col("product").isNotNull())
        .groupBy(m.alias("month_start"), F.col("product"))
        .agg(counted.alias("complaints_count"))
    )


# ----------------------------------------------------------- dimensions

def dim_time(*month_columns: DataFrame) -> DataFrame:
    """Observed months (not a dense calendar) with year, month and quarter.
    Each argument is a one-column DataFrame of months."""
    months = union_months(*month_columns)
    return months.select(
        "month_start",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        quarter_label("month_start").alias("quarter"),
    )


def dim_borrower_segment(processed: DataFrame) -> DataFrame:
    attrs = [a for a in BORROWER_ATTRS if a in processed.columns]
    return build_dimension(processed, attrs, "borrower_segment_id")


def dim_loan_product(processed: DataFrame) -> DataFrame:
    attrs = [a for a in PRODUCT_ATTRS if a in processed.columns]
    return build_dimension(processed, attrs, "loan_product_id")
