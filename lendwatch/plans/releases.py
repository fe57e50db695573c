"""The datasets behind the dashboards, released together.

A release computes all datasets from one copy of the loan fact and the
complaint counts and writes them to a folder of its own. One small catalog
table lists where the current datasets are; pointing it to the new list is the
only change that readers see, so they get all datasets of one release or all of
the one before.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.operators.profiling import long_rows
from lendwatch.plans import dashboards, etl, star, views
from lendwatch.sources.published import publish, write_version
from lendwatch.sources.tables import RawInputs

DASHBOARDS = {
    "executive": ("executive_kpis", "macro_overlay"),
    "segmentation": ("risk_heatmap", "product_concentration", "rate_vs_risk"),
    "complaints": ("latest_complaint_change", "top_complaint_product", "complaint_intensity", "complaint_trend"),
}
RELEASED = "dashboard_datasets"
LOAN_COLUMNS = ("issue_month_start", "loan_amount", "interest_rate", "high_risk_flag", "behavioral_risk_flag", "income_band", "loan_purpose", "grade")


def dashboard_datasets(inputs: RawInputs, folder: str) -> dict[str, DataFrame]:
    """The nine datasets. What they share is written below ``folder`` first, so
    that the raw inputs are read once and all datasets show the same state."""
    spark = inputs.loans.sparkSession

    def shared(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/shared/{name}")
        return spark.read.parquet(f"{folder}/shared/{name}")

    macro = etl.macro_monthly(inputs, etl.loan_month_window(inputs.loans))
    loans = etl.fact_loans(etl.loans_processed(inputs, macro_values=False))
    loans = shared("loans", loans.select(*[c for c in LOAN_COLUMNS if c in loans.columns]))
    complaints = etl.complaints_processed(inputs.complaints)
    by_product = shared("complaints_by_product", etl.fact_complaints_by_product_month(complaints))
    monthly = shared("complaints_monthly", etl.fact_complaints_monthly(complaints))
    typed = star.typed_star({
        "fact_loans": loans, "fact_macro_monthly": macro,
        "fact_complaints_monthly": monthly, "fact_complaints_by_product_month": by_product,
    })
    monthly_view = views.complaints_monthly(typed["fact_complaints_monthly"])
    return {
        "executive_kpis": dashboards.executive_kpis(loans),
        "macro_overlay": dashboards.macro_overlay(views.portfolio_monthly(typed["fact_loans"], typed["fact_macro_monthly"])),
        "risk_heatmap": dashboards.risk_heatmap(loans),
        "product_concentration": dashboards.product_concentration(loans),
        "rate_vs_risk": dashboards.rate_vs_risk(loans),
        "latest_complaint_change": dashboards.latest_complaint_change(monthly_view),
        "top_complaint_product": dashboards.top_complaint_product(by_product),
        "complaint_intensity": dashboards.complaint_intensity(by_product),
        "complaint_trend": dashboards.complaint_trend(monthly_view),
    }


def control_totals(df: DataFrame) -> DataFrame:
    """``(measure, row_count, filled, total)`` for each numeric column; the
    total of a column without values is NULL."""
    measures = [name for name, kind in df.dtypes if kind in ("int", "bigint", "double")]
    sums = [c for m in measures for c in (F.count(m).alias(f"{m} filled"), F.sum(F.col(m).cast("double")).alias(f"{m} total"))]
    wide = df.agg(F.count("*").alias("rows"), *sums)
    return long_rows(wide, [(("lit", m), "rows", f"{m} filled", f"{m} total") for m in measures], ["measure", "row_count", "filled", "total"])


def release_dashboards(spark: SparkSession, inputs: RawInputs, out_root: str, database: str) -> DataFrame:
    """Write all datasets and make them the current ones in ``database``. A run
    that fails changes nothing for readers. Returns the control totals of what
    was written: (dashboard, dataset, measure, row_count, filled, total)."""
    folder = f"{out_root.rstrip('/')}/{uuid.uuid4().hex}"
    datasets = dashboard_datasets(inputs, folder)
    listed, totals = [], []
    for dashboard, names in DASHBOARDS.items():
        for name in names:
            path = write_version(datasets[name].coalesce(1), f"{folder}/{name}")
            listed.append((dashboard, name, path))
            totals.append(control_totals(spark.read.parquet(path)).select(F.lit(dashboard).alias("dashboard"), F.lit(name).alias("dataset"), "*"))
    release = spark.createDataFrame(listed, "dashboard string, dataset string, folder string").coalesce(1)
    publish(spark, database, {RELEASED: write_version(release, f"{folder}/{RELEASED}")})
    return reduce(DataFrame.union, totals)


def released_datasets(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The current datasets by name, all from one release."""
    return {r["dataset"]: spark.read.parquet(r["folder"]) for r in spark.table(f"`{database}`.`{RELEASED}`").collect()}
