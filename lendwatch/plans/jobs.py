"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
raw Parquet inputs and returns a DataFrame.

These chain the builders of ``plans`` the way a scheduled job would. Jobs
that write tables put them below the session's shared folder
(``spark.checkpoint.dir``), under ``lendwatch/``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.functions.dates import utc_date
from lendwatch.plans import approximate, complaints, dashboards, drivers, etl, history, models, pipeline, portfolio, releases, reports, signals, star, views
from lendwatch.sources.csv import CSV_WRITE_OPTIONS, read_export
from lendwatch.sources.published import publish, write_version
from lendwatch.sources.sinks import replace_table, write_partitioned
from lendwatch.sources.tables import COMPLAINTS, table_path
from lendwatch.streaming import complaints as streams
from lendwatch.session import delivery_database, ensure_checkpoint_dir, shared_path
from lendwatch.sources.tables import read_raw_inputs

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, base: str):
    ensure_checkpoint_dir(spark)
    return read_raw_inputs(spark, base)


def _stored(spark: SparkSession, base: str, **tables: DataFrame) -> DataFrame:
    """Write tables where the full run keeps them and publish them; the first
    one as written, which no later run changes."""
    root = shared_path(spark, "etl")
    versions = {name: write_version(df, pipeline.table_path(root, name)) for name, df in tables.items()}
    publish(spark, delivery_database(base), versions)
    return spark.read.parquet(next(iter(versions.values())))


# ------------------------------------------------------------ ETL tables

def loan_month_window(spark: SparkSession, base: str) -> DataFrame:
    """First and last issue month of the loan book."""
    return etl.loan_month_window_frame(_inputs(spark, base).loans)


def macro_monthly_build(spark: SparkSession, base: str) -> DataFrame:
    """Monthly macro means inside the loan window, on unemployment months."""
    macro = _macro_monthly(spark, base).checkpoint()
    return _stored(spark, base, macro_monthly_processed=macro, fact_macro_monthly=macro)


def _macro_monthly(spark: SparkSession, base: str) -> DataFrame:
    inputs = _inputs(spark, base)
    return etl.macro_monthly(inputs, etl.loan_month_window(inputs.loans))


def macro_monthly_last(spark: SparkSession, base: str) -> DataFrame:
    """As ``macro_monthly_build`` with each month's last observed value."""
    inputs = _inputs(spark, base)
    return etl.macro_monthly(inputs, etl.loan_month_window(inputs.loans), agg="last")


def loan_risk_features(spark: SparkSession, base: str) -> DataFrame:
    """Per-loan grade, risk band, flags and buckets."""
    loans = etl.loan_features(etl.distinct_loans(_inputs(spark, base).loans))
    return loans.select(
        "loan_id", "grade_clean", "grade_score", "risk_band", "high_risk_flag", "behavioral_risk_flag",
        "emp_length_bucket", "term_bucket",
    )


def income_band_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Each loan's guarded income and its quartile (or fixed-edge) band."""
    guarded = etl.guarded_loans(_inputs(spark, base).loans)
    return etl.with_income_band(guarded).select("loan_id", "annual_income", "income_band")


def income_quartile_edges(spark: SparkSession, base: str) -> DataFrame:
    """The five income edges and the banding rule they select."""
    edges = etl.income_edges(etl.guarded_loans(_inputs(spark, base).loans))
    rule = etl.income_rule(edges)
    rows = [(q, e, rule) for q, e in zip([0.0, 0.25, 0.5, 0.75, 1.0], edges)]
    return spark.createDataFrame(rows, "q double, edge double, rule string")


def loans_processed_build(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned loans with features, income band and macro values."""
    return _stored(spark, base, loans_processed=etl.loans_processed(_inputs(spark, base)))


def fact_loans_build(spark: SparkSession, base: str) -> DataFrame:
    """The loan fact."""
    return _stored(spark, base, fact_loans=etl.fact_loans(etl.loans_processed(_inputs(spark, base))))


def complaints_processed_build(spark: SparkSession, base: str) -> DataFrame:
    """The complaint feed renamed, with missing markers NULL and dates parsed."""
    return _stored(spark, base, complaints_processed=etl.complaints_processed(_inputs(spark, base).complaints))


def fact_complaints_monthly_build(spark: SparkSession, base: str) -> DataFrame:
    """Complaints per month of receipt."""
    processed = etl.complaints_processed(_inputs(spark, base).complaints)
    return _stored(spark, base, fact_complaints_monthly=etl.fact_complaints_monthly(processed))


def fact_complaints_by_product_month_build(spark: SparkSession, base: str) -> DataFrame:
    """Complaints per month of receipt and product."""
    processed = etl.complaints_processed(_inputs(spark, base).complaints)
    return _stored(spark, base, fact_complaints_by_product_month=etl.fact_complaints_by_product_month(processed))


def dim_time_build(spark: SparkSession, base: str) -> DataFrame:
    """Observed months of loans, macro values and complaints."""
    inputs = _inputs(spark, base)
    macro = etl.macro_monthly(inputs, etl.loan_month_window(inputs.loans))
    monthly = etl.fact_complaints_monthly(etl.complaints_processed(inputs.complaints))
    loans = etl.loans_processed(inputs, income_band=False, macro_values=False)
    months = [loans.select("issue_month_start"), macro.select("month_start"), monthly.select("month_start")]
    return _stored(spark, base, dim_time=etl.dim_time(*months))


def dim_borrower_segment_build(spark: SparkSession, base: str) -> DataFrame:
    """Borrower segment dimension."""
    loans = etl.loans_processed(_inputs(spark, base), macro_values=False)
    return _stored(spark, base, dim_borrower_segment=etl.dim_borrower_segment(loans))


def dim_loan_product_build(spark: SparkSession, base: str) -> DataFrame:
    """Loan product dimension."""
    loans = etl.loans_processed(_inputs(spark, base), income_band=False, macro_values=False)
    return _stored(spark, base, dim_loan_product=etl.dim_loan_product(loans))


# ------------------------------------------------------------------ views

def _typed_loan_star(spark: SparkSession, base: str, income_band: bool = True, macro_table: bool = True):
    """The typed loan fact (without its own macro copies, which no view
    reads) and, when asked, the typed monthly macro table."""
    inputs = _inputs(spark, base)
    macro = etl.macro_monthly(inputs, etl.loan_month_window(inputs.loans)) if macro_table else None
    loans = etl.fact_loans(etl.loans_processed(inputs, income_band=income_band, macro_values=False))
    if macro is None:
        return star.typed_star({"fact_loans": loans})["fact_loans"], None
    typed = star.typed_star({"fact_loans": loans, "fact_macro_monthly": macro})
    return typed["fact_loans"], typed["fact_macro_monthly"]


def _typed_complaint_star(spark: SparkSession, base: str):
    processed = etl.complaints_processed(_inputs(spark, base).complaints)
    typed = star.typed_star({
        "fact_complaints_monthly": etl.fact_complaints_monthly(processed),
        "fact_complaints_by_product_month": etl.fact_complaints_by_product_month(processed),
    })
    return typed["fact_complaints_monthly"], typed["fact_complaints_by_product_month"]


def portfolio_monthly_view(spark: SparkSession, base: str) -> DataFrame:
    """Monthly exposure, high-risk share, rates and macro values."""
    fact, macro = _typed_loan_star(spark, base, income_band=False)
    return views.portfolio_monthly(fact, macro)


def risk_by_segment_view(spark: SparkSession, base: str) -> DataFrame:
    """Exposure and risk per month and borrower segment."""
    fact, _ = _typed_loan_star(spark, base, macro_table=False)
    return views.risk_by_segment(fact)


def risk_by_product_view(spark: SparkSession, base: str) -> DataFrame:
    """Exposure and risk per month, purpose, term bucket and grade."""
    fact, _ = _typed_loan_star(spark, base, income_band=False, macro_table=False)
    return views.risk_by_product(fact)


def complaints_monthly_view(spark: SparkSession, base: str) -> DataFrame:
    """Monthly complaint volume with month-over-month change and growth."""
    monthly, _ = _typed_complaint_star(spark, base)
    return views.complaints_monthly(monthly)


def complaints_product_month_view(spark: SparkSession, base: str) -> DataFrame:
    """Product-month complaint counts as served."""
    _, by_product = _typed_complaint_star(spark, base)
    return views.complaints_product_month(by_product)


# ------------------------------------------------------------- dashboards

def _fact_loans(spark: SparkSession, base: str, income_band: bool = False, macro_values: bool = False) -> DataFrame:
    """The loan fact; the income band and macro values only when the
    caller reads them."""
    return etl.fact_loans(etl.loans_processed(_inputs(spark, base), income_band=income_band,
                                              macro_values=macro_values))


def executive_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline portfolio figures."""
    return dashboards.executive_kpis(_fact_loans(spark, base))


def macro_overlay(spark: SparkSession, base: str) -> DataFrame:
    """Monthly risk beside unemployment and the funds rate."""
    return dashboards.macro_overlay(portfolio_monthly_view(spark, base))


def risk_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Count, exposure and risk by income band and grade."""
    return dashboards.risk_heatmap(_fact_loans(spark, base, income_band=True))


def product_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Exposure per purpose with share and rank."""
    return dashboards.product_concentration(_fact_loans(spark, base))


def rate_vs_risk(spark: SparkSession, base: str) -> DataFrame:
    """Mean rate against high-risk rate per purpose."""
    return dashboards.rate_vs_risk(_fact_loans(spark, base))


def latest_complaint_change(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month change for the latest month."""
    return dashboards.latest_complaint_change(complaints_monthly_view(spark, base))


def top_complaint_product(spark: SparkSession, base: str) -> DataFrame:
    """The leading product and its share."""
    processed = etl.complaints_processed(_inputs(spark, base).complaints)
    return dashboards.top_complaint_product(etl.fact_complaints_by_product_month(processed))


def complaint_intensity(spark: SparkSession, base: str) -> DataFrame:
    """Product-month counts with shares of the month."""
    processed = etl.complaints_processed(_inputs(spark, base).complaints)
    return dashboards.complaint_intensity(etl.fact_complaints_by_product_month(processed))


def complaint_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly complaint series with calendar labels."""
    return dashboards.complaint_trend(complaints_monthly_view(spark, base))


def dashboard_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Release the datasets of all three dashboards together; their control totals."""
    return releases.release_dashboards(spark, _inputs(spark, base), shared_path(spark, "dashboards"), delivery_database(base))


# -------------------------------------------------------- written outputs

def etl_full_run(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole job and write its ten tables below the shared folder."""
    return pipeline.run_etl(spark, _inputs(spark, base), shared_path(spark, "etl"), delivery_database(base))


def etl_restart_after_failure(spark: SparkSession, base: str) -> DataFrame:
    """Rerun the whole job over whatever an earlier, possibly interrupted,
    run of it left behind; its tables appear only when all are complete, so
    the result is that of one clean run."""
    return pipeline.run_etl(spark, _inputs(spark, base), shared_path(spark, "etl"), delivery_database(base))


# --------------------------------------------------------------- reports


def dataset_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Rows and columns of each raw input."""
    return reports.dataset_inventory(_inputs(spark, base))


def missing_value_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing share of every raw column."""
    return reports.missing_value_profile(_inputs(spark, base))


def schema_profile(spark: SparkSession, base: str) -> DataFrame:
    """Column names and types of the raw inputs."""
    return reports.schema_profile(spark, _inputs(spark, base))


def input_date_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Parsed range and failures of every raw date column."""
    return reports.input_date_ranges(_inputs(spark, base))


def loan_status_top10(spark: SparkSession, base: str) -> DataFrame:
    """Ten most frequent loan statuses."""
    return reports.loan_status_top10(_inputs(spark, base).loans)


def emp_length_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of every employment length."""
    return reports.emp_length_counts(_inputs(spark, base).loans)


def grade_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of every raw grade label."""
    return reports.grade_counts(_inputs(spark, base).loans)


def complaint_product_top10(spark: SparkSession, base: str) -> DataFrame:
    """Ten most frequent raw products."""
    return reports.complaint_product_top10(_inputs(spark, base).complaints)


def interest_rate_summary(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of the raw interest rate."""
    return reports.interest_rate_summary(_inputs(spark, base).loans)


def income_missing_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of loans without a usable income."""
    return reports.income_missing_share(_inputs(spark, base).loans)


def macro_window_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Macro observations in the default window, 2018 Q1."""
    return reports.macro_window_coverage(_inputs(spark, base))


def macro_debug_report(spark: SparkSession, base: str) -> DataFrame:
    """Range, completeness and window coverage per macro series."""
    return reports.macro_debug_report(_inputs(spark, base))


def macro_join_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Missing share of each aligned macro column."""
    return reports.macro_join_coverage(_macro_monthly(spark, base))


def fact_loans_macro_null_check(spark: SparkSession, base: str) -> DataFrame:
    """Share of loans without macro values."""
    return reports.fact_loans_macro_null_check(_fact_loans(spark, base, macro_values=True))


def loan_input_validation(spark: SparkSession, base: str) -> DataFrame:
    """Checks of the raw loan book."""
    return reports.loan_input_validation(_inputs(spark, base).loans)


def complaint_input_validation(spark: SparkSession, base: str) -> DataFrame:
    """Checks of the raw complaint feed."""
    return reports.complaint_input_validation(_inputs(spark, base).complaints)


def exploration_report(spark: SparkSession, base: str) -> DataFrame:
    """All pre-modelling profiles in one table."""
    return reports.exploration_report(spark, _inputs(spark, base))


# ------------------------------------------------------------ complaints

def _processed_complaints(spark: SparkSession, base: str) -> DataFrame:
    return etl.complaints_processed(_inputs(spark, base).complaints)


def _current(spark: SparkSession, base: str) -> DataFrame:
    """The kept table of current complaints, brought up to date first. Reports
    read only their own columns of it."""
    kept = complaints.CurrentComplaints(spark, table_path(base, COMPLAINTS), delivery_database(base), shared_path(spark, "etl", "kept"))
    return kept.up_to_date()


def complaints_current_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge new feed files into the table of current complaints."""
    return _current(spark, base)


def complaints_incremental_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the feed one publication day at a time; per-day counts."""
    state = shared_path(spark, "complaint_merge", delivery_database(base))
    return complaints.ComplaintMerger(spark, state).merge(_processed_complaints(spark, base))


def complaint_history_build(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each complaint with its period of validity."""
    return _stored(spark, base, complaint_history=history.complaint_history(_processed_complaints(spark, base)))


def _latest_published(spark: SparkSession, base: str):
    """UTC date of the feed's last publication."""
    return _inputs(spark, base).complaints.agg(F.max(utc_date("published_at"))).first()[0]


def complaint_backlog_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Unanswered complaints at each month's end, as the feed stood then."""
    versions = history.complaint_history(_processed_complaints(spark, base))
    return history.backlog_monthly(versions, _latest_published(spark, base))


def emerging_complaint_terms(spark: SparkSession, base: str) -> DataFrame:
    """Words that suddenly spread in complaint narratives."""
    return signals.emerging_terms(_current(spark, base))


def complaint_risk_lead_lag(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of complaint changes with later changes of portfolio risk."""
    by_product = etl.fact_complaints_by_product_month(_processed_complaints(spark, base))
    return signals.complaint_risk_lead_lag(by_product, portfolio_monthly_view(spark, base), _latest_published(spark, base))


def complaint_late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Late publication per month of receipt."""
    return complaints.late_arrival_report(_processed_complaints(spark, base))


def complaint_version_report(spark: SparkSession, base: str) -> DataFrame:
    """Complaints published more than once."""
    return complaints.version_report(_inputs(spark, base).complaints)


def company_response_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Per-company response shares."""
    return complaints.response_scorecard(_current(spark, base))


def company_complaint_spike_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Company-months with a complaint spike."""
    return complaints.spike_alerts(_current(spark, base))


def company_top10_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Top companies per month of receipt."""
    return complaints.company_top_by_month(_current(spark, base))


def complaint_handling_lag(spark: SparkSession, base: str) -> DataFrame:
    """Receipt-to-forwarding days per product."""
    return complaints.handling_lag(_current(spark, base))


def complaint_channel_mix(spark: SparkSession, base: str) -> DataFrame:
    """Submission channel shares per year."""
    return complaints.channel_mix(_current(spark, base))


def complaint_issue_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Top issues per product."""
    return complaints.issue_ranking(_current(spark, base))


def complaint_state_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Complaints per state and month."""
    return complaints.state_monthly(_current(spark, base))


def narrative_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent narrative words per product."""
    return complaints.narrative_terms(_current(spark, base))


def complaints_ewma_trend(spark: SparkSession, base: str) -> DataFrame:
    """Exponentially smoothed monthly complaint volume."""
    from lendwatch.operators.timeseries import ewma
    monthly = etl.fact_complaints_monthly(_processed_complaints(spark, base))
    return ewma(monthly, "complaints_count", 0.3).select("month_start", "complaints_count", "ewma")


# ------------------------------------------------------------- portfolio

def _processed_loans(spark: SparkSession, base: str, income_band: bool = False) -> DataFrame:
    """Processed loans without macro values; the income band only when the
    caller reads it."""
    return etl.loans_processed(_inputs(spark, base), income_band=income_band, macro_values=False)


def duplicate_loan_report(spark: SparkSession, base: str) -> DataFrame:
    """Loans delivered more than once."""
    loans = _inputs(spark, base).loans
    return loans.groupBy("loan_id").agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def vintage_charge_off_rates(spark: SparkSession, base: str) -> DataFrame:
    """Charge-off rate by vintage and grade."""
    return portfolio.vintage_charge_off_rates(_processed_loans(spark, base))


def loan_status_mix_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Loans, exposure and balance per month and status."""
    return portfolio.loan_status_mix_monthly(_processed_loans(spark, base))


def exposure_concentration_hhi(spark: SparkSession, base: str) -> DataFrame:
    """Herfindahl concentration of exposure per year."""
    return portfolio.exposure_concentration_hhi(_processed_loans(spark, base))


def state_risk_complaint_overlay(spark: SparkSession, base: str) -> DataFrame:
    """Loan risk beside complaint volume per state and year."""
    return portfolio.state_risk_complaint_overlay(
        _processed_loans(spark, base), _current(spark, base))


def risk_macro_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of high-risk share with the macro series."""
    return portfolio.risk_macro_correlation(portfolio_monthly_view(spark, base))


def delinquency_by_grade(spark: SparkSession, base: str) -> DataFrame:
    """Loans behind on payments per clean grade."""
    return portfolio.delinquency_by_grade(_processed_loans(spark, base))


def portfolio_runoff_projection(spark: SparkSession, base: str) -> DataFrame:
    """Repayment of the open loans, month by month and per risk band."""
    plan, left_out = portfolio.runoff_projection(_processed_loans(spark, base))
    row = left_out.first()
    log.info("open loans left out of the projection: %s, balance %s", row["loans"], row["balance"])
    return plan


def risk_driver_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Loan, borrower, behaviour and macro traits by how well each tells
    charged-off from repaid loans."""
    return drivers.risk_driver_ranking(etl.loans_processed(_inputs(spark, base)))


def portfolio_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """How far each year's new loans differ from the year before, by trait."""
    return drivers.portfolio_drift(_processed_loans(spark, base, income_band=True))


def rate_outlier_loans(spark: SparkSession, base: str) -> DataFrame:
    """Loans with a rate far from their sub-grade's."""
    return portfolio.rate_outliers(_processed_loans(spark, base))


def segment_exposure_by_dim(spark: SparkSession, base: str) -> DataFrame:
    """Exposure per borrower segment id."""
    loans = _processed_loans(spark, base, income_band=True)
    return portfolio.segment_exposure_by_dim(loans, etl.dim_borrower_segment(loans), etl.BORROWER_ATTRS)


def product_exposure_by_dim(spark: SparkSession, base: str) -> DataFrame:
    """Exposure and charge-offs per loan product id."""
    loans = _processed_loans(spark, base)
    return portfolio.product_exposure_by_dim(loans, etl.dim_loan_product(loans), etl.PRODUCT_ATTRS)


# ----------------------------------------------------------- approximate

def approx_income_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate income quartiles."""
    return approximate.approx_income_quantiles(etl.guarded_loans(_inputs(spark, base).loans))


def approx_distinct_companies_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct companies per month."""
    return approximate.approx_distinct_companies_monthly(_processed_complaints(spark, base))


def approx_complaint_heavy_hitters(spark: SparkSession, base: str) -> DataFrame:
    """Companies with at least 1% of complaint rows."""
    return approximate.approx_complaint_heavy_hitters(_inputs(spark, base).complaints)


def approx_rate_percentiles_by_grade(spark: SparkSession, base: str) -> DataFrame:
    """Approximate rate percentiles per clean grade."""
    return approximate.approx_rate_percentiles_by_grade(_processed_loans(spark, base))


# ---------------------------------------------------------------- models

def charge_off_model(spark: SparkSession, base: str) -> DataFrame:
    """Charge-off probability of every loan."""
    scores, _ = models.charge_off_model(_processed_loans(spark, base))
    return scores


def complaint_product_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Predicted product of every complaint with a narrative."""
    predictions, _ = models.complaint_product_classifier(_current(spark, base))
    return predictions


def borrower_kmeans_segments(spark: SparkSession, base: str) -> DataFrame:
    """Data-driven borrower segments."""
    return models.borrower_kmeans_segments(_processed_loans(spark, base))


def complaint_volume_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next months of complaint volume per product."""
    by_product = etl.fact_complaints_by_product_month(_processed_complaints(spark, base))
    return models.complaint_volume_forecast(by_product)


# ------------------------------------------------------ star and exports


def _counts_frame(spark: SparkSession, counts: dict, key: str) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), f"{key} string, row_count bigint")


def _etl_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The ten ETL tables, written once and read back."""
    return pipeline.write_tables(spark, _inputs(spark, base), shared_path(spark, "etl"), delivery_database(base))


def _star_database(base: str) -> str:
    return f"{delivery_database(base)}_star"


def star_schema_load(spark: SparkSession, base: str) -> DataFrame:
    """Create the analytics database and load the seven star tables."""
    database = _star_database(base)
    counts = star.save_star_schema(spark, _etl_tables(spark, base), database, shared_path(spark, "warehouse", database))
    return _counts_frame(spark, counts, "table_name")


def reporting_views_register(spark: SparkSession, base: str) -> DataFrame:
    """Load the star tables, then create or replace the five views."""
    star_schema_load(spark, base)
    return _counts_frame(spark, star.register_views(spark, _star_database(base)), "view_name")


def star_constraint_check(spark: SparkSession, base: str) -> DataFrame:
    """Key and text-length violations in the star tables as last loaded; they
    are loaded now if the catalog has none."""
    database = _star_database(base)
    if not all(spark.catalog.tableExists(f"{database}.{name}") for name in star.STAR_TABLES):
        star_schema_load(spark, base)
    return star.constraint_violations(star.loaded_tables(spark, database))


def analytics_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the ten ETL tables as headed CSV folders below the shared folder."""
    out = shared_path(spark, "export", delivery_database(base))
    counts = {}
    for name, df in _etl_tables(spark, base).items():
        path = f"{out}/{name}"
        replace_table(df, path, fmt="csv", options=CSV_WRITE_OPTIONS)
        counts[name] = read_export(spark, path, df.schema).count()
    return _counts_frame(spark, counts, "table_name")


def fact_loans_partitioned_write(spark: SparkSession, base: str) -> DataFrame:
    """Write the loan fact partitioned by issue month and report the rows
    of each partition as read back."""
    path = shared_path(spark, "layout", "fact_loans")
    write_partitioned(_fact_loans(spark, base, income_band=True, macro_values=True), path, "issue_month_start", ["loan_purpose", "grade", "loan_status"])
    back = spark.read.parquet(path)
    return back.groupBy("issue_month_start").agg(F.count(F.lit(1)).alias("row_count"))


# ------------------------------------------------------------- streaming


def _stream_dir(spark: SparkSession, base: str, *parts: str) -> str:
    return shared_path(spark, "stream", delivery_database(base), *parts)


def complaints_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the feed into the processed complaint table."""
    ensure_checkpoint_dir(spark)
    table = _stream_dir(spark, base, "complaints_processed")
    q = streams.start_ingest(spark, table_path(base, COMPLAINTS), table, _stream_dir(spark, base, "ckpt_ingest"))
    streams.run_to_end(q)
    return spark.read.parquet(table)


def complaints_stream_monthly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Monthly complaint counts kept up to date from the stream."""
    ensure_checkpoint_dir(spark)
    table = _stream_dir(spark, base, "fact_complaints_monthly")
    q = streams.start_monthly_counts(spark, table_path(base, COMPLAINTS), table,
                                     _stream_dir(spark, base, "ckpt_monthly"))
    streams.run_to_end(q)
    return spark.read.parquet(table)


def complaints_stream_current_state(spark: SparkSession, base: str) -> DataFrame:
    """Current version of each complaint kept up to date from the stream."""
    complaints_stream_ingest(spark, base)
    return streams.read_current(spark, _stream_dir(spark, base, "complaints_processed"))
