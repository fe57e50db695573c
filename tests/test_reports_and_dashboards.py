"""Dashboard datasets, profiles and loan tables on a few rows made up for the
tests, with results worked out by hand."""

from datetime import date

import pytest

from lendwatch.operators.cleaning import date_range_filter, drop_columns, ensure_columns, select_present
from lendwatch.operators.dims import union_months
from lendwatch.operators.ranking import preview, sort_rows, top_k
from lendwatch.plans import dashboards, etl, reports, star, views
from lendwatch.sources.tables import RawInputs

JAN, FEB, APR = date(2024, 1, 1), date(2024, 2, 1), date(2024, 4, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame(
        [(JAN, 100.0, 10.0, 1, 0, "Low", "A", "car", "36"), (JAN, 300.0, 20.0, 0, 1, None, None, "car", "36"),
         (FEB, None, None, 1, 0, "High", "B", None, None), (None, 400.0, 5.0, 0, 0, "Unknown", "Unknown", "debt", "60")],
        "issue_month_start date, loan_amount double, interest_rate double, high_risk_flag int, behavioral_risk_flag int, "
        "income_band string, grade string, loan_purpose string, term_bucket string")


@pytest.fixture(scope="module")
def by_product(spark):
    return spark.createDataFrame([(JAN, "b", 5), (FEB, "a", 3), (JAN, "a", 2), (JAN, "c", 1)],
                                 "month_start date, product string, complaints_count long")


def test_executive_kpis(fact):
    got = dashboards.executive_kpis(fact).first()
    assert tuple(got) == (4, 800.0, 100.0, 0.125, 0.5, 0.25, pytest.approx(35 / 3))
    none = dashboards.executive_kpis(fact.limit(0)).collect()
    assert len(none) == 1 and none[0]["loan_count"] == 0 and none[0]["high_risk_exposure_share"] is None


def test_heatmap_joins_null_and_unknown_labels(fact):
    assert rows(dashboards.risk_heatmap(fact)) == [
        ("High", "B", 1, None, 1.0, 0.0, None), ("Low", "A", 1, 100.0, 1.0, 0.0, 10.0), ("Unknown", "Unknown", 2, 700.0, 0.0, 0.5, 12.5)]


def test_purposes_with_equal_exposure_share_a_rank(fact):
    assert rows(dashboards.product_concentration(fact)) == [("Unknown", None, None, 3), ("car", 400.0, 0.5, 1), ("debt", 400.0, 0.5, 1)]
    assert rows(dashboards.rate_vs_risk(fact)) == [
        ("Unknown", 1, None, None, 1.0), ("car", 2, 400.0, 15.0, 0.5), ("debt", 1, 400.0, 5.0, 0.0)]


def test_macro_overlay_leaves_out_loans_without_a_month(spark, fact):
    macro = spark.createDataFrame([(JAN, 4.0, 0.3, 5.25)], "month_start date, unemployment_rate double, cpi_inflation_proxy double, fed_funds_rate_avg double")
    typed = star.typed_star({"fact_loans": fact, "fact_macro_monthly": macro})
    monthly = views.portfolio_monthly(typed["fact_loans"], typed["fact_macro_monthly"])
    assert rows(dashboards.macro_overlay(monthly)) == [(JAN, 0.25, 0.5, 4.0, 5.25), (FEB, None, 0.0, None, None)]


def test_product_view_groups_by_purpose_term_and_grade(fact):
    got = {r["loan_purpose"]: r for r in views.risk_by_product(star.typed_star({"fact_loans": fact})["fact_loans"]).collect() if r["grade"] != "A"}
    assert {k: (r["month_start"], r["term_bucket"], r["grade"], r["loan_count"], r["exposure"]) for k, r in got.items()} == {
        "car": (JAN, "36", "Unknown", 1, 300.0), "Unknown": (FEB, "Unknown", "B", 1, None), "debt": (None, "60", "Unknown", 1, 400.0)}


def test_complaint_datasets(spark, by_product):
    # "a" and "b" have five complaints each: the smaller text leads.
    assert rows(dashboards.top_complaint_product(by_product)) == [("a", 5, 11, 0.4545)]
    assert rows(dashboards.complaint_intensity(by_product)) == [
        (JAN, "a", 2, 0.25), (JAN, "b", 5, 0.625), (JAN, "c", 1, 0.125), (FEB, "a", 3, 1.0)]
    assert rows(views.complaints_product_month(spark.createDataFrame([(JAN, None, 2), (JAN, "a", 1)], by_product.schema))) == [
        (JAN, "Unknown", 2), (JAN, "a", 1)]
    monthly = views.complaints_monthly(spark.createDataFrame([(FEB, 15), (JAN, 10), (APR, 3)], "month_start date, complaints_count long"))
    assert rows(dashboards.latest_complaint_change(monthly)) == [(APR, 3, -12, -0.8)]
    assert rows(dashboards.complaint_trend(monthly)) == [
        (JAN, 2024, 1, "2024Q1", 10, None, None), (FEB, 2024, 2, "2024Q1", 15, 5, 0.5), (APR, 2024, 4, "2024Q2", 3, -12, -0.8)]
    assert dashboards.latest_complaint_change(monthly.limit(0)).isEmpty() and dashboards.top_complaint_product(by_product.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def inputs(spark):
    loans = [(1, "Jan-2018", "Current", "A", 2.0, 100.0, 10.0, 50.0, "x"), (1, "Jan-2018", "Current", "A", 2.0, 100.0, 10.0, 50.0, "x"),
             (2, "Mar-2018", "NA", "B", None, 0.0, 20.0, 70.0, "x"), (3, None, "Fully Paid", None, 2.0, None, None, 90.0, "x"),
             (4, "soon", None, "B", 11.0, 400.0, 30.0, -1.0, "x")]
    complaints = [("2018-01-05", "Loan", 1), ("", "Card", 2), ("someday", "Loan", 3), ("2018-03-01", "", 4), (None, "Card", 5)]
    series = lambda name, *values: spark.createDataFrame(list(values), f"observation_date string, {name} double")
    return RawInputs(
        spark.createDataFrame(loans, "loan_id long, issue_month string, loan_status string, grade string, emp_length double, "
                                     "annual_income double, interest_rate double, loan_amount double, verification_income_joint string"),
        spark.createDataFrame(complaints, "date_received string, product string, complaint_id long"),
        series("UNRATE", ("2017-12-01", 4.1), ("2018-01-01", 4.0), ("2018-03-31", None), ("2018-04-01", 3.9)),
        series("CPALTT01USM657N", ("2018-01-01", 0.5)), series("DFF", ("2018-01-01", 1.0), ("2018-01-02", 2.0)))


def test_sizes_missing_values_and_types(spark, inputs):
    assert rows(reports.dataset_inventory(inputs)) == [("complaint_log", 5, 3), ("cpaltt01usm657n", 1, 2), ("dff", 2, 2), ("loan_book", 5, 9), ("unrate", 4, 2)]
    missing = {tuple(r)[:2]: r["missing_pct"] for r in reports.missing_value_profile(inputs).collect()}
    assert missing["loan_book", "loan_status"] == missing["complaint_log", "date_received"] == 40.0 and missing["unrate", "UNRATE"] == 25.0
    types = {(r["dataset"], r["column_name"]): tuple(r)[2:] for r in reports.schema_profile(spark, inputs).collect()}
    assert types["complaint_log", "date_received"] == (1, "string", True) and types["loan_book", "loan_id"] == (1, "bigint", False)


def test_value_counts_and_their_ties(inputs):
    # A missing marker counts as no status, which comes first among equal counts.
    assert [tuple(r) for r in reports.loan_status_top10(inputs.loans).collect()] == [(None, 2), ("Current", 2), ("Fully Paid", 1)]
    assert [tuple(r) for r in reports.loan_status_top10(inputs.loans, k=1).collect()] == [(None, 2)]
    assert rows(reports.grade_counts(inputs.loans)) == [("A", 2), ("B", 2)]
    assert rows(reports.emp_length_counts(inputs.loans)) == [(11.0, 1), (2.0, 3), (None, 1)]
    assert [tuple(r) for r in reports.complaint_product_top10(inputs.complaints).collect()] == [("Card", 2), ("Loan", 2)]


def test_number_and_date_summaries(inputs):
    got = reports.interest_rate_summary(inputs.loans).first()
    assert tuple(got) == (4, 17.5, pytest.approx((275 / 3) ** 0.5), 10.0, 10.0, 15.0, 22.5, 30.0)
    assert rows(reports.income_missing_share(inputs.loans)) == [(5, 20.0, 40.0)]
    dates = {tuple(r)[:2]: tuple(r)[2:] for r in reports.input_date_ranges(inputs).collect()}
    assert dates["loan_book", "issue_month"] == (date(2018, 1, 1), date(2018, 3, 1), 3, 1, 1)
    assert dates["complaint_log", "date_received"] == (date(2018, 1, 5), date(2018, 3, 1), 2, 2, 1)


def test_macro_coverage(inputs):
    in_window = [r for r in rows(reports.macro_window_coverage(inputs)) if r[0] == "UNRATE"]
    assert in_window == [("UNRATE", date(2018, 1, 1), 4.0), ("UNRATE", date(2018, 3, 31), None)]
    unrate = next(r for r in rows(reports.macro_debug_report(inputs)) if r[0] == "UNRATE")
    assert unrate == ("UNRATE", 4, date(2017, 12, 1), date(2018, 4, 1), 75.0, 2)


def test_loan_tables(inputs):
    macro = etl.macro_monthly(inputs, etl.loan_month_window(inputs.loans))
    loans = etl.loans_processed(inputs, macro)
    assert "verification_income_joint" not in loans.columns
    assert {r["loan_id"]: (r["annual_income"], r["loan_amount"], r["unemployment_rate"], r["fed_funds_rate_avg"]) for r in loans.collect()} == {
        1: (100.0, 50.0, 4.0, 1.5), 2: (None, 70.0, None, None), 3: (None, 90.0, None, None), 4: (400.0, None, None, None)}
    assert loans.count() == 4
    fact = etl.fact_loans(loans)
    assert fact.columns == [c for c in etl.FACT_LOANS_COLUMNS if c in loans.columns]
    assert {r["column_name"]: r["null_pct"] for r in reports.fact_loans_macro_null_check(fact).collect()} == dict.fromkeys(etl.MACRO_COLUMNS, 75.0)
    assert {r["null_pct"] for r in reports.fact_loans_macro_null_check(fact.limit(0)).collect()} == {None}
    assert sorted(r["loan_product_id"] for r in etl.dim_loan_product(loans).collect()) == [1, 2, 3]
    assert etl.dim_borrower_segment(loans).count() == loans.select("income_band", "emp_length_bucket").distinct().count()


def test_small_table_steps(spark):
    df = spark.createDataFrame([(JAN, 1), (FEB, 2), (None, 2), (APR, 0)], "m date, n int")
    assert rows(date_range_filter(df, "m", JAN, FEB)) == [(JAN, 1), (FEB, 2)]
    assert drop_columns(df, ["n", "absent"]).columns == ["m"] and select_present(df, ["n", "absent", "m"]).columns == ["n", "m"]
    assert ensure_columns(df, ["n", "more"]).where("more IS NULL").count() == 4
    assert [r[0] for r in sort_rows(df, ["m"]).collect()] == [None, JAN, FEB, APR]
    assert [tuple(r) for r in top_k(df, "n", 2, ["m"]).collect()] == [(None, 2), (FEB, 2)]
    assert [tuple(r) for r in preview(df, 1, ["n"]).collect()] == [(APR, 0)]
    months = rows(etl.dim_time(df.select("m"), df.select("m").limit(1)))
    assert months == [(JAN, 2024, 1, "2024Q1"), (FEB, 2024, 2, "2024Q1"), (APR, 2024, 4, "2024Q2")]
    assert union_months(df.select("m")).count() == 3
