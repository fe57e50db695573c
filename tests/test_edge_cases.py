"""Edge cases of cleaning, banding, loading and the views, on rows built
here (including NULLs, repeats and untidy labels)."""

from datetime import date

import pytest
from pyspark.sql.types import DecimalType

from lendwatch.operators.cleaning import range_guards, require_columns, resolve_aliases
from lendwatch.plans import etl, star, views
from lendwatch.sources.csv import csv_scan


def test_csv_scan_keeps_quoted_text_and_nulls_markers(spark, scratch):
    path = f"{scratch}/in.csv"
    with open(path, "w") as fh:
        fh.write('id,note,amount\n1,"a, b ""quoted""\nsecond line",NA\n2,plain,12.5\n3,N/A,oops\n')
    df = csv_scan(spark, path, star._parse_datatype_string("id bigint, amount double"))
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, 'a, b "quoted"\nsecond line', None), (2, "plain", 12.5), (3, None, None)]


def test_aliases_prefer_standard_name(spark):
    df = spark.createDataFrame([(None, 5.0, 7.0)], "loan_amount double, loan_amnt double, int_rate double")
    out = resolve_aliases(df)
    assert out.columns == ["loan_amount", "loan_amnt", "interest_rate"]
    assert out.first()["loan_amount"] is None


def test_required_column(spark):
    with pytest.raises(ValueError):
        require_columns(spark.createDataFrame([(1,)], "x int"), ["issue_month"])


def test_range_guards(spark):
    df = spark.createDataFrame([(-1.0, 0.0, 0.0), (0.0, 1.0, 1.0), (100.0, None, -5.0), (101.0, 2.0, 3.0)],
                               "interest_rate double, loan_amount double, annual_income double")
    rows = [tuple(r) for r in range_guards(df).collect()]
    assert rows == [(None, None, None), (0.0, 1.0, 1.0), (100.0, None, None), (None, 2.0, 3.0)]


def loans(spark, incomes):
    return spark.createDataFrame([(i, v) for i, v in enumerate(incomes)], "loan_id long, annual_income double")


def test_quartile_bands(spark):
    out = etl.with_income_band(loans(spark, [10.0, 20.0, 30.0, 40.0, 50.0, None]))
    assert [r["income_band"] for r in out.orderBy("loan_id").collect()] == [
        "Low", "Low", "Lower-Mid", "Upper-Mid", "High", None]


def test_fixed_bands_when_edges_repeat(spark):
    out = etl.with_income_band(loans(spark, [40000.0] * 4 + [120001.0]))
    assert [r["income_band"] for r in out.orderBy("loan_id").collect()] == ["Low"] * 4 + ["High"]


def test_no_valid_income_gives_null_bands(spark):
    out = etl.with_income_band(loans(spark, [None, None]))
    assert [r["income_band"] for r in out.collect()] == [None, None]
    assert etl.income_rule(etl.income_edges(loans(spark, [None]))) == "fixed"


def test_typed_load_rounds_fills_and_fails_on_overflow(spark):
    df = spark.createDataFrame([(date(2018, 1, 1), 1.4175, 0.5447745452775409)],
                               "month_start date, unemployment_rate double, cpi_inflation_proxy double")
    typed = star.typed_load(df, star.star_schema("fact_macro_monthly")).first()
    assert float(typed["unemployment_rate"]) == 1.418 and float(typed["cpi_inflation_proxy"]) == 0.5448
    assert typed["fed_funds_rate_avg"] is None
    big = spark.createDataFrame([(date(2018, 1, 1), 12345.0)], "month_start date, unemployment_rate double")
    with pytest.raises(Exception):
        star.typed_load(big, star.star_schema("fact_macro_monthly")).collect()


def test_constraint_violations(spark):
    dim = spark.createDataFrame([(date(2018, 1, 1), 2018, 1, "2018Q1"), (date(2018, 1, 1), 2018, 1, "2018Q1"),
                                 (None, 2018, 2, "2018Q1xx")], "month_start date, year int, month int, quarter string")
    got = {(r[0], r[1]): r[2] for r in star.constraint_violations({"dim_time": dim}).collect()}
    assert got == {("dim_time", "null_key"): 1, ("dim_time", "duplicate_key"): 2, ("dim_time", "too_long:quarter"): 1}


def fact(spark, rows):
    schema = ("issue_month_start date, loan_amount double, interest_rate double, high_risk_flag tinyint, "
              "behavioral_risk_flag tinyint, income_band string, emp_length_bucket string, homeownership string, "
              "verified_income string, grade string, loan_purpose string, term_bucket string")
    return star.typed_load(spark.createDataFrame(rows, schema), star.star_schema("fact_loans"))


def test_portfolio_month_with_only_a_null_amount(spark):
    m = date(2020, 1, 1)
    f = fact(spark, [(m, None, 10.0, 0, 0, "Low", "1-2", "RENT", "Verified", "A", "car", "36")])
    macro = star.typed_load(spark.createDataFrame([(m, 4.0)], "month_start date, unemployment_rate double"),
                            star.star_schema("fact_macro_monthly"))
    row = views.portfolio_monthly(f, macro).first()
    assert (row["loan_count"], row["total_exposure"], row["high_risk_exposure"], row["high_risk_exposure_pct"]) == \
        (1, None, 0.0, None)
    assert row["unemployment_rate"] == 4.0


def test_segment_view_merges_null_and_unknown(spark):
    m = date(2020, 1, 1)
    f = fact(spark, [(m, 100.0, 10.0, 0, 1, "Low", "1-2", None, "Verified", "A", "car", "36"),
                     (m, 50.0, 20.0, 1, 0, "Low", "1-2", "Unknown", "Verified", "A", "car", "36"),
                     (m, 25.0, None, 0, 0, "Low", "1-2", "", "Verified", "A", "car", "36")])
    rows = {r["homeownership"]: r for r in views.risk_by_segment(f).collect()}
    assert set(rows) == {"Unknown", ""}
    u = rows["Unknown"]
    assert (u["loan_count"], u["exposure"], u["avg_interest_rate"], u["high_risk_rate"], u["high_risk_exposure"]) == \
        (2, 150.0, 15.0, 0.5, 50.0)


def test_complaint_counts_skip_null_keys(spark):
    rows = [("2024-01-05", "X", 1), ("2024-01-06", "X", 1), ("2024-01-07", "X", None), ("2024-01-08", None, 2),
            ("junk", "X", 3)]
    raw = spark.createDataFrame(rows, "date_received string, product string, complaint_id long")
    processed = etl.complaints_processed(raw)
    assert [tuple(r) for r in etl.fact_complaints_monthly(processed).collect()] == [(date(2024, 1, 1), 3)]
    assert [tuple(r) for r in etl.fact_complaints_by_product_month(processed).collect()] == [(date(2024, 1, 1), "X", 2)]
    no_product = etl.fact_complaints_by_product_month(processed.drop("product"))
    assert no_product.columns == ["month_start", "product", "complaints_count"] and no_product.count() == 0


def test_macro_alignment_drops_months_without_unemployment(spark):
    from lendwatch.sources.tables import RawInputs
    u = spark.createDataFrame([("2018-01-01", 4.0)], "observation_date string, UNRATE double")
    c = spark.createDataFrame([("2018-01-01", 0.1), ("2018-02-01", 0.2)], "observation_date string, CPALTT01USM657N double")
    d = spark.createDataFrame([("2018-02-03", 1.5)], "observation_date string, DFF double")
    macro = etl.macro_monthly(RawInputs(None, None, u, c, d), etl.MonthWindow(date(2018, 1, 1), date(2018, 3, 1)))
    assert [tuple(r) for r in macro.collect()] == [(date(2018, 1, 1), 4.0, 0.1, None)]


def test_loan_window_fails_without_parsed_month(spark):
    df = spark.createDataFrame([("junk",), (None,)], "issue_month string")
    with pytest.raises(ValueError):
        etl.loan_month_window(df)
    with pytest.raises(ValueError):
        etl.loan_month_window(df.withColumnRenamed("issue_month", "other"))


def test_feed_headers_are_renamed(spark):
    raw = spark.createDataFrame([("5/14/2023", "Card", 7)], "`Date received` string, `Product` string, `Complaint ID` long")
    out = etl.complaints_processed(raw)
    assert out.columns == ["date_received", "product", "complaint_id"]
    assert out.first()["date_received"] == date(2023, 5, 14)
    assert isinstance(star.star_schema("fact_loans")["loan_amount"].dataType, DecimalType)
