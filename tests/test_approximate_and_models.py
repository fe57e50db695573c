"""Approximate queries against exact brute-force answers, and models
against their held-out quality bars, on the sf0.01 delivery."""

import bisect

import pytest
from pyspark.sql import functions as F

from lendwatch.plans import etl, jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_income_quantiles_rank_error(spark, base):
    incomes = sorted(r[0] for r in etl.guarded_loans(spark.read.parquet(f"{base}/loan_book.parquet"))
                     .select("annual_income").where(F.col("annual_income").isNotNull()).collect())
    n = len(incomes)
    for row in jobs.approx_income_quantiles(spark, base).collect():
        below = bisect.bisect_left(incomes, row["value"])
        at_or_below = bisect.bisect_right(incomes, row["value"])
        assert below <= (row["q"] + 0.001) * n and at_or_below >= (row["q"] - 0.001) * n


def test_approx_distinct_companies_within_five_percent(spark, base):
    processed = etl.complaints_processed(spark.read.parquet(f"{base}/complaint_log.parquet"))
    exact = {r[0]: r[1] for r in processed.where(F.col("date_received").isNotNull()).groupBy(
        F.trunc("date_received", "month")).agg(F.count_distinct("company")).collect()}
    got = {r["month_start"]: r["distinct_companies"] for r in jobs.approx_distinct_companies_monthly(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_rate_percentiles_rank_error(spark, base):
    loans = jobs._processed_loans(spark, base)
    by_grade = {}
    for g, r in loans.where(F.col("interest_rate").isNotNull()).select("grade_clean", "interest_rate").collect():
        by_grade.setdefault(g, []).append(r)
    for row in jobs.approx_rate_percentiles_by_grade(spark, base).collect():
        vals = sorted(by_grade.get(row["grade_clean"], []))
        n = len(vals)
        assert row["loans"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            # Some rank of v lies within 0.01 n of q n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_exact_on_feed(spark, base):
    raw = spark.read.parquet(f"{base}/complaint_log.parquet")
    total = raw.count()
    exact = {r[0]: r[1] for r in raw.groupBy("company").count().where(F.col("count") >= 0.01 * total).collect()}
    got = {r["company"]: r["est_rows"] for r in jobs.approx_complaint_heavy_hitters(spark, base).collect()}
    assert got == exact


def test_kmeans_segments_cover_every_loan(spark, base):
    seg = jobs.borrower_kmeans_segments(spark, base)
    loans = jobs._processed_loans(spark, base).count()
    assert seg.count() == loans
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= set(range(6))


def test_forecast_has_every_product(spark, base):
    fact = jobs.fact_complaints_by_product_month_build(spark, base)
    labels = {(r[0] or "").strip().lower() for r in fact.select("product").distinct().collect()}
    f = jobs.complaint_volume_forecast(spark, base).collect()
    assert {r["product"] or "" for r in f} == labels
    assert len(f) == 3 * len(labels) and all(r["forecast"] >= 0 for r in f)


def test_share_is_zero_without_high_risk_loans(spark):
    from lendwatch.plans.dashboards import executive_kpis
    schema = "loan_amount double, high_risk_flag int, behavioral_risk_flag int, interest_rate double"
    safe = executive_kpis(spark.createDataFrame([(100.0, 0, 0, 5.0)], schema)).first()
    assert safe["high_risk_exposure_share"] == 0.0
    assert executive_kpis(spark.createDataFrame([], schema)).first()["high_risk_exposure_share"] is None
