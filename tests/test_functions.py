from datetime import date

from pyspark.sql import functions as F

from lendwatch.functions import (
    behavioral_risk_flag,
    emp_length_bucket,
    grade_clean,
    grade_score,
    high_risk_flag,
    month_start,
    parse_feed_date,
    parse_issue_month,
    quarter_label,
    risk_band,
    term_bucket,
    to_decimal,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_issue_month_layouts(spark):
    vals = ["2019-03", "Mar-2019", "MAR-2019", "2019-03-09", "junk", "2019-13", "2019-02-30", "", "N/A", None,
            "2019-3", " 2019-03"]
    got = [r[0] for r in one_col(spark, vals).select(month_start(parse_issue_month("v"))).collect()]
    m = date(2019, 3, 1)
    assert got == [m, m, m, m, None, None, None, None, None, None, None, None]


def test_feed_dates(spark):
    vals = ["2023-05-14", "5/14/2023", "05/04/2023", "31/31/2021", "0000-00-00", "N/A", "", None]
    got = [r[0] for r in one_col(spark, vals).select(parse_feed_date("v")).collect()]
    assert got == [date(2023, 5, 14), date(2023, 5, 14), date(2023, 5, 4), None, None, None, None, None]


def test_grade_rules(spark):
    vals = [" b ", "C", "D", "Z", None, "e\t", "", "N/A"]
    df = one_col(spark, vals).select(grade_clean("v").alias("g"))
    rows = df.select(grade_score("g"), risk_band("g"), high_risk_flag(risk_band("g"))).collect()
    assert [tuple(r) for r in rows] == [
        (2, "Low", 0), (3, "Medium", 0), (4, "High", 1), (None, "Unknown", 0), (None, "Unknown", 0),
        (5, "High", 1), (None, "Unknown", 0), (None, "Unknown", 0),
    ]


def test_behaviour_flag_ignores_null(spark):
    df = spark.createDataFrame(
        [(None, None, None, 23.0), (None, None, None, 24.0), (None, None, None, None), (1.0, None, None, None),
         (None, 2.0, None, None), (None, None, 5.0, None)],
        "num_accounts_120d_past_due double, num_historical_failed_to_pay double, months_since_90d_late double, "
        "months_since_last_delinqu double")
    assert [r[0] for r in df.select(behavioral_risk_flag()).collect()] == [1, 0, 0, 1, 1, 1]


def test_emp_length_buckets_are_right_closed(spark):
    vals = [0.0, 2.0, 2.5, 5.0, 10.0, 11.0, None, -1.0]
    got = [r[0] for r in one_col(spark, vals, "double").select(emp_length_bucket("v")).collect()]
    assert got == ["0 or less", "1-2", "3-5", "3-5", "6-10", "10+", None, "0 or less"]


def test_term_bucket(spark):
    got = [r[0] for r in one_col(spark, ["36 months", "60", None]).select(term_bucket("v")).collect()]
    assert got == ["36", "60", None]


def test_quarter_label(spark):
    df = spark.createDataFrame([(date(2018, 3, 1),), (date(2022, 1, 1),), (date(2023, 10, 1),)], "d date")
    assert [r[0] for r in df.select(quarter_label("d")).collect()] == ["2018Q1", "2022Q1", "2023Q4"]


def test_decimal_load_rounds_half_away_from_zero(spark):
    df = one_col(spark, [1.4175, 0.5447745452775409, -1.4175, 2.675], "double")
    got = [float(r[0]) for r in df.select(to_decimal("v", 6, 3)).collect()]
    assert got == [1.418, 0.545, -1.418, 2.675]
    cpi = [float(r[0]) for r in df.select(to_decimal("v", 10, 4)).collect()]
    assert cpi[1] == 0.5448
