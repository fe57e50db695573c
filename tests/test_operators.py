import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwatch.operators.dims import build_dimension
from lendwatch.operators.macro import align_series, monthly_series
from lendwatch.operators.quantiles import exact_quantiles
from lendwatch.operators.sketches import heavy_hitters
from lendwatch.operators.timeseries import ewma, month_over_month
from lendwatch.operators.upsert import latest_versions, split_repeated


@pytest.mark.parametrize("n", [1, 2, 4, 7, 50, 3000])
def test_exact_quantiles_match_numpy(spark, n):
    rng = random.Random(n)
    # Many ties and a few large values, as incomes have.
    vals = [float(rng.choice([10, 20, 20, 30, 40, 55, 1000]) * rng.randint(1, 50)) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    qs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["q"]: r["value"] for r in exact_quantiles(df, "x", qs).collect()}
    for q in qs:
        assert got[q] == pytest.approx(float(np.percentile(vals, q * 100)), rel=1e-12, abs=1e-9)


def test_exact_quantiles_grouped_and_skewed(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(5000)]
    rows += [("cold", float(v)) for v in (10, 20, 30, 40)]
    rows += [("single", 7.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, "x", [0.25, 0.5, 0.9], ["g"]).collect()}
    for g in ("hot", "cold", "single"):
        vals = [x for k, x in rows if k == g]
        for q in (0.25, 0.5, 0.9):
            assert got[(g, q)] == pytest.approx(float(np.percentile(vals, q * 100)))
    assert got[("cold", 0.25)] == pytest.approx(17.5)


def test_monthly_mean_and_last(spark):
    df = spark.createDataFrame(
        [("2018-01-01", 1.0), ("2018-01-15", 3.0), ("2018-01-20", None), ("2018-02-01", None), ("bad", 9.0)],
        "observation_date string, V double")
    mean = {r[0].isoformat(): r[1] for r in monthly_series(df, "V", "v").collect()}
    last = {r[0].isoformat(): r[1] for r in monthly_series(df, "V", "v", agg="last").collect()}
    assert mean == {"2018-01-01": 2.0, "2018-02-01": None}
    assert last == {"2018-01-01": 3.0, "2018-02-01": None}
    with pytest.raises(ValueError):
        monthly_series(df, "V", "v", agg="median")


def test_align_keeps_anchor_months_only(spark):
    a = spark.createDataFrame([("2018-01-01",)], "m string").select(F.col("m").cast("date").alias("month_start"), F.lit(4.0).alias("u"))
    b = spark.createDataFrame([("2018-01-01", 1.0), ("2018-02-01", 2.0)], "m string, c double").select(
        F.col("m").cast("date").alias("month_start"), "c")
    out = align_series(a, b).collect()
    assert len(out) == 1 and out[0]["c"] == 1.0


def test_month_over_month_skips_missing_months(spark):
    df = spark.createDataFrame([("2024-01-01", 0), ("2024-02-01", 32), ("2024-04-01", 31)],
                               "m string, complaints_count long").select(
        F.col("m").cast("date").alias("month_start"), "complaints_count")
    rows = month_over_month(df).orderBy("month_start").collect()
    assert [(r["mom_change"], r["mom_growth_rate"]) for r in rows] == [(None, None), (32, None), (-1, -0.0313)]


def test_growth_examples(spark):
    df = spark.createDataFrame([("2022-01-01", 2781), ("2022-02-01", 2817), ("2023-09-01", 3875), ("2023-10-01", 8206)],
                               "m string, complaints_count long").select(F.col("m").cast("date").alias("month_start"), "complaints_count")
    rows = month_over_month(df).orderBy("month_start").collect()
    assert (rows[1]["mom_change"], rows[1]["mom_growth_rate"]) == (36, 0.0129)
    assert (rows[3]["mom_change"], rows[3]["mom_growth_rate"]) == (4331, 1.1177)


def test_ewma_recurrence(spark):
    counts = [10, 20, 0, 40]
    df = spark.createDataFrame([(f"2024-0{i + 1}-01", c) for i, c in enumerate(counts)], "m string, c long").select(
        F.col("m").cast("date").alias("month_start"), "c")
    got = [r["ewma"] for r in ewma(df, "c", 0.3).orderBy("month_start").collect()]
    s, want = None, []
    for c in counts:
        s = c if s is None else 0.3 * c + 0.7 * s
        want.append(s)
    assert got == pytest.approx(want)


def test_dimension_ids_are_dense_and_sorted(spark):
    rows = [("b", None), ("a", "x"), (None, "y"), ("a", "x"), ("a", None), ("B", "z")]
    dim = build_dimension(spark.createDataFrame(rows, "p string, q string"), ["p", "q"], "id").orderBy("id").collect()
    assert [r["id"] for r in dim] == list(range(1, 6))
    assert [(r["p"], r["q"]) for r in dim] == [(None, "y"), ("B", "z"), ("a", None), ("a", "x"), ("b", None)]


def test_dimension_ids_survive_repartitioning(spark):
    base = spark.range(0, 500).select((F.col("id") % 37).cast("string").alias("p"), (F.col("id") % 11).alias("q"))
    a = {(r["p"], r["q"]): r["id"] for r in build_dimension(base, ["p", "q"], "id").collect()}
    b = {(r["p"], r["q"]): r["id"] for r in build_dimension(base.repartition(13), ["p", "q"], "id").collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))


def test_heavy_hitters_match_brute_force(spark):
    rng = random.Random(5)
    names = ["big"] * 3000 + ["mid"] * 400 + ["edge"] * 110 + [f"c{rng.randint(0, 5000)}" for _ in range(6490)]
    rng.shuffle(names)
    df = spark.createDataFrame([(n,) for n in names], "company string").repartition(7)
    got = {r["company"]: r["est_rows"] for r in heavy_hitters(df, "company", 0.01).collect()}
    total = len(names)
    want = {n: names.count(n) for n in set(names) if names.count(n) >= 0.01 * total}
    assert got == want


def test_only_rows_of_repeated_keys_are_compared_whole(spark):
    rows = [(i, 1, f"text {i}") for i in range(500)] + [(7, 2, "newer"), (7, 2, None), (9, 0, "older"), (None, 5, "no key")]
    df = spark.createDataFrame(rows, "complaint_id long, published_at int, body string")
    alone, repeated = split_repeated(df)
    assert sorted(r[0] for r in repeated.collect()) == [7, 7, 7, 9, 9]
    assert alone.count() == 498
    kept = {r[0]: tuple(r[1:]) for r in latest_versions(df).collect()}
    assert kept == {i: (1, f"text {i}") for i in range(500)} | {7: (2, "newer")}


def test_latest_versions_order_independent(spark):
    schema = "complaint_id long, company_response string, published_at timestamp"
    rows = [(1, "In progress", "2024-01-01 00:00:00"), (1, "Closed", "2024-02-01 00:00:00"),
            (2, None, "2024-01-05 00:00:00"), (2, "Closed", "2024-01-05 00:00:00"), (None, "x", "2024-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "complaint_id long, company_response string, p string").select(
        "complaint_id", "company_response", F.col("p").cast("timestamp").alias("published_at"))
    one = sorted(tuple(r) for r in latest_versions(df).collect())
    two = sorted(tuple(r) for r in latest_versions(df.orderBy(F.rand(1)).repartition(3)).collect())
    assert one == two
    assert [(r[0], r[1]) for r in one] == [(1, "Closed"), (2, "Closed")]
    assert schema


def test_narrative_terms_brute_force(spark):
    import re
    from collections import Counter

    from lendwatch.plans.complaints import narrative_terms
    # Invented narratives for the test, with redactions and Unicode letters.
    docs = [(1, "Card", "Fee fee FEE! XXXX called, café refused."), (2, "Card", "fee waived; xx café"),
            (3, None, "Ünïcode déjà vu vu"), (4, "Loan", None)]
    df = spark.createDataFrame(docs, "complaint_id long, product string, complaint_narrative string")
    got = {(r["product"], r["term"]): (r["occurrences"], r["documents"]) for r in narrative_terms(df, 50).collect()}
    occ, dcount = Counter(), Counter()
    for _, product, text in docs:
        if text is None:
            continue
        p = product or "Unknown"
        terms = [t.lower() for t in re.findall(r"[^\W\d_]+", text) if not re.fullmatch("x+", t.lower())]
        occ.update((p, t) for t in terms)
        dcount.update((p, t) for t in set(terms))
    assert got == {key: (occ[key], dcount[key]) for key in occ}


def test_exact_copy_rows_counts_identical_rows_only(spark):
    from lendwatch.plans.reports import exact_copy_rows
    rows = [(1, "a", None), (1, "a", None), (1, "a", None), (1, "a", "x"), (2, None, None), (2, None, None), (3, "b", "c")]
    df = spark.createDataFrame(rows, "id long, s string, t string")
    assert exact_copy_rows(df).first()[0] == 3


def test_version_report_on_built_rows(spark):
    from lendwatch.plans.complaints import version_report
    rows = [(1, "In progress", "2024-01-01"), (1, "Closed", "2024-02-01"), (1, "Closed", "2024-02-01"),
            (2, None, "2024-01-05"), (2, None, "2024-01-05"), (3, "Closed", "2024-01-01"), (None, "x", "2024-01-01")]
    df = spark.createDataFrame(rows, "complaint_id long, company_response_to_consumer string, p string").select(
        "complaint_id", "company_response_to_consumer", F.col("p").cast("timestamp").alias("published_at"))
    got = {r["complaint_id"]: (r["versions"], r["distinct_versions"], r["response_changed"])
           for r in version_report(df).collect()}
    assert got == {1: (3, 2, True), 2: (2, 1, False)}


def test_exact_quantiles_of_many_values(spark):
    from lendwatch.operators.quantiles import exact_quantile_list
    rng = random.Random(9)
    vals = [float(rng.randint(0, 100000)) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantile_list(df, "x", qs)
    assert got == pytest.approx([float(np.percentile(vals, q * 100)) for q in qs])
