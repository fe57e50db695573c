"""Written outputs: atomic replacement, restart after an interruption,
CSV round trips, partitioned layout, the incremental merge and streams."""

import os
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lendwatch.functions.dates import utc_date
from lendwatch.operators.upsert import latest_versions
from lendwatch.plans import complaints, etl, jobs, pipeline
from lendwatch.session import delivery_database
from lendwatch.sources import published
from lendwatch.sources.csv import CSV_WRITE_OPTIONS, read_export
from lendwatch.sources.sinks import replace_table, write_partitioned
from lendwatch.sources.tables import read_raw_inputs
from lendwatch.streaming import complaints as streams


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replace_table_swaps_whole_versions(spark, scratch):
    path = f"{scratch}/t"
    replace_table(spark.range(5), path)
    replace_table(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3
    # Staging and retired folders are hidden from readers.
    assert not [n for n in os.listdir(scratch) if not n.startswith(".")] == []


def test_etl_rerun_after_interruption_matches_clean_run(spark, data_dir, scratch, monkeypatch):
    inputs = read_raw_inputs(spark, f"{data_dir}/sf0.001")
    run = lambda name: {r[0]: r[1] for r in pipeline.run_etl(spark, inputs, f"{scratch}/{name}", f"lendwatch_test_{name}").collect()}
    clean = run("clean")

    # Interrupt a run after four tables have been written.
    calls = {"n": 0}
    real = published.write_version

    def failing(df, location):
        calls["n"] += 1
        if calls["n"] == 5:
            raise RuntimeError("stopped")  # simulated crash for the test
        return real(df, location)

    monkeypatch.setattr(pipeline, "write_version", failing)
    with pytest.raises(RuntimeError):
        run("rerun")
    assert not spark.catalog.databaseExists("lendwatch_test_rerun")
    monkeypatch.setattr(pipeline, "write_version", real)
    assert clean == run("rerun") == run("rerun")
    for name in pipeline.ETL_TABLES:
        assert bag(spark.table(f"lendwatch_test_clean.{name}")) == bag(spark.table(f"lendwatch_test_rerun.{name}")), name


def test_published_tables_leave_earlier_readers_alone(spark, scratch):
    put = lambda df: published.publish(spark, "lendwatch_test_versions", {"t": published.write_version(df, f"{scratch}/t")})
    put(spark.range(5))
    before = spark.table("lendwatch_test_versions.t")
    spark.sql("CREATE VIEW lendwatch_test_versions.v AS SELECT count(*) AS n FROM lendwatch_test_versions.t")
    put(spark.range(3))
    now = spark.table("lendwatch_test_versions.t")
    assert (before.count(), now.count(), spark.table("lendwatch_test_versions.v").first()[0]) == (5, 3, 3)
    put(spark.range(4).withColumn("more", F.lit(1)))
    assert (before.count(), now.count(), spark.table("lendwatch_test_versions.t").columns) == (5, 3, ["id", "more"])


def test_builds_over_one_delivery_keep_earlier_results_readable(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    first = jobs.fact_complaints_monthly_build(spark, base)
    rows = bag(first)
    jobs.fact_complaints_monthly_build(spark, base)
    assert bag(first) == rows
    macro = jobs.macro_monthly_build(spark, base)
    assert bag(macro) == bag(spark.table(f"{delivery_database(base)}.fact_macro_monthly"))


def test_null_shares_come_from_the_write_itself(spark, data_dir, scratch, caplog):
    inputs = read_raw_inputs(spark, f"{data_dir}/sf0.001")
    with caplog.at_level("INFO", logger="lendwatch.plans.pipeline"):
        fact = pipeline.write_tables(spark, inputs, scratch, "lendwatch_test_nulls")["fact_loans"]
    for r in pipeline.macro_null_shares(fact).collect():
        assert f"fact_loans {r['column_name']} NULL share: {r['null_pct']}%" in caplog.text


def test_etl_fails_before_writing_on_missing_column(spark, data_dir, scratch):
    inputs = read_raw_inputs(spark, f"{data_dir}/sf0.001")
    broken = inputs.__class__(inputs.loans.drop("issue_month"), inputs.complaints, inputs.unrate, inputs.cpi,
                              inputs.dff)
    with pytest.raises(ValueError):
        pipeline.run_etl(spark, broken, f"{scratch}/out", "lendwatch_test_broken")
    assert not os.path.exists(f"{scratch}/out")


def test_csv_export_round_trip(spark, scratch):
    rows = [(" b ", "line\nbreak, \"quoted\"", None, datetime(2024, 1, 2).date()), ("\tA", "", "x", None)]
    df = spark.createDataFrame(rows, "g string, t string, n string, d date")
    path = f"{scratch}/csv"
    replace_table(df, path, fmt="csv", options=CSV_WRITE_OPTIONS)
    assert bag(read_export(spark, path, df.schema)) == bag(df)


def test_partitioned_layout_round_trip(spark, data_dir, scratch):
    inputs = read_raw_inputs(spark, f"{data_dir}/sf0.001")
    fact = etl.fact_loans(etl.loans_processed(inputs))
    path = f"{scratch}/layout"
    write_partitioned(fact, path, "issue_month_start", ["loan_purpose", "grade", "loan_status"])
    back = spark.read.parquet(path).select(*fact.columns)
    assert bag(back) == bag(fact)
    assert back.where(F.col("issue_month_start").isNull()).count() == fact.where(
        F.col("issue_month_start").isNull()).count()


def test_incremental_merge_resumes_and_matches_upsert(spark, data_dir, scratch):
    feed = etl.complaints_processed(read_raw_inputs(spark, f"{data_dir}/sf0.001").complaints)
    one_go = complaints.ComplaintMerger(spark, f"{scratch}/a").merge(feed)
    # Merge the first half of the days, stop, then resume day by day.
    days = complaints.ComplaintMerger(spark, f"{scratch}/b").pending_days(feed)
    half = days[len(days) // 2]
    first = feed.where(utc_date("published_at") <= F.lit(half))
    complaints.ComplaintMerger(spark, f"{scratch}/b").merge(first)
    resumed = complaints.ComplaintMerger(spark, f"{scratch}/b", days_per_commit=7).merge(feed)
    assert bag(one_go) == bag(resumed)
    table = complaints.ComplaintMerger(spark, f"{scratch}/b").current().drop(complaints.FIRST_SEEN)
    assert bag(table) == bag(latest_versions(feed))
    total = one_go.agg(F.sum("rows_in")).first()[0]
    assert total == feed.count()


def test_streams_survive_restarts(spark, data_dir, scratch):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/complaint_log.parquet")
    src = f"{scratch}/feed"
    cut = raw.approxQuantile("complaint_id", [0.5], 0.0)[0]
    # Two arrivals; the stream is run after each, and once more with nothing new.
    raw.where(F.col("complaint_id") <= cut).write.parquet(f"{src}/part1")
    out, ck = f"{scratch}/processed", f"{scratch}/ck"
    mon, ck3 = f"{scratch}/monthly", f"{scratch}/ck3"
    glob = f"{src}/*"
    for _ in range(2):
        streams.run_to_end(streams.start_ingest(spark, glob, out, ck))
        streams.run_to_end(streams.start_monthly_counts(spark, glob, mon, ck3))
        if not os.path.exists(f"{src}/part2"):
            raw.where((F.col("complaint_id") > cut) | F.col("complaint_id").isNull()).write.parquet(f"{src}/part2")
    streams.run_to_end(streams.start_ingest(spark, glob, out, ck))
    streams.run_to_end(streams.start_monthly_counts(spark, glob, mon, ck3))
    processed = etl.complaints_processed(raw)
    assert bag(spark.read.parquet(out)) == bag(processed)
    assert bag(streams.read_current(spark, out)) == bag(latest_versions(processed))
    assert bag(spark.read.parquet(mon)) == bag(etl.fact_complaints_monthly(processed))


def test_star_schema_load_and_views(spark, data_dir, scratch):
    inputs = read_raw_inputs(spark, f"{data_dir}/sf0.001")
    tables = pipeline.build_tables(inputs)
    from lendwatch.plans import star, views
    counts = star.save_star_schema(spark, tables, "lendwatch_test_star", f"{scratch}/warehouse")
    assert set(counts) == set(star.STAR_TABLES)
    assert counts["fact_loans"] == tables["fact_loans"].count()
    loaded = spark.table("lendwatch_test_star.fact_loans")
    assert dict(loaded.dtypes)["loan_amount"] == "decimal(14,2)" and "loan_id" not in loaded.columns
    # Loading twice replaces the tables.
    assert star.save_star_schema(spark, tables, "lendwatch_test_star", f"{scratch}/warehouse") == counts
    view_counts = star.register_views(spark, "lendwatch_test_star")
    assert view_counts["vw_complaints_monthly"] == counts["fact_complaints_monthly"]
    def expected(facts):
        loans, macro, monthly, by_product = (star.typed_load(facts[n], star.star_schema(n)) for n in (
            "fact_loans", "fact_macro_monthly", "fact_complaints_monthly", "fact_complaints_by_product_month"))
        return {"vw_portfolio_monthly": views.portfolio_monthly(loans, macro), "vw_risk_by_segment": views.risk_by_segment(loans),
                "vw_risk_by_product": views.risk_by_product(loans), "vw_complaints_monthly": views.complaints_monthly(monthly),
                "vw_complaints_product_month": views.complaints_product_month(by_product)}

    for name, df in expected(tables).items():
        served = spark.table(f"lendwatch_test_star.{name}")
        assert served.columns == df.columns and bag(served) == bag(df), name
    # A reload with other rows shows in every view, in any session, without registering again.
    fewer = {**tables, **{n: tables[n].limit(3) for n in ("fact_complaints_monthly", "fact_complaints_by_product_month")},
             "fact_loans": tables["fact_loans"].where("grade = 'A'")}
    fewer = {n: df.checkpoint() for n, df in fewer.items()}
    star.save_star_schema(spark, fewer, "lendwatch_test_star", f"{scratch}/warehouse")
    for name, df in expected(fewer).items():
        assert bag(spark.newSession().table(f"lendwatch_test_star.{name}")) == bag(df), name


def test_interrupted_replacement_is_recovered(spark, scratch):
    """A stop between the two renames leaves the old version aside; the next
    reader puts it back instead of starting from nothing."""
    from lendwatch.sources.sinks import hidden_sibling, recover_table, replace_table
    path = f"{scratch}/table"
    assert not recover_table(spark, path)
    replace_table(spark.range(5), path)
    os.rename(path, hidden_sibling(path, "retired-abc"))
    assert recover_table(spark, path) and spark.read.parquet(path).count() == 5
    os.rename(path, hidden_sibling(path, "retired-abc"))
    replace_table(spark.range(7), path)
    assert spark.read.parquet(path).count() == 7 and os.listdir(scratch) == ["table"]


def test_merge_continues_after_stop_between_renames(spark, data_dir, scratch):
    from lendwatch.plans import complaints, etl
    from lendwatch.sources.sinks import hidden_sibling
    feed = etl.complaints_processed(read_raw_inputs(spark, f"{data_dir}/sf0.001").complaints)
    merger = complaints.ComplaintMerger(spark, f"{scratch}/merge")
    merger.merge(feed.where("year(published_at) < 2024"))
    os.rename(merger.table_path, hidden_sibling(merger.table_path, "retired-abc"))
    merger.merge(feed)
    clean = complaints.ComplaintMerger(spark, f"{scratch}/clean")
    clean.merge(feed)
    assert bag(merger.current()) == bag(clean.current())


def test_csv_delivery_round_trip(spark, data_dir, scratch):
    from lendwatch.operators.cleaning import clean_cells
    from lendwatch.sources.csv import csv_sink, ingest_csv_delivery
    from lendwatch.sources.tables import RAW_TABLES
    base = f"{data_dir}/sf0.001"
    paths = {}
    for name in RAW_TABLES:
        csv_sink(spark.read.parquet(f"{base}/{name}.parquet"), f"{scratch}/csv/{name}")
        paths[name] = f"{scratch}/csv/{name}"
    counts = ingest_csv_delivery(spark, paths, f"{scratch}/parquet")
    for name in RAW_TABLES:
        original = spark.read.parquet(f"{base}/{name}.parquet")
        back = spark.read.parquet(f"{scratch}/parquet/{name}.parquet").select(*original.columns)
        assert counts[name] == original.count()
        # Text equal to a missing marker comes back NULL; everything else exactly.
        assert bag(back) == bag(clean_cells(original)), name


def test_csv_delivery_with_published_headers(spark, scratch):
    """The rows are made up; columns come in another order than the table's."""
    from lendwatch.sources.csv import ingest_csv_delivery
    with open(f"{scratch}/c.csv", "w") as f:
        f.write('Complaint ID,Timely response?,"Consumer complaint narrative",Date received,ZIP code,published_at,Sub-product,Other\n')
        f.write('17,Yes," two\nlines, ""quoted"" ",5/14/2023,123XX,2023-05-15 10:00:00.5,N/A,x\n')
    with open(f"{scratch}/u.csv", "w") as f:
        f.write("UNRATE,observation_date\n3.5,2023-01-01\n,2023-02-01\n")
    assert ingest_csv_delivery(spark, {"complaint_log": f"{scratch}/c.csv", "unrate": f"{scratch}/u.csv"}, f"{scratch}/raw") == {"complaint_log": 1, "unrate": 2}
    row = spark.read.parquet(f"{scratch}/raw/complaint_log.parquet").first().asDict()
    assert row == {
        "date_received": "5/14/2023", "sub_product": None, "consumer_complaint_narrative": ' two\nlines, "quoted" ', "zip_code": "123XX",
        "timely_response": "Yes", "complaint_id": 17, "published_at": datetime(2023, 5, 15, 10, 0, 0, 500000), "Other": "x"}
    assert bag(spark.read.parquet(f"{scratch}/raw/unrate.parquet")) == [("2023-01-01", 3.5), ("2023-02-01", None)]
    with pytest.raises(AnalysisException):
        ingest_csv_delivery(spark, {"unrate": f"{scratch}/u.csv", "dff": f"{scratch}/absent.csv"}, f"{scratch}/none")
    assert not os.path.exists(f"{scratch}/none")


def test_kept_complaints_merge_only_added_files(spark, data_dir, scratch, caplog):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/complaint_log.parquet")
    feed = f"{scratch}/feed"
    kept = complaints.CurrentComplaints(spark, feed, "lendwatch_test_kept", scratch)
    whole = lambda: latest_versions(etl.complaints_processed(spark.read.parquet(feed)))
    with caplog.at_level("INFO", logger="lendwatch.plans.complaints"):
        raw.where("published_at >= '2023-01-01'").coalesce(1).write.parquet(feed)
        first = kept.up_to_date()
        rows = bag(first)
        assert rows == bag(whole())
        kept.up_to_date()
        raw.where("published_at < '2023-01-01'").union(raw.limit(50)).coalesce(1).write.mode("append").parquet(feed)
        assert bag(kept.up_to_date()) == bag(whole()) and bag(first) == rows
        raw.limit(80).coalesce(1).write.mode("overwrite").parquet(feed)
        assert bag(kept.up_to_date()) == bag(whole())
    assert [r.getMessage() for r in caplog.records] == ["merging 1 of 1 feed files", "merging 1 of 2 feed files", "merging 1 of 1 feed files"]
