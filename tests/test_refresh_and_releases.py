"""Monthly deliveries, dashboard releases and the sample rows of the exploration report."""

import json
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from lendwatch.functions.dates import parse_issue_month, utc_date
from lendwatch.plans import jobs, pipeline, refresh, releases, reports
from lendwatch.sources.tables import RawInputs, read_raw_inputs


def bag(df):
    rounded = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return Counter(rounded)


def test_deliveries_add_up_to_one_run_over_all(spark, data_dir, scratch):
    whole = read_raw_inputs(spark, f"{data_dir}/sf0.001")
    last = whole.loans.agg(F.max(parse_issue_month("issue_month"))).first()[0]
    is_new = F.coalesce(parse_issue_month("issue_month") >= F.lit(last), F.lit(False)), utc_date("published_at") >= F.lit(last)
    series = {"unrate": whole.unrate, "cpi": whole.cpi, "dff": whole.dff}
    earlier = RawInputs(whole.loans.where(~is_new[0]), whole.complaints.where(~is_new[1]), **series)
    new = RawInputs(whole.loans.where(is_new[0]), whole.complaints.where(is_new[1]), **series)
    place = f"{scratch}/kept", "lendwatch_test_refresh"

    def tables():
        return {name: bag(df) for name, df in refresh.published_tables(spark, place[1]).items()}

    first = {r["table_name"]: r for r in refresh.add_delivery(spark, earlier, *place).collect()}
    before = tables()
    assert all((r["added"], r["removed"]) == (r["row_count"], 0) for r in first.values())
    changes = {r["table_name"]: r[1:] for r in refresh.add_delivery(spark, new, *place).collect()}
    after = tables()
    pipeline.write_tables(spark, whole, f"{scratch}/once", "lendwatch_test_once")
    for name in pipeline.ETL_TABLES:
        assert after[name] == bag(spark.table(f"lendwatch_test_once.{name}")), name
        assert changes[name] == (after[name].total(), (after[name] - before[name]).total(), (before[name] - after[name]).total()), name
    shuffled = RawInputs(new.loans.orderBy(F.rand(1)), new.complaints.orderBy(F.rand(1)), **series)
    again = refresh.add_delivery(spark, shuffled, *place).collect()
    assert all(r[1:] == (after[r[0]].total(), 0, 0) for r in again) and tables() == after


def test_a_delivery_without_loan_months_waits_for_the_next(spark, data_dir, scratch):
    whole = read_raw_inputs(spark, f"{data_dir}/sf0.001")
    series = {"unrate": whole.unrate, "cpi": whole.cpi, "dff": whole.dff}
    place = f"{scratch}/kept", "lendwatch_test_waiting"
    early = RawInputs(whole.loans.limit(0), whole.complaints.limit(7), **series)
    assert {r[1:] for r in refresh.add_delivery(spark, early, *place).collect()} == {(0, 0, 0)}
    rows = {r[0]: r[1:] for r in refresh.add_delivery(spark, RawInputs(whole.loans, whole.complaints.limit(0), **series), *place).collect()}
    assert rows["complaints_processed"] == (7, 7, 0)
    assert rows["loans_processed"][0] == whole.loans.select("loan_id").distinct().count()


def test_row_changes_count_repeated_rows_and_nulls(spark):
    rows = lambda *r: spark.createDataFrame(r, "a string, b string, x double")
    before = rows(("p", None, 0.1 + 0.2), ("q", "q", 1.0), ("q", "q", 1.0), (None, None, None))
    after = rows(("p", None, 0.3), (None, "p", 0.3), ("q", "q", 1.0), (None, None, None), (None, None, None))
    assert refresh.row_changes(before, after) == (5, 2, 1)
    assert refresh.row_changes(None, after) == (5, 5, 0) and refresh.row_changes(before, rows()) == (0, 0, 4)


def test_release_equals_the_single_datasets_and_changes_as_a_whole(spark, data_dir, scratch, monkeypatch):
    base, place = f"{data_dir}/sf0.001", (scratch, "lendwatch_test_release")
    inputs = read_raw_inputs(spark, base)
    totals = releases.release_dashboards(spark, inputs, *place).collect()
    current = releases.released_datasets(spark, place[1])
    assert len(current) == 9
    for name, df in current.items():
        alone = getattr(jobs, name)(spark, base)
        assert df.dtypes == alone.dtypes and bag(df) == bag(alone), name
    for r in totals:
        values = [row[0] for row in current[r["dataset"]].select(r["measure"]).collect()]
        filled = [v for v in values if v is not None]
        assert (r["row_count"], r["filled"]) == (len(values), len(filled))
        assert r["total"] == (pytest.approx(sum(filled)) if filled else None)

    folders = bag(spark.table(f"{place[1]}.{releases.RELEASED}"))
    real, calls = releases.write_version, []

    def failing(df, location):
        calls.append(location)
        if len(calls) == 6:
            raise RuntimeError("stopped")  # simulated crash for the test
        return real(df, location)

    monkeypatch.setattr(releases, "write_version", failing)
    with pytest.raises(RuntimeError):
        releases.release_dashboards(spark, inputs, *place)
    assert bag(spark.table(f"{place[1]}.{releases.RELEASED}")) == folders
    assert all(df.count() >= 0 for df in releases.released_datasets(spark, place[1]).values())


def test_release_without_complaints_has_rows_of_zeros(spark, data_dir, scratch):
    inputs = read_raw_inputs(spark, f"{data_dir}/sf0.001")
    empty = RawInputs(inputs.loans, inputs.complaints.limit(0), inputs.unrate, inputs.cpi, inputs.dff)
    got = [r for r in releases.release_dashboards(spark, empty, scratch, "lendwatch_test_empty_release").collect() if r["dashboard"] == "complaints"]
    assert {r["dataset"] for r in got} == set(releases.DASHBOARDS["complaints"])
    assert {r[3:] for r in got} == {(0, 0, None)}


def test_sample_rows_show_whole_rows(spark):
    df = spark.createDataFrame([(i, None, date(2024, 1, 1)) for i in range(9)], "a long, b string, c date")
    got = reports.sample_rows(df, "t", n=3).collect()
    assert [r["item"] for r in got] == ["row 1", "row 2", "row 3"]
    assert all(json.loads(r["value"]).keys() == {"a", "b", "c"} for r in got)
    assert reports.sample_rows(df.limit(0), "t").isEmpty()
