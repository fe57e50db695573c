"""Profiling and validation reports over the raw inputs.

They answer the questions asked before modelling -- sizes, missing values,
types, distributions, date ranges, coverage of the macro series -- and the
checks that gate a load. Every report is a table. Scalar statistics of one
table are fused into one aggregate, so each table is scanned once per
report.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.functions.dates import month_start, parse_feed_date, parse_iso_date, parse_issue_month
from lendwatch.functions.numeric import round_half_even
from lendwatch.functions.text import is_missing_marker, null_if_missing
from lendwatch.operators.cleaning import require_columns, resolve_aliases
from lendwatch.operators.profiling import long_rows, missing_profile, schema_rows, value_counts
from lendwatch.operators.quantiles import exact_quantile_list
from lendwatch.operators.ranking import preview, top_k
from lendwatch.plans import etl
from lendwatch.sources.tables import CPI, DFF, MACRO_VALUE_COLUMNS, RAW_TABLES, UNRATE, RawInputs

# The quarter the macro coverage checks look at by default: 2018 Q1.
DEFAULT_WINDOW = (date(2018, 1, 1), date(2018, 3, 31))

# Series labels in reports, by raw table.
SERIES_LABELS = {UNRATE: "UNRATE", CPI: "CPALTT01USM657N", DFF: "DFF"}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataset_inventory(inputs: RawInputs) -> DataFrame:
    """Rows and columns of each raw input."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in inputs.by_name().items()
    ]
    return _union(parts)


def missing_value_profile(inputs: RawInputs) -> DataFrame:
    """Missing share of every column of every input, most-missing first."""
    parts = [missing_profile(df, name) for name, df in inputs.by_name().items()]
    return _union(parts).orderBy(F.col("missing_pct").desc(), "dataset", "column_name")


def schema_profile(spark: SparkSession, inputs: RawInputs) -> DataFrame:
    """Names, positions and types of every input column, flagging names
    that mention a date."""
    rows = [r for name, df in inputs.by_name().items() for r in schema_rows(df, name)]
    return spark.createDataFrame(
        rows, "dataset string, column_name string, ordinal int, data_type string, is_date_name boolean"
    )


def _date_column_stats(df: DataFrame, dataset: str, column: str, parsed) -> DataFrame:
    raw = F.col(column)
    missing = raw.isNull() | is_missing_marker(raw.cast("string"))
    agg = df.agg(
        F.min(parsed).alias("min_date"),
        F.max(parsed).alias("max_date"),
        F.count(parsed).alias("parsed_rows"),
        F.count_if(missing).alias("missing_rows"),
        F.count_if(~missing & parsed.isNull()).alias("unparsed_rows"),
    )
    return agg.select(F.lit(dataset).alias("dataset"), F.lit(column).alias("column_name"), "*")


def input_date_ranges(inputs: RawInputs) -> DataFrame:
    """Parsed range and parse failures of every date column of the inputs."""
    loans, complaints = inputs.loans, inputs.complaints
    parts = [_date_column_stats(loans, "loan_book", "issue_month", month_start(parse_issue_month("issue_month")))]
    for c in ("date_received", "date_sent_to_company"):
        if c in complaints.columns:
            parts.append(_date_column_stats(complaints, "complaint_log", c, parse_feed_date(c)))
    for name, df in ((UNRATE, inputs.unrate), (CPI, inputs.cpi), (DFF, inputs.dff)):
        parts.append(_date_column_stats(df, name, "observation_date", parse_iso_date("observation_date")))
    return _union(parts)


def loan_status_top10(loans: DataFrame, k: int = 10) -> DataFrame:
    return top_k(value_counts(loans, "loan_status", keep_null=True), "row_count", k, ["loan_status"])


def emp_length_counts(loans: DataFrame) -> DataFrame:
    return value_counts(loans, "emp_length", keep_null=True)


def grade_counts(loans: DataFrame) -> DataFrame:
    return value_counts(loans, "grade", keep_null=False)


def complaint_product_top10(complaints: DataFrame, k: int = 10) -> DataFrame:
    return top_k(value_counts(complaints, "product", keep_null=False), "row_count", k, ["product"])


def interest_rate_summary(loans: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the
    raw interest rate, copies and out-of-range values included."""
    loans = resolve_aliases(loans)
    rate = F.col("interest_rate")
    stats = loans.agg(
        F.count(rate).alias("n"), F.avg(rate).alias("mean"),
        F.when(F.count(rate) >= 2, F.stddev_samp(rate)).alias("stddev"),
        F.min(rate).alias("min"), F.max(rate).alias("max"),
    )
    p25, p50, p75 = exact_quantile_list(loans, "interest_rate", [0.25, 0.5, 0.75])
    return stats.select("n", "mean", "stddev", "min", F.lit(p25).cast("double").alias("p25"),
                        F.lit(p50).cast("double").alias("p50"), F.lit(p75).cast("double").alias("p75"), "max")


def income_missing_share(loans: DataFrame) -> DataFrame:
    """Share of rows with no income, and with no usable (positive) income."""
    loans = resolve_aliases(loans)
    inc = F.col("annual_income")
    n = F.count(F.lit(1))
    return loans.agg(
        n.alias("rows"),
        round_half_even(F.try_divide(F.lit(100.0) * F.count_if(inc.isNull()), n), 2).alias("missing_pct"),
        round_half_even(F.try_divide(F.lit(100.0) * F.count_if(inc.isNull() | (inc <= 0)), n), 2).alias("unusable_pct"),
    )


def macro_window_coverage(inputs: RawInputs, lo: date = DEFAULT_WINDOW[0], hi: date = DEFAULT_WINDOW[1]) -> DataFrame:
    """Macro observations whose date lies in ``lo..hi`` (inclusive)."""
    parts = []
    for name, df in ((UNRATE, inputs.unrate), (CPI, inputs.cpi), (DFF, inputs.dff)):
        d = parse_iso_date("observation_date")
        parts.append(
            df.select(F.lit(SERIES_LABELS[name]).alias("series"), d.alias("observation_date"),
                      F.col(MACRO_VALUE_COLUMNS[name]).cast("double").alias("value"))
            .where(F.col("observation_date").between(F.lit(lo), F.lit(hi)))
        )
    return _union(parts)


def macro_debug_report(inputs: RawInputs, lo: date = DEFAULT_WINDOW[0], hi: date = DEFAULT_WINDOW[1]) -> DataFrame:
    """Per series: rows, date range, completeness and rows in the window."""
    parts = []
    for name, df in ((UNRATE, inputs.unrate), (CPI, inputs.cpi), (DFF, inputs.dff)):
        d = parse_iso_date("observation_date")
        v = F.col(MACRO_VALUE_COLUMNS[name])
        n = F.count(F.lit(1))
        parts.append(df.agg(
            F.lit(SERIES_LABELS[name]).alias("series"),
            n.alias("rows"),
            F.min(d).alias("min_date"), F.max(d).alias("max_date"),
            round_half_even(F.try_divide(F.lit(100.0) * F.count(v), n), 2).alias("completeness_pct"),
            F.count_if(d.between(F.lit(lo), F.lit(hi))).alias("window_rows"),
        ))
    return _union(parts)


def null_shares(df: DataFrame, columns, name: str = "missing_pct", digits: int | None = 2) -> DataFrame:
    """``(column_name, <name>)``: 100 x NULL rows / rows per column; NULL
    when the table is empty."""
    n = F.count(F.lit(1))

    def share(c):
        v = F.try_divide(F.lit(100.0) * F.count_if(F.col(c).isNull()), n)
        return round_half_even(v, digits) if digits is not None else v

    wide = df.agg(*[share(c).alias(c) for c in columns])
    return long_rows(wide, [(("lit", c), c) for c in columns], ["column_name", name])


def macro_join_coverage(macro: DataFrame) -> DataFrame:
    return null_shares(macro, etl.MACRO_COLUMNS, "missing_pct", 2)


def fact_loans_macro_null_check(fact: DataFrame) -> DataFrame:
    return null_shares(fact, etl.MACRO_COLUMNS, "null_pct", None)


def loan_input_validation(loans: DataFrame) -> DataFrame:
    """Counts of failing loan rows per check, copies included."""
    require_columns(loans, ["issue_month"], "loan book")
    etl.loan_month_window(loans)
    std = resolve_aliases(loans)
    raw_month = F.col("issue_month")
    null_month = raw_month.isNull() | is_missing_marker(raw_month)
    parsed = parse_issue_month("issue_month")
    band_unknown = F.lit(True)
    if "grade" in std.columns:
        from lendwatch.functions.risk import risk_band
        from lendwatch.functions.text import grade_clean
        band_unknown = risk_band(grade_clean("grade")) == "Unknown"
    checks = {
        "null_issue_month": F.count_if(null_month),
        "unparsed_issue_month": F.count_if(~null_month & parsed.isNull()),
        "income_not_positive": F.count_if(F.col("annual_income") <= 0) if "annual_income" in std.columns else F.lit(0),
        "amount_not_positive": F.count_if(F.col("loan_amount") <= 0) if "loan_amount" in std.columns else F.lit(0),
        "rate_out_of_range": F.count_if((F.col("interest_rate") < 0) | (F.col("interest_rate") > 100))
        if "interest_rate" in std.columns else F.lit(0),
        "unknown_grade": F.count_if(band_unknown),
        "repeated_rows": F.count(F.lit(1)) - F.count_distinct(F.col("loan_id")) if "loan_id" in std.columns else F.lit(0),
    }
    wide = std.agg(*[v.cast("long").alias(k) for k, v in checks.items()])
    return long_rows(wide, [(("lit", k), k) for k in checks], ["check_name", "violations"])


def complaint_input_validation(complaints: DataFrame) -> DataFrame:
    """Counts of failing complaint rows per check."""
    renamed = complaints.withColumnsRenamed({k: v for k, v in etl.COMPLAINT_RENAMES.items() if k in complaints.columns})
    require_columns(renamed, ["date_received"], "complaint feed")
    recv_raw = F.col("date_received")
    recv_missing = recv_raw.isNull() | is_missing_marker(recv_raw)
    recv = parse_feed_date("date_received")
    has_sent = "date_sent_to_company" in renamed.columns
    sent_raw = F.col("date_sent_to_company") if has_sent else F.lit(None).cast("string")
    sent_missing = sent_raw.isNull() | is_missing_marker(sent_raw)
    sent = parse_feed_date(sent_raw)
    has_id = "complaint_id" in renamed.columns
    product = null_if_missing(F.col("product")) if "product" in renamed.columns else F.lit(None).cast("string")
    scalar = renamed.agg(
        F.count_if(recv_missing).alias("null_date_received"),
        F.count_if(~recv_missing & recv.isNull()).alias("unparsed_date_received"),
        F.count_if(~sent_missing & sent.isNull()).alias("unparsed_date_sent"),
        F.count_if(recv.isNotNull() & sent.isNotNull() & (sent < recv)).alias("sent_before_received"),
        (F.count_if(F.col("complaint_id").isNull()) if has_id else F.lit(0)).alias("null_complaint_id"),
        F.count_if(product.isNotNull() & (product != F.btrim(product, F.lit(" \t\r\n")))).alias("untidy_product"),
    )
    if has_id:
        repeated = (
            renamed.where(F.col("complaint_id").isNotNull()).groupBy("complaint_id").agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("repeated_complaint_id"))
        )
    else:
        repeated = renamed.agg(F.lit(0).alias("repeated_complaint_id"))
    order = ["null_date_received", "unparsed_date_received", "unparsed_date_sent", "sent_before_received",
             "null_complaint_id", "repeated_complaint_id", "exact_copy_rows", "untidy_product"]
    names = ["check_name", "violations"]
    parts = [
        long_rows(scalar, [(("lit", c), c) for c in scalar.columns], names),
        long_rows(repeated, [(("lit", "repeated_complaint_id"), "repeated_complaint_id")], names),
        long_rows(exact_copy_rows(renamed), [(("lit", "exact_copy_rows"), "exact_copy_rows")], names),
    ]
    out = _union(parts).select("check_name", F.col("violations").cast("long").alias("violations"))
    position = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("check_name"))
    return out.orderBy(position)


def exact_copy_rows(df: DataFrame) -> DataFrame:
    """One row, ``exact_copy_rows``: rows beyond the first among identical
    rows. Rows are first grouped by a 64-bit hash of the whole row, which
    needs only one number per row in the shuffle; only rows whose hash
    repeats are then compared whole, so hash collisions cannot miscount."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    hashed = df.withColumn("_h", F.xxhash64(*cols))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    candidates = hashed.join(repeated, on="_h", how="left_semi")
    return (
        candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("exact_copy_rows"))
    )


def exploration_report(spark: SparkSession, inputs: RawInputs) -> DataFrame:
    """All pre-modelling profiles in one long table: ``(dataset, section,
    item, value)``, values as text. Sections: ``size``, ``missing_pct``,
    ``type``, ``date_range``, ``distribution``, ``interest_rate`` and
    ``sample``, a few whole rows of each input."""
    frames = []
    inv = dataset_inventory(inputs)
    frames.append(inv.select("dataset", F.lit("size").alias("section"), F.lit("rows").alias("item"),
                             F.col("row_count").cast("string").alias("value")))
    frames.append(inv.select("dataset", F.lit("size").alias("section"), F.lit("columns").alias("item"),
                             F.col("column_count").cast("string").alias("value")))
    frames.append(missing_value_profile(inputs).select(
        "dataset", F.lit("missing_pct").alias("section"), F.col("column_name").alias("item"),
        F.col("missing_pct").cast("string").alias("value")))
    frames.append(schema_profile(spark, inputs).select(
        "dataset", F.lit("type").alias("section"), F.col("column_name").alias("item"),
        F.col("data_type").alias("value")))
    frames.append(input_date_ranges(inputs).select(
        "dataset", F.lit("date_range").alias("section"), F.col("column_name").alias("item"),
        F.concat_ws("..", F.col("min_date").cast("string"), F.col("max_date").cast("string")).alias("value")))
    loans, complaints = inputs.loans, inputs.complaints
    for dataset, df, col, fn in (
        ("loan_book", loans, "loan_status", loan_status_top10),
        ("loan_book", loans, "grade", grade_counts),
        ("loan_book", loans, "emp_length", emp_length_counts),
        ("complaint_log", complaints, "product", complaint_product_top10),
    ):
        if col in df.columns:
            frames.append(fn(df).select(
                F.lit(dataset).alias("dataset"), F.lit("distribution").alias("section"),
                F.concat(F.lit(col + "="), F.coalesce(F.col(col).cast("string"), F.lit("NULL"))).alias("item"),
                F.col("row_count").cast("string").alias("value")))
    summary = interest_rate_summary(loans)
    frames.append(long_rows(summary, [(("lit", c), c) for c in summary.columns], ["item", "v"]).select(
        F.lit("loan_book").alias("dataset"), F.lit("interest_rate").alias("section"), "item",
        F.col("v").cast("string").alias("value")))
    frames += [sample_rows(df, dataset) for dataset, df in inputs.by_name().items()]
    return _union(frames)


def sample_rows(df: DataFrame, dataset: str, n: int = 5) -> DataFrame:
    """``(dataset, section, item, value)``: ``n`` rows as JSON, NULL cells included."""
    row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
    numbered = preview(df, n).select(row.alias("value"), F.monotonically_increasing_id().alias("at"))
    return numbered.select(F.lit(dataset).alias("dataset"), F.lit("sample").alias("section"),
                           F.concat(F.lit("row "), F.row_number().over(Window.orderBy("at"))).alias("item"), "value")
