"""The whole cleaning and star-schema job: five raw inputs in, three
processed and seven analytics tables out.

Inputs are checked before anything is written (required columns, a
parseable loan month window). Each table is then written as a new version
in a folder of its own, and all versions become the catalog's tables together
once the last is complete. A stop at any point leaves the earlier tables as
they were, and a rerun ends with exactly the outputs of one clean run. The
processed loans are written once and reread by the loan fact and the two
dimensions, which cuts their lineage and avoids recomputing the features.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lendwatch.operators.cleaning import require_columns
from lendwatch.plans import etl
from lendwatch.sources.csv import ingest_csv_delivery
from lendwatch.sources.published import publish, write_version
from lendwatch.sources.tables import CPI, DFF, MACRO_VALUE_COLUMNS, RAW_TABLES, UNRATE, RawInputs

log = logging.getLogger(__name__)

PROCESSED_TABLES = ("macro_monthly_processed", "loans_processed", "complaints_processed")
ANALYTICS_TABLES = (
    "fact_macro_monthly", "fact_loans", "fact_complaints_monthly", "fact_complaints_by_product_month",
    "dim_time", "dim_borrower_segment", "dim_loan_product",
)
# Written in this order; later tables reread earlier ones.
ETL_TABLES = (
    "macro_monthly_processed", "fact_macro_monthly", "loans_processed", "complaints_processed",
    "fact_loans", "fact_complaints_monthly", "fact_complaints_by_product_month", "dim_time",
    "dim_borrower_segment", "dim_loan_product",
)


def check_inputs(inputs: RawInputs) -> etl.MonthWindow:
    """Fail before any write when a required column is missing or no loan
    month parses."""
    require_columns(inputs.loans, ["issue_month"], "loan book")
    require_columns(inputs.unrate, ["observation_date", MACRO_VALUE_COLUMNS[UNRATE]], "unemployment series")
    require_columns(inputs.cpi, ["observation_date", MACRO_VALUE_COLUMNS[CPI]], "price series")
    require_columns(inputs.dff, ["observation_date", MACRO_VALUE_COLUMNS[DFF]], "funds-rate series")
    renamed = [etl.COMPLAINT_RENAMES.get(c, c) for c in inputs.complaints.columns]
    if "date_received" not in renamed:
        raise ValueError("complaint feed lacks the required column 'date_received'")
    return etl.loan_month_window(inputs.loans)


def build_tables(inputs: RawInputs) -> dict[str, DataFrame]:
    """All ten tables as lazy DataFrames (nothing written)."""
    window = check_inputs(inputs)
    macro = etl.macro_monthly(inputs, window)
    loans = etl.loans_processed(inputs, macro)
    complaints = etl.complaints_processed(inputs.complaints)
    monthly = etl.fact_complaints_monthly(complaints)
    return {
        "macro_monthly_processed": macro,
        "fact_macro_monthly": macro,
        "loans_processed": loans,
        "complaints_processed": complaints,
        "fact_loans": etl.fact_loans(loans),
        "fact_complaints_monthly": monthly,
        "fact_complaints_by_product_month": etl.fact_complaints_by_product_month(complaints),
        "dim_time": etl.dim_time(loans.select("issue_month_start"), macro.select("month_start"),
                                 monthly.select("month_start")),
        "dim_borrower_segment": etl.dim_borrower_segment(loans),
        "dim_loan_product": etl.dim_loan_product(loans),
    }


def table_path(out_root: str, name: str) -> str:
    layer = "processed" if name in PROCESSED_TABLES else "analytics"
    return f"{out_root.rstrip('/')}/{layer}/{name}"


def write_tables(spark: SparkSession, inputs: RawInputs, out_root: str, database: str,
                 tables: Sequence[str] = ETL_TABLES) -> dict[str, DataFrame]:
    """Write the ETL tables below ``out_root`` and publish them in
    ``database``. Returns the versions written, which later runs leave as
    they are.

    The loan branch (processed loans, loan fact, two dimensions) and the
    complaint branch (processed complaints, two facts) do not depend on
    each other, so their Spark jobs are submitted from two threads and run
    side by side; the time dimension follows once both are written."""
    window = check_inputs(inputs)
    written: dict[str, str] = {}
    lock = threading.Lock()

    def put(name: str, df: DataFrame) -> DataFrame:
        if name not in tables:
            return df
        path = write_version(df, table_path(out_root, name))
        with lock:
            written[name] = path
        return spark.read.parquet(path)

    macro = put("macro_monthly_processed", etl.macro_monthly(inputs, window))
    put("fact_macro_monthly", macro)

    def loan_branch() -> DataFrame:
        loans = put("loans_processed", etl.loans_processed(inputs, macro))
        if {"loans_processed", "fact_loans"} <= set(tables):
            # A session that has observed a query can no longer send closures that refer to
            # it, as the models do; so a session of its own writes this table.
            apart, nulls = spark.newSession(), Observation("macro values of the loan fact")
            fact = etl.fact_loans(apart.read.parquet(written["loans_processed"]))
            put("fact_loans", fact.observe(nulls, *macro_null_counts()))
            report_macro_nulls(nulls.get)
        else:
            put("fact_loans", etl.fact_loans(loans))
        put("dim_borrower_segment", etl.dim_borrower_segment(loans))
        put("dim_loan_product", etl.dim_loan_product(loans))
        return loans

    def complaint_branch() -> DataFrame:
        complaints = put("complaints_processed", etl.complaints_processed(inputs.complaints))
        monthly = put("fact_complaints_monthly", etl.fact_complaints_monthly(complaints))
        put("fact_complaints_by_product_month", etl.fact_complaints_by_product_month(complaints))
        return monthly

    with ThreadPoolExecutor(max_workers=2) as pool:
        loan_future = pool.submit(loan_branch)
        complaint_future = pool.submit(complaint_branch)
        loans, monthly = loan_future.result(), complaint_future.result()
    put("dim_time", etl.dim_time(loans.select("issue_month_start"), macro.select("month_start"),
                                 monthly.select("month_start")))
    publish(spark, database, written)
    return {name: spark.read.parquet(written[name]) for name in ETL_TABLES if name in written}


def run_etl(spark: SparkSession, inputs: RawInputs, out_root: str, database: str,
            tables: Sequence[str] = ETL_TABLES) -> DataFrame:
    """As :func:`write_tables`; returns ``(table_name, row_count)`` of the
    tables as written."""
    rows = [(name, df.count()) for name, df in write_tables(spark, inputs, out_root, database, tables).items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def filled_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count, filled_values)``: rows and non-NULL cells."""
    def counted(name: str, df: DataFrame) -> DataFrame:
        cells = reduce(add, [F.count(F.col(f"`{c}`")) for c in df.columns])
        return df.agg(F.count(F.lit(1)).alias("row_count"), cells.alias("filled_values")).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.union, [counted(name, df) for name, df in tables.items()])


def run_csv_delivery(spark: SparkSession, csv_paths: Mapping[str, str], out_root: str, database: str) -> DataFrame:
    """The whole job from headed CSV files (raw table name -> file or
    folder): ingests them into typed raw tables in a new folder, then writes
    the ten ETL tables from those. Returns rows and non-NULL cells of all
    fifteen. A missing file fails the job before anything is written."""
    missing = set(RAW_TABLES) - set(csv_paths)
    if missing:
        raise ValueError(f"no file given for {sorted(missing)}")
    base = f"{out_root.rstrip('/')}/raw/{uuid.uuid4().hex}"
    ingest_csv_delivery(spark, {name: csv_paths[name] for name in RAW_TABLES}, base)
    inputs = RawInputs.from_folder(spark, base)
    return filled_values(inputs.by_name() | write_tables(spark, inputs, out_root, database))


def macro_null_shares(fact: DataFrame) -> DataFrame:
    """``(column_name, null_pct)`` for the three macro columns of the loan
    fact, in one aggregate."""
    n = F.count(F.lit(1))
    agg = fact.agg(*[(F.lit(100.0) * F.count_if(F.col(c).isNull()) / n).alias(c) for c in etl.MACRO_COLUMNS])
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_pct"))
                            for c in etl.MACRO_COLUMNS])).alias("s")
    ).select("s.column_name", "s.null_pct")


def macro_null_counts() -> list[Column]:
    """Rows and NULLs of each macro column, to be counted while a table is written."""
    return [F.count(F.lit(1)).alias("rows"), *(F.count_if(F.col(c).isNull()).alias(c) for c in etl.MACRO_COLUMNS)]


def report_macro_nulls(counted: Mapping[str, int]) -> dict[str, float]:
    """Log and return the share of loans without each macro value, in percent."""
    shares = {c: 100.0 * counted[c] / counted["rows"] for c in etl.MACRO_COLUMNS if counted["rows"]}
    for name, share in shares.items():
        log.info("fact_loans %s NULL share: %s%%", name, share)
    return shares
