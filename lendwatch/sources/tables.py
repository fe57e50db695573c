"""The five raw inputs, read as Parquet tables from one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw input names: the loan book, the complaint feed and three macro series
# (unemployment rate, consumer-price change, daily federal funds rate).
LOANS = "loan_book"
COMPLAINTS = "complaint_log"
UNRATE = "unrate"
CPI = "cpaltt01usm657n"
DFF = "dff"
RAW_TABLES: tuple[str, ...] = (LOANS, COMPLAINTS, UNRATE, CPI, DFF)

# Value column of each macro series.
MACRO_VALUE_COLUMNS: dict[str, str] = {
    UNRATE: "UNRATE",
    CPI: "CPALTT01USM657N",
    DFF: "DFF",
}


# Column types of the raw inputs, used to type CSV deliveries by name.
RAW_SCHEMAS: dict[str, str] = {
    LOANS: (
        "loan_id bigint, emp_title string, emp_length double, state string, homeownership string, "
        "annual_income double, verified_income string, debt_to_income double, annual_income_joint double, "
        "verification_income_joint string, debt_to_income_joint double, months_since_last_delinqu double, "
        "months_since_90d_late double, num_accounts_120d_past_due double, num_historical_failed_to_pay double, "
        "account_never_delinqu_percent double, loan_purpose string, application_type string, loan_amount double, "
        "term string, interest_rate double, installment double, grade string, sub_grade string, issue_month string, "
        "loan_status string, disbursement_method string, balance double"
    ),
    COMPLAINTS: (
        "date_received string, product string, sub_product string, issue string, sub_issue string, "
        "consumer_complaint_narrative string, company_public_response string, company string, state string, "
        "zip_code string, tags string, consumer_consent_provided string, submitted_via string, "
        "date_sent_to_company string, company_response_to_consumer string, timely_response string, "
        "consumer_disputed string, complaint_id bigint, published_at timestamp"
    ),
    UNRATE: "observation_date string, UNRATE double",
    CPI: "observation_date string, CPALTT01USM657N double",
    DFF: "observation_date string, DFF double",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One raw table as delivered; Parquet scans push filters and prune columns."""
    return spark.read.parquet(table_path(base, name))


class RawInputs:
    """The five raw inputs of one delivery.

    Built from DataFrames, or from a folder with :meth:`from_folder`, in
    which case each table is opened (file listing and Parquet footer) only
    when a job first touches it."""

    def __init__(self, loans: DataFrame | None = None, complaints: DataFrame | None = None,
                 unrate: DataFrame | None = None, cpi: DataFrame | None = None, dff: DataFrame | None = None,
                 opener=None):
        self._frames = {LOANS: loans, COMPLAINTS: complaints, UNRATE: unrate, CPI: cpi, DFF: dff}
        self._opener = opener

    @classmethod
    def from_folder(cls, spark: SparkSession, base: str) -> "RawInputs":
        return cls(opener=lambda name: read_table(spark, base, name))

    def _get(self, name: str) -> DataFrame:
        if self._frames[name] is None:
            if self._opener is None:
                raise ValueError(f"no {name} input was given")
            self._frames[name] = self._opener(name)
        return self._frames[name]

    @property
    def loans(self) -> DataFrame:
        return self._get(LOANS)

    @property
    def complaints(self) -> DataFrame:
        return self._get(COMPLAINTS)

    @property
    def unrate(self) -> DataFrame:
        return self._get(UNRATE)

    @property
    def cpi(self) -> DataFrame:
        return self._get(CPI)

    @property
    def dff(self) -> DataFrame:
        return self._get(DFF)

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self._get(name) for name in RAW_TABLES}


def read_raw_inputs(spark: SparkSession, base: str) -> RawInputs:
    return RawInputs.from_folder(spark, base)
