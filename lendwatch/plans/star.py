"""The star schema: declared column types, loading, constraint checks and
the reporting-view registration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from lendwatch.functions.risk import UNKNOWN
from lendwatch.plans.views import PRODUCT_KEYS, SEGMENT_KEYS
from lendwatch.sources.published import publish, write_version

# Declared schema of each analytics table, in declared column order.
STAR_SCHEMAS: dict[str, str] = {
    "dim_time": "month_start date, year int, month int, quarter string",
    "dim_borrower_segment": (
        "borrower_segment_id int, homeownership string, verified_income string, income_band string, "
        "emp_length_bucket string, state string"
    ),
    "dim_loan_product": (
        "loan_product_id int, loan_purpose string, term string, term_bucket string, grade string, "
        "sub_grade string, disbursement_method string, application_type string"
    ),
    "fact_macro_monthly": (
        "month_start date, unemployment_rate decimal(6,3), cpi_inflation_proxy decimal(10,4), "
        "fed_funds_rate_avg decimal(6,3)"
    ),
    "fact_complaints_monthly": "month_start date, complaints_count int",
    "fact_complaints_by_product_month": "month_start date, product string, complaints_count int",
    "fact_loans": (
        "issue_month_start date, loan_amount decimal(14,2), interest_rate decimal(6,3), "
        "installment decimal(14,2), balance decimal(14,2), loan_status string, high_risk_flag tinyint, "
        "behavioral_risk_flag tinyint, risk_band string, income_band string, emp_length_bucket string, "
        "term string, term_bucket string, loan_purpose string, grade string, sub_grade string, "
        "homeownership string, verified_income string, debt_to_income decimal(8,3), "
        "unemployment_rate decimal(6,3), cpi_inflation_proxy decimal(10,4), fed_funds_rate_avg decimal(6,3)"
    ),
}
STAR_TABLES: tuple[str, ...] = tuple(STAR_SCHEMAS)

# Primary keys of the star tables.
STAR_KEYS: dict[str, tuple[str, ...]] = {
    "dim_time": ("month_start",),
    "dim_borrower_segment": ("borrower_segment_id",),
    "dim_loan_product": ("loan_product_id",),
    "fact_macro_monthly": ("month_start",),
    "fact_complaints_monthly": ("month_start",),
    "fact_complaints_by_product_month": ("month_start", "product"),
}

# Declared text lengths (characters) of the star columns.
TEXT_LIMITS: dict[str, int] = {
    "quarter": 6,
    "state": 10,
    "term_bucket": 10,
    "grade": 5,
    "sub_grade": 5,
    "income_band": 20,
    "emp_length_bucket": 20,
    "risk_band": 20,
    "term": 20,
    "homeownership": 50,
    "verified_income": 50,
    "disbursement_method": 50,
    "application_type": 50,
    "loan_status": 50,
    "loan_purpose": 100,
    "product": 100,
}


def star_schema(table: str) -> StructType:
    return _parse_datatype_string(STAR_SCHEMAS[table])


def typed_load(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` taken by name and cast to the declared types.

    Decimal casts round half away from zero (a double is taken at its
    shortest decimal form first) and fail on overflow under ANSI mode. A
    declared column the input lacks is loaded as a typed NULL; columns
    beyond the declaration (such as ``loan_id``) are kept at the end."""
    present = set(df.columns)
    declared = [f.name for f in schema.fields]
    exprs = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    extras = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*exprs, *extras)


def typed_star(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: typed_load(df, star_schema(name)) for name, df in tables.items() if name in STAR_SCHEMAS}


def save_star_schema(spark: SparkSession, tables: Mapping[str, DataFrame], database: str,
                     location: str) -> dict[str, int]:
    """Load the star tables by name into their declared types and publish
    them in ``database``, all at once; their files go below ``location``.
    Returns each table's row count."""
    versions = {}
    for name in STAR_TABLES:
        if name in tables:
            schema = star_schema(name)
            typed = typed_load(tables[name], schema).select(*[f.name for f in schema.fields])
            versions[name] = write_version(typed, f"{location.rstrip('/')}/{name}")
    publish(spark, database, versions)
    return {name: spark.table(f"{database}.{name}").count() for name in versions}


RISK_MEASURES = """
    count(*) AS loan_count, CAST(sum(loan_amount) AS DOUBLE) AS exposure,
    CAST(round(try_divide(sum(interest_rate), CAST(count(interest_rate) AS DECIMAL(20,0))), 3) AS DOUBLE) AS avg_interest_rate,
    CAST(round(try_divide(sum(CAST(high_risk_flag AS DECIMAL(3,0))), CAST(count(*) AS DECIMAL(20,0))), 4) AS DOUBLE) AS high_risk_rate,
    CAST(round(try_divide(sum(CAST(behavioral_risk_flag AS DECIMAL(3,0))), CAST(count(*) AS DECIMAL(20,0))), 4) AS DOUBLE) AS behavioral_risk_rate,
    CAST(sum(CASE WHEN high_risk_flag = 1 THEN loan_amount ELSE 0 END) AS DOUBLE) AS high_risk_exposure"""


def _risk_view(keys: Sequence[str]) -> str:
    labels = ", ".join(f"coalesce({k}, '{UNKNOWN}') AS {k}" for k in keys)
    groups = ", ".join(f"coalesce({k}, '{UNKNOWN}')" for k in keys)
    return f"SELECT issue_month_start AS month_start, {labels}, {RISK_MEASURES} FROM {{db}}.fact_loans GROUP BY issue_month_start, {groups}"


# The reporting views as text, which the catalog resolves anew at every read.
VIEW_SQL = {
    "vw_portfolio_monthly": """
        SELECT l.month_start, year(l.month_start) AS year, month(l.month_start) AS month, loan_count,
               CAST(total AS DOUBLE) AS total_exposure, CAST(risky AS DOUBLE) AS high_risk_exposure,
               CAST(round(try_divide(risky, total), 4) AS DOUBLE) AS high_risk_exposure_pct,
               avg_interest_rate, behavioral_risk_rate, CAST(unemployment_rate AS DOUBLE) AS unemployment_rate,
               CAST(cpi_inflation_proxy AS DOUBLE) AS cpi_proxy, CAST(fed_funds_rate_avg AS DOUBLE) AS fed_funds_rate
        FROM (SELECT issue_month_start AS month_start, sum(loan_amount) AS total,
                     sum(CASE WHEN high_risk_flag = 1 THEN loan_amount ELSE 0 END) AS risky, """ + RISK_MEASURES + """
              FROM {db}.fact_loans GROUP BY issue_month_start) l
        LEFT JOIN {db}.fact_macro_monthly m ON l.month_start = m.month_start""",
    "vw_risk_by_segment": _risk_view(SEGMENT_KEYS),
    "vw_risk_by_product": _risk_view(PRODUCT_KEYS),
    "vw_complaints_monthly": """
        SELECT month_start, n AS complaints_count, n - before AS mom_change,
               CAST(round(try_divide(CAST(n - before AS DECIMAL(20,0)), CAST(before AS DECIMAL(20,0))), 4) AS DOUBLE) AS mom_growth_rate
        FROM (SELECT month_start, CAST(complaints_count AS BIGINT) AS n,
                     lag(CAST(complaints_count AS BIGINT)) OVER (ORDER BY month_start) AS before
              FROM {db}.fact_complaints_monthly)""",
    "vw_complaints_product_month": f"""
        SELECT month_start, coalesce(product, '{UNKNOWN}') AS product, CAST(complaints_count AS BIGINT) AS complaints_count
        FROM {{db}}.fact_complaints_by_product_month""",
}


def loaded_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The star tables as the catalog holds them."""
    return {name: spark.table(f"{database}.{name}") for name in STAR_TABLES}


def register_views(spark: SparkSession, database: str) -> dict[str, int]:
    """Create or replace the five reporting views in ``database``, next to the
    star tables, returning each view's row count. They are stored as SQL, so
    any session of the catalog can read them, and a reload of the tables shows
    without registering again."""
    counts = {}
    for name, sql in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {sql.replace('{db}', f'`{database}`')}")
        counts[name] = spark.table(f"{database}.{name}").count()
    return counts


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, check_name, violations)`` for every failing check:
    NULL keys, duplicated keys and text longer than its declared length.
    Each table is scanned by one aggregate plus one grouped key count."""
    parts = []
    for name, df in tables.items():
        keys = STAR_KEYS.get(name, ())
        checks = []
        if keys:
            any_null = None
            for k in keys:
                cond = F.col(k).isNull()
                any_null = cond if any_null is None else (any_null | cond)
            checks.append(F.count_if(any_null).alias("null_key"))
        for col, limit in TEXT_LIMITS.items():
            if col in df.columns:
                checks.append(F.count_if(F.char_length(F.col(col)) > limit).alias(f"too_long:{col}"))
        if checks:
            agg = df.agg(*checks)
            stacked = agg.select(
                F.lit(name).alias("table_name"),
                F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(f"`{c}`").cast("long").alias("violations"))
                                    for c in agg.columns])).alias("s"),
            ).select("table_name", "s.check_name", "s.violations")
            parts.append(stacked)
        if keys:
            dup = (
                df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
                .select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check_name"), "violations")
            )
            parts.append(dup)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0)
