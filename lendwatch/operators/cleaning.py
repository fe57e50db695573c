"""Schema checks, column housekeeping and value guards."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from lendwatch.functions.text import null_if_missing

log = logging.getLogger(__name__)

# Alternative spellings of loan columns; the first name present wins.
LOAN_ALIASES: dict[str, tuple[str, ...]] = {
    "annual_income": ("annual_income", "annual_inc"),
    "interest_rate": ("interest_rate", "int_rate"),
    "loan_amount": ("loan_amount", "loan_amnt"),
}


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> None:
    """Raise ``ValueError`` naming the first required column that is absent."""
    present = set(df.columns)
    for n in names:
        if n not in present:
            raise ValueError(f"{what} lacks the required column {n!r}")


def resolve_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]] = LOAN_ALIASES) -> DataFrame:
    """Rename the first present spelling of each column to its standard name.

    The choice is made once from the schema; when the standard name exists it
    is used even where its values are NULL."""
    renames = {}
    present = df.columns
    for standard, candidates in aliases.items():
        if standard in present:
            continue
        for cand in candidates:
            if cand in present:
                renames[cand] = standard
                break
    return df.withColumnsRenamed(renames) if renames else df


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the listed columns that exist."""
    return df.drop(*[n for n in names if n in df.columns])


def ensure_columns(df: DataFrame, names: Iterable[str], dtype: str = "double") -> DataFrame:
    """Add each listed column that is missing as all-NULL, with a warning."""
    missing = [n for n in names if n not in df.columns]
    for n in missing:
        log.warning("column %s is absent; it is filled with NULL", n)
    return df.withColumns({n: F.lit(None).cast(dtype) for n in missing}) if missing else df


def select_present(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project the listed columns that exist, in list order."""
    present = set(df.columns)
    return df.select(*[n for n in names if n in present])


def clean_cells(df: DataFrame) -> DataFrame:
    """Text cells equal to a missing marker become NULL; floating NaN becomes
    NULL so that no comparison treats it as a number."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            exprs.append(null_if_missing(c).alias(f.name))
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            exprs.append(F.when(~F.isnan(c), c).alias(f.name))
        else:
            exprs.append(c)
    return df.select(*exprs)


def range_guards(df: DataFrame, income: str = "annual_income", amount: str = "loan_amount",
                 rate: str = "interest_rate") -> DataFrame:
    """NULL out non-positive incomes and amounts and rates outside 0..100.
    Rows are kept; guards whose column is absent are skipped."""
    guards = {}
    if income in df.columns:
        guards[income] = F.when(F.col(income) > 0, F.col(income))
    if amount in df.columns:
        guards[amount] = F.when(F.col(amount) > 0, F.col(amount))
    if rate in df.columns:
        guards[rate] = F.when(F.col(rate).between(0, 100), F.col(rate))
    return df.withColumns(guards) if guards else df


def drop_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is not NULL, e.g. observations whose date parsed."""
    return df.where(F.col(col).isNotNull())


def date_range_filter(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= col <= hi`` (both ends inclusive); pushed into the
    scan when ``col`` is a stored column."""
    return df.where(F.col(col).between(F.lit(lo), F.lit(hi)))


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key value, for inputs whose repeated rows are identical
    copies. Spark hash-partitions on the key with a map-side pre-aggregate."""
    return df.dropDuplicates([key])
