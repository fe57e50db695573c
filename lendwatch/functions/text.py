"""Text cleaning: missing-value markers, grade and term normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value", as spreadsheet and CSV tools write them.
MISSING_MARKERS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Characters stripped around a grade label: space, tab, carriage return, line feed.
GRADE_PAD = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_marker(c: Column | str) -> Column:
    """True when the text is exactly one of ``MISSING_MARKERS``; NULL stays NULL."""
    return _col(c).isin(*MISSING_MARKERS)


def null_if_missing(c: Column | str) -> Column:
    """The text, or NULL when it is NULL or exactly a missing marker."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_MARKERS), c)


def grade_clean(c: Column | str) -> Column:
    """Grade with surrounding blanks, tabs and line breaks removed, upper-cased.

    NULL and missing markers give NULL; an empty result after stripping stays
    the empty string, which no grade rule accepts."""
    return F.upper(F.btrim(null_if_missing(c), F.lit(GRADE_PAD)))


def term_bucket(c: Column | str) -> Column:
    """Loan term with the literal `` months`` removed: ``36 months`` -> ``36``."""
    return F.replace(_col(c).cast("string"), F.lit(" months"), F.lit(""))


def fill_default(c: Column | str, value) -> Column:
    """NULL replaced by ``value``; empty text is left as it is."""
    return F.coalesce(_col(c), F.lit(value))
