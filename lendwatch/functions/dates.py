"""Date parsing for the raw inputs.

Parsing is strict: each accepted layout is first checked with a regular
expression, then parsed with ``try_to_date`` so an impossible day (30
February, month 13) becomes NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwatch.functions.text import null_if_missing

# Accepted issue-month layouts: (regular expression, datetime pattern).
ISSUE_MONTH_LAYOUTS: tuple[tuple[str, str], ...] = (
    (r"^[A-Za-z]{3}-[0-9]{4}$", "MMM-yyyy"),
    (r"^[0-9]{4}-[0-9]{2}$", "yyyy-MM"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
)

# Accepted complaint-feed date layouts.
FEED_DATE_LAYOUTS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
)

ISO_DATE_LAYOUTS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_layouts(c: Column | str, layouts) -> Column:
    """First layout whose pattern matches and whose date is real; else NULL."""
    text = null_if_missing(_col(c).cast("string"))
    branch = None
    for regex, pattern in layouts:
        parsed = F.try_to_date(text, pattern)
        cond = text.rlike(regex)
        branch = F.when(cond, parsed) if branch is None else branch.when(cond, parsed)
    return branch


def parse_issue_month(c: Column | str) -> Column:
    """``Jan-2018`` (any case), ``2018-01`` or ``2018-01-01`` as a date."""
    return parse_layouts(c, ISSUE_MONTH_LAYOUTS)


def parse_feed_date(c: Column | str) -> Column:
    """``2023-05-14`` or ``5/14/2023`` as a date."""
    return parse_layouts(c, FEED_DATE_LAYOUTS)


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` as a date, e.g. a macro series' observation date."""
    return parse_layouts(c, ISO_DATE_LAYOUTS)


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def quarter_label(c: Column | str) -> Column:
    """Year, ``Q`` and the quarter number: ``2018Q1``."""
    c = _col(c)
    return F.concat(F.year(c).cast("string"), F.lit("Q"), F.quarter(c).cast("string"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
