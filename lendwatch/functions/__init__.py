"""Column-level helpers. Every function returns a Spark ``Column`` built from
``pyspark.sql.functions`` so it stays inside whole-stage code generation."""

from lendwatch.functions.dates import (
    month_start,
    parse_feed_date,
    parse_iso_date,
    parse_issue_month,
    quarter_label,
    utc_date,
)
from lendwatch.functions.numeric import round_half_even, round_half_up, safe_ratio, to_decimal
from lendwatch.functions.risk import (
    band_by_edges,
    behavioral_risk_flag,
    emp_length_bucket,
    grade_score,
    high_risk_flag,
    risk_band,
)
from lendwatch.functions.text import (
    MISSING_MARKERS,
    fill_default,
    grade_clean,
    is_missing_marker,
    null_if_missing,
    term_bucket,
)

__all__ = [
    "MISSING_MARKERS",
    "band_by_edges",
    "behavioral_risk_flag",
    "emp_length_bucket",
    "fill_default",
    "grade_clean",
    "grade_score",
    "high_risk_flag",
    "is_missing_marker",
    "month_start",
    "null_if_missing",
    "parse_feed_date",
    "parse_iso_date",
    "parse_issue_month",
    "quarter_label",
    "risk_band",
    "round_half_even",
    "round_half_up",
    "safe_ratio",
    "term_bucket",
    "to_decimal",
    "utc_date",
]
