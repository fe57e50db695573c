"""Per-loan risk rules: grade score, risk band, flags and buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grade letters in order of risk; the position (1-based) is the grade score.
GRADES: tuple[str, ...] = ("A", "B", "C", "D", "E", "F", "G")

# Risk band of each clean grade.
RISK_BANDS: dict[str, tuple[str, ...]] = {
    "Low": ("A", "B"),
    "Medium": ("C",),
    "High": ("D", "E", "F", "G"),
}
UNKNOWN = "Unknown"

# Behaviour thresholds: a recent delinquency is fewer than this many months ago.
RECENT_MONTHS = 24

# Employment-length buckets: right-closed upper bounds and their labels;
# values above the last bound get EMP_LENGTH_TOP.
EMP_LENGTH_BUCKETS: tuple[tuple[float, str], ...] = (
    (0.0, "0 or less"),
    (2.0, "1-2"),
    (5.0, "3-5"),
    (10.0, "6-10"),
)
EMP_LENGTH_TOP = "10+"

# Income-band labels, lowest first, and the fixed fallback edges.
INCOME_BANDS: tuple[str, ...] = ("Low", "Lower-Mid", "Upper-Mid", "High")
FIXED_INCOME_EDGES: tuple[float, ...] = (40000.0, 80000.0, 120000.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grade_score(clean: Column | str) -> Column:
    """A=1 .. G=7; anything else NULL."""
    clean = _col(clean)
    expr = None
    for i, g in enumerate(GRADES, start=1):
        expr = F.when(clean == g, F.lit(i)) if expr is None else expr.when(clean == g, F.lit(i))
    return expr.cast("int")


def risk_band(clean: Column | str) -> Column:
    """Low (A, B), Medium (C), High (D to G), otherwise Unknown."""
    clean = _col(clean)
    expr = None
    for band, grades in RISK_BANDS.items():
        cond = clean.isin(*grades)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr.otherwise(F.lit(UNKNOWN))


def high_risk_flag(band: Column | str) -> Column:
    """1 for the High band, otherwise 0; never NULL."""
    return F.when(_col(band) == "High", 1).otherwise(0).cast("tinyint")


def behavioral_risk_flag(
    past_due_120d: Column | str = "num_accounts_120d_past_due",
    failed_to_pay: Column | str = "num_historical_failed_to_pay",
    months_90d_late: Column | str = "months_since_90d_late",
    months_delinquent: Column | str = "months_since_last_delinqu",
) -> Column:
    """1 when any account is 120 days past due, any payment ever failed, or a
    90-day lateness or delinquency happened in the last two years. NULL
    inputs never trigger the flag."""
    cond = (
        (_col(past_due_120d) > 0)
        | (_col(failed_to_pay) > 0)
        | (_col(months_90d_late) < RECENT_MONTHS)
        | (_col(months_delinquent) < RECENT_MONTHS)
    )
    return F.when(cond, 1).otherwise(0).cast("tinyint")


def emp_length_bucket(c: Column | str) -> Column:
    """Right-closed employment buckets; exactly 10 years is ``6-10``."""
    c = _col(c)
    expr = None
    for bound, label in EMP_LENGTH_BUCKETS:
        cond = c <= bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(c > EMP_LENGTH_BUCKETS[-1][0], EMP_LENGTH_TOP)


def band_by_edges(c: Column | str, edges: Sequence, labels: Sequence[str] = INCOME_BANDS) -> Column:
    """Right-closed banding: the first label whose upper edge is >= value,
    the last label above every edge. NULL gives NULL. ``edges`` are the
    inner edges (one fewer than labels); plain numbers or Columns."""
    c = _col(c)
    expr = None
    for edge, label in zip(edges, labels[:-1]):
        e = edge if isinstance(edge, Column) else F.lit(edge)
        cond = c <= e
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(c.isNotNull(), labels[-1])
