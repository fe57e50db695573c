"""Every version of each complaint with the time it was valid, and what the
feed looked like at the end of past months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.functions.dates import utc_date
from lendwatch.functions.risk import UNKNOWN
from lendwatch.operators.quantiles import exact_quantiles
from lendwatch.plans.complaints import IN_PROGRESS

KEY, TIME = "complaint_id", "published_at"


def complaint_history(processed: DataFrame) -> DataFrame:
    """One row per version of a complaint: ``version`` from 1, valid from its
    publication until that of the next one (exclusive; NULL for the current).

    Of rows published at one instant, the one that the current table would
    prefer counts. A republication that changes nothing opens no version."""
    values = [c for c in processed.columns if c not in (KEY, TIME)]
    rows = processed.where(F.col(KEY).isNotNull()).groupBy(KEY, TIME).agg(F.max(F.struct(*values)).alias("row"))
    in_order = Window.partitionBy(KEY).orderBy(TIME)
    before = rows.withColumns({"before": F.lag("row").over(in_order), "number": F.row_number().over(in_order)})
    changed = before.where((F.col("number") == 1) | ~F.col("row").eqNullSafe(F.col("before")))
    end = F.lead(TIME).over(in_order)
    return changed.select(
        KEY, F.row_number().over(in_order).alias("version"), F.col(TIME).alias("valid_from"), end.alias("valid_to"),
        end.isNull().alias("is_current"), "row.*")


def tidy_label(c: str) -> Column:
    """Text without surrounding white space and in lower case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def backlog_monthly(history: DataFrame, latest_published) -> DataFrame:
    """Complaints in progress at each month's end per product, as the feed
    stood then: how many, how many came and went since the month before, and
    their median age.

    A version in progress is listed at every month end it covers, any other
    only at its first, where it may have cleared the complaint. Thus a
    complaint costs as many rows as it was open months, not as it is old.
    The month of ``latest_published`` is incomplete and left out."""
    month = lambda c: F.trunc(utc_date(c), "month")
    last = F.add_months(F.coalesce(month("valid_to"), F.trunc(F.lit(latest_published), "month")), -1)
    is_open = F.coalesce(F.col("company_response") == IN_PROGRESS, F.lit(False))
    spans = history.select(KEY, "date_received", F.coalesce(tidy_label("product"), F.lit(UNKNOWN.lower())).alias("product"),
                           is_open.alias("open"), month("valid_from").alias("first"), last.alias("last")).where("first <= last")
    ends = F.when(F.col("open"), F.col("last")).otherwise(F.col("first"))
    listed = spans.withColumn("month_start", F.explode(F.sequence("first", ends, F.expr("interval 1 month"))))
    by_id = Window.partitionBy(KEY).orderBy("month_start")
    was_open = F.coalesce(F.lag("open").over(by_id) & (F.lag("month_start").over(by_id) == F.add_months("month_start", -1)), F.lit(False))
    moves = listed.withColumn("was_open", was_open).where("open or was_open")
    counts = moves.groupBy("month_start", "product").agg(
        F.count_if("open").alias("open_complaints"), F.count_if(F.col("open") & ~F.col("was_open")).alias("opened"),
        F.count_if(~F.col("open")).alias("cleared"))
    ages = moves.where("open").withColumn("age", F.datediff(F.last_day("month_start"), "date_received"))
    median = exact_quantiles(ages, "age", [0.5], ["month_start", "product"]).select("month_start", "product", F.col("value").alias("median_age_days"))
    return counts.join(median, ["month_start", "product"], "left")
