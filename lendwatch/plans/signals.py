"""Early signs of trouble in the complaint feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.functions.dates import month_start
from lendwatch.functions.numeric import pearson
from lendwatch.plans.complaints import month_index, narrative_words
from lendwatch.plans.history import tidy_label

RISK_MEASURES = ("high_risk_exposure_pct", "behavioral_risk_rate")


def complaint_risk_lead_lag(by_product: DataFrame, portfolio: DataFrame, latest_published, most_lag: int = 12, min_months: int = 3) -> DataFrame:
    """Correlation of the monthly change in each product's complaints with the
    change of portfolio risk 0 to ``most_lag`` months later.

    Months without complaints count 0, up to the last complete month before
    ``latest_published``. The correlation is NULL for fewer than
    ``min_months`` common months or where either side never varies. All
    tables here have a row per month and product or measure."""
    counts = by_product.groupBy(tidy_label("product").alias("product"), month_index("month_start").alias("month")).agg(F.sum("complaints_count").alias("n"))
    whole = Window.partitionBy(F.lit(0))
    last = month_index(F.lit(latest_published)) - 1
    spans = counts.withColumn("first", F.min("month").over(whole)).select("product", "first").distinct()
    calendar = spans.where(F.col("first") <= last).select("product", F.explode(F.sequence("first", last)).alias("month"))
    filled = calendar.join(counts, ["product", "month"], "left").fillna(0, ["n"])
    by_month = Window.partitionBy("product").orderBy("month")
    complaints = filled.select("product", "month", (F.col("n") - F.lag("n").over(by_month)).cast("double").alias("x")).where("x is not null")

    values = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in RISK_MEASURES]))
    risk = portfolio.where(F.col("month_start").isNotNull()).select(month_index("month_start").alias("month"), values)
    in_order = Window.partitionBy("measure").orderBy("month")
    change = F.when(F.lag("month").over(in_order) == F.col("month") - 1, F.col("value") - F.lag("value").over(in_order))
    risk = risk.select("measure", F.col("month").alias("later"), change.alias("y")).where("y is not null")

    rows = F.explode(F.sequence(F.lit(0), F.lit(most_lag))).alias("lag_months")
    wanted = spans.select("product", F.explode(F.array(*map(F.lit, RISK_MEASURES))).alias("measure")).select("*", rows)
    pairs = complaints.select("*", rows).withColumn("later", F.col("month") + F.col("lag_months")).join(risk, "later")
    varies = lambda c: F.min(c) < F.max(c)
    r = F.when((F.count(F.lit(1)) >= min_months) & varies("x") & varies("y"), pearson("x", "y"))
    found = pairs.groupBy("product", "measure", "lag_months").agg(F.count(F.lit(1)).alias("months"), r.alias("pearson_r"))
    return wanted.join(found, ["product", "measure", "lag_months"], "left").fillna(0, ["months"])


def emerging_terms(current: DataFrame, least: int = 5, least_percent: int = 1, growth: int = 2, months_before: int = 12) -> DataFrame:
    """Words whose share of a month's narratives is at least ``growth`` times
    that of the ``months_before`` months before, taken together.

    Narratives are counted per month and word before any window, so a word
    has one row per month however common it is. Limits are compared as whole
    numbers; a share exactly at one qualifies."""
    dated = current.where(F.col("date_received").isNotNull() & F.col("complaint_narrative").isNotNull())
    dated = dated.select(month_start("date_received").alias("month_start"), month_index("date_received").alias("month"), F.array_distinct(narrative_words("complaint_narrative")).alias("terms"))
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("month").rangeBetween(-months_before, -1)
    before = lambda c, *keys: F.coalesce(F.sum(c).over(earlier(*keys)), F.lit(0))
    # One row per month.
    totals = dated.groupBy("month").agg(F.count(F.lit(1)).alias("total"))
    first = F.min("month").over(Window.partitionBy(F.lit(0)))
    totals = totals.select("month", "total", before("total", F.lit(0)).alias("earlier_total"), first.alias("first"))
    terms = dated.select("month_start", "month", F.explode("terms").alias("term")).groupBy("month_start", "month", "term").agg(F.count(F.lit(1)).alias("narratives"))
    terms = terms.withColumn("earlier", before("narratives", "term"))
    judged = terms.join(totals, "month").where(F.col("month") >= F.col("first") + months_before)
    spread = F.col("narratives") * F.col("earlier_total") >= growth * F.col("earlier") * F.col("total")
    return judged.where((F.col("narratives") >= least) & (100 * F.col("narratives") >= least_percent * F.col("total")) & spread).select(
        "month_start", "term", "narratives", (F.col("narratives") / F.col("total")).alias("share"),
        F.coalesce(F.try_divide("earlier", "earlier_total"), F.lit(0.0)).alias("earlier_share"))
