"""How much a trait tells two groups of loans apart.

A trait splits the loans into groups, by its exact values or, for numbers, by
quantiles. The measure adds up, over these groups, the difference between the
two sides' shares times the logarithm of their ratio. Between charged-off and
repaid loans it is the trait's information value; between two years of lending
it is the population stability index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.operators.quantiles import exact_quantiles
from lendwatch.plans.portfolio import CHARGED_OFF

FULLY_PAID = "Fully Paid"

#: Traits compared between charged-off and repaid loans, by family.
RISK_DRIVERS: dict[str, tuple[str, ...]] = {
    "loan": ("grade_clean", "term_bucket", "loan_purpose", "interest_rate"),
    "borrower": ("income_band", "emp_length_bucket", "homeownership", "verified_income", "debt_to_income"),
    "behaviour": ("num_accounts_120d_past_due", "num_historical_failed_to_pay", "months_since_90d_late", "months_since_last_delinqu"),
    "macro": ("unemployment_rate", "cpi_inflation_proxy", "fed_funds_rate_avg"),
}
#: Traits compared between two years of lending.
DRIFT_TRAITS = ("grade_clean", "term_bucket", "loan_purpose", "state", "homeownership", "verified_income", "emp_length_bucket",
                "income_band", "behavioral_risk_flag", "interest_rate", "loan_amount", "debt_to_income")


def unpivoted(df: DataFrame, keys: Sequence[str], traits: Sequence[str], by_value: Sequence[str] = ()) -> DataFrame:
    """(*keys, trait, label, number): one row per loan and trait. Numeric
    traits fill ``number``, others and those in ``by_value`` fill ``label``."""
    numeric = {name for name, kind in df.dtypes if kind in ("double", "float", "int", "bigint") or kind.startswith("decimal")} - set(by_value)

    def entry(c: str):
        label, number = (F.lit(None), F.col(c)) if c in numeric else (F.col(c), F.lit(None))
        return F.struct(F.lit(c).alias("trait"), label.cast("string").alias("label"), number.cast("double").alias("number"))

    return df.select(*keys, F.inline(F.array(*map(entry, traits))))


def with_groups(traits: DataFrame, edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``group``: the label, or how many of the trait's edges (*keys,
    trait, value) lie below the number. NULL is a group of its own."""
    lists = edges.groupBy(*keys, "trait").agg(F.collect_list("value").alias("edges"))
    # One row per trait: bounded by the traits and years compared.
    joined = traits.join(F.broadcast(lists), [*keys, "trait"], "left")
    below = F.size(F.filter("edges", lambda e: e < F.col("number")))
    return joined.withColumn("group", F.when(F.col("number").isNotNull(), below.cast("string")).otherwise(F.col("label"))).drop("edges")


def divergence(counts: DataFrame, keys: Sequence[str], one: str, other: str) -> DataFrame:
    """(*keys, groups, value) from the counts ``one`` and ``other`` of each
    group; half a loan is added to both, so that no share is 0."""
    whole = Window.partitionBy(*keys)
    share = lambda c: (F.col(c) + 0.5) / F.sum(F.col(c) + 0.5).over(whole)
    shares = counts.select(*keys, share(one).alias("p"), share(other).alias("q"))
    return shares.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("groups"), F.sum((F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q"))).alias("value"))


def risk_driver_ranking(loans: DataFrame) -> DataFrame:
    """Every risk driver's information value between charged-off and fully
    paid loans, numbers in quintiles, with its rank. All drivers are grouped
    and counted in one pass over the loans."""
    families = {driver: family for family, drivers in RISK_DRIVERS.items() for driver in drivers}
    settled = loans.where(F.col("loan_status").isin(CHARGED_OFF, FULLY_PAID)).withColumn("bad", F.col("loan_status") == CHARGED_OFF)
    traits = unpivoted(settled, ["bad"], list(families))
    edges = exact_quantiles(traits, "number", [0.2, 0.4, 0.6, 0.8], ["trait"])
    counts = with_groups(traits, edges, []).groupBy("trait", "group").agg(F.count_if(~F.col("bad")).alias("good"), F.count_if("bad").alias("bad"))
    family = F.element_at(F.create_map(*[F.lit(x) for pair in families.items() for x in pair]), F.col("trait"))
    # One row per driver.
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("value"), "trait")).cast("int")
    return divergence(counts, ["trait"], "good", "bad").select(
        F.col("trait").alias("driver"), family.alias("family"), "groups", F.col("value").alias("information_value"), rank.alias("driver_rank"))


def portfolio_drift(loans: DataFrame) -> DataFrame:
    """Stability index of every trait between the loans of each issue year
    and those of the year before, numbers in the earlier year's tenths."""
    dated = loans.where(F.col("issue_month_start").isNotNull()).withColumn("year", F.year("issue_month_start"))
    traits = unpivoted(dated, ["year"], DRIFT_TRAITS, by_value=["behavioral_risk_flag"])
    edges = exact_quantiles(traits, "number", [i / 10 for i in range(1, 10)], ["year", "trait"]).withColumn("year", F.col("year") + 1)
    # Each loan counts once for its own year and once as the past of the next.
    side = F.explode(F.array(F.struct(F.col("year"), F.lit(1).alias("new")), F.struct((F.col("year") + 1).alias("year"), F.lit(0).alias("new"))))
    both = traits.select(side.alias("side"), "trait", "label", "number").select("side.*", "trait", "label", "number")
    counts = with_groups(both, edges, ["year"]).groupBy("year", "trait", "group").agg(F.count_if(F.col("new") == 1).alias("n"), F.count_if(F.col("new") == 0).alias("p"))
    totals = counts.groupBy("year", "trait").agg(F.sum("n").alias("loans"), F.sum("p").alias("previous_loans")).where("loans > 0 and previous_loans > 0")
    return totals.join(divergence(counts, ["year", "trait"], "n", "p"), ["year", "trait"]).select(
        "year", "trait", "loans", "previous_loans", "groups", F.col("value").alias("stability_index"))


__all__ = ["DRIFT_TRAITS", "RISK_DRIVERS", "portfolio_drift", "risk_driver_ranking"]
