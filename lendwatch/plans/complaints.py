"""Complaint analytics over the processed feed and its current versions."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.functions.dates import month_start, utc_date
from lendwatch.functions.risk import UNKNOWN
from lendwatch.functions.text import fill_default
from lendwatch.operators.quantiles import exact_quantiles
from lendwatch.operators.ranking import competition_rank
from lendwatch.operators.upsert import latest_versions, merge_current
from lendwatch.plans import etl
from lendwatch.sources.published import publish, write_version
from lendwatch.sources.sinks import fingerprint, input_files, recover_table, replace_table

log = logging.getLogger(__name__)

FIRST_SEEN = "first_pub_date"

# Company responses that grant relief to the consumer.
RELIEF_RESPONSES = ("Closed with monetary relief", "Closed with non-monetary relief")
IN_PROGRESS = "In progress"


class CurrentComplaints:
    """The kept table of current complaints, which the reports read.

    It is merged forward from the feed's files: when files were added, only
    those are read and merged into the table; when an earlier one changed, the
    table is built anew. What it was built from stands in the table's own
    properties, so that table and progress cannot part."""

    def __init__(self, spark: SparkSession, feed: str, database: str, location: str):
        self.spark, self.feed, self.database, self.location = spark, feed, database, location
        self.name = f"{database}.complaints_current"

    def merged_files(self) -> tuple[int, str]:
        """How many of the feed's files the table holds, and their fingerprint."""
        if not self.spark.catalog.tableExists(self.name):
            return 0, ""
        kept = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}
        return int(kept.get("feed_files", 0)), kept.get("feed_fingerprint", "")

    def up_to_date(self) -> DataFrame:
        """The table after merging what the feed has gained."""
        files = input_files(self.spark, self.feed)
        merged, known = self.merged_files()
        if merged and merged <= len(files) and fingerprint(files[:merged]) == known:
            if merged == len(files):
                return self.spark.table(self.name)
            added = etl.complaints_processed(self.spark.read.parquet(*[f.path for f in files[merged:]]))
            current = merge_current(self.spark.table(self.name), added)
        else:
            merged, current = 0, latest_versions(etl.complaints_processed(self.spark.read.parquet(self.feed)))
        log.info("merging %s of %s feed files", len(files) - merged, len(files))
        properties = {"feed_files": str(len(files)), "feed_fingerprint": fingerprint(files)}
        publish(self.spark, self.database, {"complaints_current": write_version(current, f"{self.location}/complaints_current")}, properties)
        return self.spark.table(self.name)


# ---------------------------------------------------- incremental merge

def with_pub_date(processed: DataFrame) -> DataFrame:
    return processed.withColumn("pub_date", utc_date("published_at"))


def day_stats(rows: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Per publication day: rows in, ids inserted (first seen that day),
    ids updated (seen on an earlier day) and rows ignored.

    ``first_seen`` maps each id to the first day it was published, over the
    table so far and these rows. The counts depend only on the rows up to
    each day, so they are the same whether days merge one at a time or
    together."""
    rows_in = rows.groupBy("pub_date").agg(F.count(F.lit(1)).alias("rows_in"))
    ids = rows.where(F.col("complaint_id").isNotNull()).select("pub_date", "complaint_id").distinct()
    tagged = ids.join(first_seen, on="complaint_id", how="inner")
    per_day = tagged.groupBy("pub_date").agg(
        F.count_if(F.col(FIRST_SEEN) == F.col("pub_date")).alias("inserted"),
        F.count_if(F.col(FIRST_SEEN) < F.col("pub_date")).alias("updated"),
    )
    out = rows_in.join(per_day, on="pub_date", how="left").fillna(0, ["inserted", "updated"])
    return out.select(
        "pub_date", "rows_in", F.col("inserted").cast("long"), F.col("updated").cast("long"),
        (F.col("rows_in") - F.col("inserted") - F.col("updated")).alias("ignored"),
    )


class ComplaintMerger:
    """The current complaint table, merged one publication day at a time.

    State lives in ``state_dir``: ``current`` (the table, with each id's
    first publication day kept as ``first_pub_date``) and ``log`` (one row
    per committed day with its counts). A run merges the days after the last
    committed one, in day order, ``days_per_commit`` days per commit. Each
    commit replaces the table whole and then the log; the first-seen days
    stored in the table make a commit repeatable, so a stop at any point
    followed by a rerun gives the same table and log."""

    def __init__(self, spark: SparkSession, state_dir: str, days_per_commit: int | None = None):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.days_per_commit = days_per_commit

    @property
    def table_path(self) -> str:
        return f"{self.state_dir}/current"

    @property
    def log_path(self) -> str:
        return f"{self.state_dir}/log"

    def current(self) -> DataFrame | None:
        return self.spark.read.parquet(self.table_path) if recover_table(self.spark, self.table_path) else None

    def log(self) -> DataFrame | None:
        return self.spark.read.parquet(self.log_path) if recover_table(self.spark, self.log_path) else None

    def last_committed_day(self):
        lg = self.log()
        return None if lg is None else lg.agg(F.max("pub_date")).first()[0]

    def pending_days(self, feed: DataFrame) -> list:
        """Publication days after the last committed one (one date per day
        reaches the driver)."""
        last = self.last_committed_day()
        days = with_pub_date(feed).select("pub_date").distinct()
        if last is not None:
            days = days.where(F.col("pub_date") > F.lit(last))
        return [r[0] for r in days.orderBy("pub_date").collect()]

    def merge(self, feed: DataFrame) -> DataFrame:
        """Merge every pending day of ``feed`` (processed complaint rows)
        and return the log of all committed days."""
        days = self.pending_days(feed)
        step = self.days_per_commit or max(len(days), 1)
        for i in range(0, len(days), step):
            chunk = days[i:i + step]
            self._commit(feed, chunk[0], chunk[-1])
        lg = self.log()
        if lg is None:
            return self.spark.createDataFrame(
                [], "pub_date date, rows_in bigint, inserted bigint, updated bigint, ignored bigint")
        return lg

    def _commit(self, feed: DataFrame, first_day, last_day) -> None:
        rows = with_pub_date(feed).where(F.col("pub_date").between(F.lit(first_day), F.lit(last_day)))
        batch = rows.withColumn(FIRST_SEEN, F.col("pub_date")).drop("pub_date")
        current = self.current()
        merged = batch if current is None else current.unionByName(batch)
        table = latest_versions(merged, carry=(FIRST_SEEN,))
        # Cut the lineage before replacing the table it was read from.
        table = table.checkpoint(eager=True)
        first_seen = table.select("complaint_id", FIRST_SEEN)
        stats = day_stats(rows, first_seen).checkpoint(eager=True)
        replace_table(table, self.table_path)
        old_log = self.log()
        new_log = stats if old_log is None else old_log.where(F.col("pub_date") < F.lit(first_day)).unionByName(stats)
        replace_table(new_log.checkpoint(eager=True), self.log_path)
        log.info("merged publication days %s..%s", first_day, last_day)


# ------------------------------------------------------------- reports

def late_arrival_report(processed: DataFrame, late_days: int = 30) -> DataFrame:
    """Per month of receipt: rows, rows published more than ``late_days``
    days after receipt, their share and the longest delay."""
    delay = F.datediff(utc_date("published_at"), F.col("date_received"))
    df = processed.where(F.col("date_received").isNotNull()).select(
        month_start("date_received").alias("month_start"), delay.alias("_delay"))
    agg = df.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > late_days).alias("late_rows"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )
    return agg.select("month_start", "rows", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share"),
                      "max_delay_days")


def version_report(raw: DataFrame, response_col: str = "company_response_to_consumer") -> DataFrame:
    """Complaints published more than once: versions, distinct versions,
    first and last publication and whether the response changed.

    Ids that occur more than once are found from the id column alone; only
    their rows (a few percent of the feed) are compared whole."""
    df = raw.where(F.col("complaint_id").isNotNull())
    repeated = df.groupBy("complaint_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(
        "complaint_id")
    rows = df.join(repeated, on="complaint_id", how="left_semi")
    cols = [F.col(f"`{c}`") for c in rows.columns]
    per_row = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    resp = F.col(response_col) if response_col in df.columns else F.lit(None).cast("string")
    agg = per_row.groupBy("complaint_id").agg(
        F.sum("_n").alias("versions"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
        # NULL counts as a value: distinct responses with a marker for NULL.
        F.count_distinct(F.coalesce(resp, F.lit("\u0000NULL"))).alias("_responses"),
    )
    return agg.select(
        "complaint_id", F.col("versions").cast("long"), "distinct_versions", "first_published", "last_published",
        (F.col("_responses") > 1).alias("response_changed"),
    )


def response_scorecard(current: DataFrame) -> DataFrame:
    """Per company: complaints, timely share, relief share, in-progress share."""
    n = F.count(F.lit(1))
    return current.groupBy("company").agg(
        n.alias("complaints"),
        (F.count_if(F.col("timely_response") == "Yes") / n).alias("timely_share"),
        (F.count_if(F.col("company_response").isin(*RELIEF_RESPONSES)) / n).alias("relief_share"),
        (F.count_if(F.col("company_response") == IN_PROGRESS) / n).alias("in_progress_share"),
    )


def month_index(c) -> Column:
    """Months since year 0, so calendar months are consecutive integers."""
    return F.year(c) * 12 + F.month(c) - 1


def spike_alerts(current: DataFrame, min_complaints: int = 20, ratio: float = 3.0, trailing_months: int = 6,
                 judged_from: str = "2019-07-01") -> DataFrame:
    """Company-months with at least ``min_complaints`` complaints and at
    least ``ratio`` times the mean of the ``trailing_months`` calendar
    months before (months without complaints count as 0).

    Counts are aggregated to one row per company and month before the
    window, so a company with many complaints still has only one row per
    month in its window partition."""
    monthly = current.where(F.col("date_received").isNotNull()).groupBy(
        "company", month_start("date_received").alias("month_start")).agg(F.count(F.lit(1)).alias("complaints"))
    w = Window.partitionBy("company").orderBy("_mi").rangeBetween(-trailing_months, -1)
    scored = monthly.withColumn("_mi", month_index("month_start")).withColumn(
        "trailing_mean", F.coalesce(F.sum("complaints").over(w), F.lit(0)) / F.lit(float(trailing_months)))
    return scored.where(
        (F.col("month_start") >= F.lit(judged_from).cast("date"))
        & (F.col("complaints") >= min_complaints)
        & (F.col("complaints") >= F.lit(ratio) * F.col("trailing_mean"))
    ).select("company", "month_start", "complaints", "trailing_mean")


def company_top_by_month(current: DataFrame, k: int = 10) -> DataFrame:
    """Companies whose competition rank by complaints within their month of
    receipt is at most ``k`` (ties share a rank)."""
    monthly = current.where(F.col("date_received").isNotNull()).groupBy(
        month_start("date_received").alias("month_start"), "company").agg(F.count(F.lit(1)).alias("complaints"))
    ranked = competition_rank(monthly, ["month_start"], "complaints")
    return ranked.where(F.col("rank") <= k).select("month_start", "company", "complaints", "rank")


def handling_lag(current: DataFrame) -> DataFrame:
    """Days from receipt to forwarding per product: count, mean, exact
    median and 90th percentile, maximum."""
    df = current.where(F.col("date_received").isNotNull() & F.col("date_sent_to_company").isNotNull()).select(
        fill_default("product", UNKNOWN).alias("product"),
        F.datediff("date_sent_to_company", "date_received").alias("lag"))
    basic = df.groupBy("product").agg(
        F.count(F.lit(1)).alias("complaints"), F.avg("lag").alias("mean_lag"), F.max("lag").cast("int").alias("max_lag"))
    qs = exact_quantiles(df, "lag", [0.5, 0.9], ["product"]).groupBy("product").agg(
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median_lag"),
        F.max(F.when(F.col("q") == 0.9, F.col("value"))).alias("p90_lag"),
    )
    return basic.join(qs, "product", "left").select("product", "complaints", "mean_lag", "median_lag", "p90_lag",
                                                     "max_lag")


def channel_mix(current: DataFrame) -> DataFrame:
    """Share of complaints per submission channel within each year."""
    per = current.where(F.col("date_received").isNotNull()).groupBy(
        F.year("date_received").alias("year"), "submitted_via").agg(F.count(F.lit(1)).alias("complaints"))
    w = Window.partitionBy("year")
    return per.select("year", "submitted_via", "complaints",
                      (F.col("complaints") / F.sum("complaints").over(w)).alias("share"))


def issue_ranking(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most common issues per product (ties share a rank)."""
    per = current.select(fill_default("product", UNKNOWN).alias("product"),
                         fill_default("issue", UNKNOWN).alias("issue")).groupBy("product", "issue").agg(
        F.count(F.lit(1)).alias("complaints"))
    w = Window.partitionBy("product")
    ranked = competition_rank(per, ["product"], "complaints").withColumn(
        "share_of_product", F.col("complaints") / F.sum("complaints").over(w))
    return ranked.where(F.col("rank") <= k).select("product", "issue", "complaints", "share_of_product", "rank")


def state_monthly(current: DataFrame) -> DataFrame:
    """Complaints and complaints with a narrative per state and month."""
    return current.where(F.col("date_received").isNotNull()).groupBy(
        "state", month_start("date_received").alias("month_start")).agg(
        F.count(F.lit(1)).alias("complaints"), F.count("complaint_narrative").alias("with_narrative"))


def narrative_words(text: str) -> Column:
    """Runs of Unicode letters in lower case, without redactions (runs of ``x``)."""
    return F.filter(F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0), F.lower), lambda w: ~w.rlike("^x+$"))


def narrative_terms(current: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of the narratives of each product.

    Words are maximal runs of Unicode letters, lower-cased; redaction runs
    of only ``x`` are dropped. Each narrative's words are sorted in-row, so
    a word's first position in the sorted array marks the narrative as
    containing it; one explode and one grouped count (combined map-side)
    then give both occurrences and documents, and the ranking window sees
    one row per word of a product."""
    words = narrative_words("complaint_narrative")
    docs = current.where(F.col("complaint_narrative").isNotNull()).select(
        fill_default("product", UNKNOWN).alias("product"), F.array_sort(words).alias("_s"))
    marked = F.transform("_s", lambda w, i: F.struct(
        w.alias("term"), ((i == 0) | (w != F.element_at(F.col("_s"), i))).alias("first")))
    exploded = docs.select("product", F.explode(marked).alias("_t")).select("product", "_t.term", "_t.first")
    per_term = exploded.groupBy("product", "term").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("documents"))
    w = Window.partitionBy("product").orderBy(F.col("occurrences").desc(), F.col("term").asc())
    return per_term.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "product", "term", F.col("occurrences").cast("long"), F.col("documents").cast("long"), "rank")


__all__ = [
    "ComplaintMerger", "CurrentComplaints", "channel_mix", "company_top_by_month", "day_stats", "handling_lag",
    "issue_ranking", "late_arrival_report", "narrative_terms", "response_scorecard",
    "spike_alerts", "state_monthly", "version_report",
]
