"""Monthly deliveries: keep what was delivered, bring the ten tables up to date
and say how many rows of each changed.

Deliveries are kept as they came and recognised by their content, so that one
that arrives twice is added once. A new month can move every loan to another
income band and renumber the dimensions, hence the tables are built from all
deliveries together. They are published before the list of deliveries is: a run
that stops in between is made good by adding the same delivery again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.functions.dates import parse_issue_month
from lendwatch.plans.pipeline import ETL_TABLES, write_tables
from lendwatch.sources.published import publish, write_version
from lendwatch.sources.tables import COMPLAINTS, LOANS, RawInputs

DELIVERED = "delivered_parts"
GROWING = (LOANS, COMPLAINTS)  # each delivery adds rows; the macro series come whole
Part = tuple[str, str, str]  # raw table, fingerprint, folder


def row_digest(df: DataFrame) -> Column:
    """128 bits that stand for a whole row. NULL differs from every value, and
    numbers that differ only by rounding errors are equal."""
    cells = []
    for name, kind in df.dtypes:
        cell = F.col(f"`{name}`")
        cells += [F.round(cell, 9) if kind in ("double", "float") else cell, cell.isNull()]
    return F.struct(F.xxhash64(F.lit(0), *cells).alias("low"), F.xxhash64(F.lit(1), *cells).alias("high"))


def fingerprint(df: DataFrame) -> str:
    """A text that is the same for the same rows in any order."""
    sums = [F.sum(F.col(f"digest.{half}").cast("decimal(38,0)")) for half in ("low", "high")]
    return "/".join(str(x) for x in df.select(row_digest(df).alias("digest")).agg(F.count("*"), *sums).first())


def row_changes(before: DataFrame | None, after: DataFrame | None) -> tuple[int, int, int]:
    """Rows of ``after``, and how many were added and removed since ``before``;
    a repeated row counts each time. Only digests of the rows are shuffled."""
    sides = [df.select(row_digest(df).alias("digest"), F.lit(sign).alias("sign")) for df, sign in ((before, -1), (after, 1)) if df is not None]
    if not sides:
        return 0, 0, 0
    rows = reduce(DataFrame.union, sides).groupBy("digest").agg(F.sum("sign").alias("more"), F.count_if(F.col("sign") == 1).alias("now"))
    sums = [F.sum("now"), F.sum(F.greatest("more", F.lit(0))), F.sum(F.greatest(-F.col("more"), F.lit(0)))]
    return tuple(n or 0 for n in rows.agg(*sums).first())


def published_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    return {name: spark.table(f"`{database}`.`{name}`") for name in ETL_TABLES if spark.catalog.tableExists(f"{database}.{name}")}


def delivered_parts(spark: SparkSession, database: str) -> list[Part]:
    """One row for each delivery and raw table."""
    if not spark.catalog.tableExists(f"{database}.{DELIVERED}"):
        return []
    return [tuple(r) for r in spark.table(f"`{database}`.`{DELIVERED}`").collect()]


def all_delivered(spark: SparkSession, parts: list[Part]) -> RawInputs:
    """The raw inputs that the parts make together."""
    def opened(name: str) -> DataFrame:
        frames = [spark.read.parquet(folder) for table, _, folder in parts if table == name]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)

    return RawInputs(opener=opened)


def add_delivery(spark: SparkSession, delivery: RawInputs, out_root: str, database: str) -> DataFrame:
    """Add a delivery to those kept below ``out_root`` and bring the ten tables
    in ``database`` up to date: they then equal those of one run over all
    deliveries together.

    Returns ``(table_name, row_count, added, removed)``. A delivery that is
    already there changes nothing. As long as no loan has a readable month, the
    delivery is kept but there are no tables, which counts as empty ones."""
    parts, before = delivered_parts(spark, database), published_tables(spark, database)
    known = {part[:2] for part in parts}
    fresh = {name: mark for name, df in delivery.by_name().items() if (name, mark := fingerprint(df)) not in known}
    if fresh:
        parts = [part for part in parts if part[0] in GROWING or part[0] not in fresh]
        parts += [(name, mark, write_version(delivery.by_name()[name], f"{out_root}/delivered/{name}")) for name, mark in fresh.items()]
        inputs = all_delivered(spark, parts)
        if not inputs.loans.where(parse_issue_month("issue_month").isNotNull()).isEmpty():
            write_tables(spark, inputs, out_root, database)
        listed = spark.createDataFrame(parts, "table_name string, fingerprint string, folder string").coalesce(1)
        publish(spark, database, {DELIVERED: write_version(listed, f"{out_root}/{DELIVERED}")})
    after = published_tables(spark, database)
    rows = [(name, *row_changes(before.get(name), after.get(name))) for name in ETL_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, added bigint, removed bigint")
