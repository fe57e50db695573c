"""Exact quantiles from counts per value, at every size of table or group.

Equal values collapse into one counted row before anything is sorted. The
counted rows are range-partitioned by group and value; every partition sums
its own counts, and the totals of the partitions before it (one number each)
turn them into ranks over the whole table. A wanted order statistic is the
row whose ranks include it. No task holds a whole group, and a popular value
costs no more than a rare one.

Results equal ``percentile``: linear interpolation between order statistics
at position ``q (n - 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked(df: DataFrame, col: str, groups: list[str]) -> DataFrame:
    """(*groups, _v, _start, _end): each distinct value with the ranks it has
    in the table sorted by group and value."""
    values = df.select(*groups, F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col("_v")]
    counted = values.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    # Checkpointed so that the partition of each row stays what it is.
    ranged = counted.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy(F.lit(0)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_part").agg(F.sum("_c").alias("_size"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # One row per partition: bounded by the partition count, so broadcast.
    end = F.col("_offset") + F.sum("_c").over(within)
    return ranged.join(F.broadcast(offsets), "_part").withColumn("_end", end).withColumn("_start", F.col("_end") - F.col("_c"))


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float], group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows ``(*group_cols, q, value)`` for every group with at least one
    non-NULL ``col``; groups with no value are absent."""
    groups = list(group_cols)
    ranked = _ranked(df, col, groups)
    spans = ranked.groupBy(*groups).agg(F.min("_start").alias("_first"), F.sum("_c").alias("_n"))
    spans = spans.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "_first", "_n",
                         F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    position = F.col("q") * (F.col("_n") - 1)
    wanted = spans.select("*", position.alias("_pos"), (F.col("_first") + F.floor(position)).alias("_r0"),
                          (F.col("_first") + F.ceil(position)).alias("_r1"))
    same = F.lit(True)
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    holds = (F.col("_start") <= F.col("_r1")) & (F.col("_r0") < F.col("_end"))
    # One row per group and quantile: the report's own size.
    met = ranked.join(F.broadcast(wanted), same & holds)
    includes = lambda r: F.max(F.when((F.col("_start") <= F.col(r)) & (F.col(r) < F.col("_end")), F.col("_v")))
    found = met.groupBy(*groups, "q", "_pos").agg(includes("_r0").alias("_v0"), includes("_r1").alias("_v1"))
    lower, upper = F.floor("_pos").cast("double"), F.ceil("_pos").cast("double")
    value = F.when((lower == upper) | (F.col("_v0") == F.col("_v1")), F.col("_v0")).otherwise(
        (upper - F.col("_pos")) * F.col("_v0") + (F.col("_pos") - lower) * F.col("_v1"))
    return found.select(*groups, "q", value.alias("value"))


def exact_quantile_list(df: DataFrame, col: str, qs: Sequence[float]) -> list:
    """Whole-table quantiles as a Python list in the order of ``qs``; NULL
    entries when the column has no value."""
    found = {r["q"]: r["value"] for r in exact_quantiles(df, col, qs).collect()}
    return [found.get(float(q)) for q in qs]
