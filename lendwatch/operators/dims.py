"""Dimension building: distinct attribute tuples with dense surrogate ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(df: DataFrame, order_cols: Sequence[str], id_name: str) -> DataFrame:
    """Number the rows 1..n in ascending order of ``order_cols`` (NULLs
    first, strings by code point); rows must be distinct.

    The numbering is distributed: rows are range-partitioned on the order
    columns and checkpointed so the partition of each row is fixed, each
    partition numbers its rows locally, and the partition sizes (one number
    per partition) give the offsets. No task sees more than its range."""
    spark = df.sparkSession
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One row per partition: bounded by the partition count, so broadcast.
    numbered = local.join(F.broadcast(offsets), on="_part", how="inner")
    return numbered.select(
        (F.col("_offset") + F.col("_local")).cast("int").alias(id_name), *order_cols
    )


def distinct_tuples(df: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Distinct ``attrs`` tuples; NULL equals NULL and NULLs are kept."""
    return df.select(*attrs).distinct()


def union_months(*frames: DataFrame, name: str = "month_start") -> DataFrame:
    """Distinct non-NULL months across one-column frames of months."""
    months = None
    for df in frames:
        one = df.select(F.col(df.columns[0]).alias(name))
        months = one if months is None else months.unionByName(one)
    return months.where(F.col(name).isNotNull()).distinct()


def build_dimension(df: DataFrame, attrs: Sequence[str], id_name: str) -> DataFrame:
    """Distinct ``attrs`` tuples (NULL equal to NULL) with dense ids 1..n."""
    return dense_ids(distinct_tuples(df, attrs), attrs, id_name)
