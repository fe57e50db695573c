"""Top-k and competition ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: str, k: int, tie_keys: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties broken by ``tie_keys``
    ascending, NULLs first. Planned as a bounded top-k (no full sort)."""
    order = [F.col(by).desc()] + [F.col(t).asc_nulls_first() for t in tie_keys]
    return df.orderBy(*order).limit(k)


def competition_rank(df: DataFrame, partition_cols: Sequence[str], by: str, name: str = "rank") -> DataFrame:
    """``1 + number of rows of the partition with a strictly larger value``;
    NULL values rank after every number."""
    w = Window.partitionBy(*partition_cols).orderBy(F.col(by).desc_nulls_last())
    return df.withColumn(name, F.rank().over(w).cast("int"))


def sort_rows(df: DataFrame, keys: Sequence[str], descending: bool = False) -> DataFrame:
    """Rows in key order (NULLs first ascending, last descending); meant for
    writing or displaying a small result."""
    order = [F.col(k).desc_nulls_last() if descending else F.col(k).asc_nulls_first() for k in keys]
    return df.orderBy(*order)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the same rows on every run."""
    return (sort_rows(df, order_by) if order_by else df).limit(n)
