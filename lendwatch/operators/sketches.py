"""Bounded-memory frequency sketches."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with exact counts.

    Spark's ``approx_top_k`` finds the candidates with a sketch that grows with
    1 / ``min_share`` only and misses none of them; a second pass counts the
    candidates' rows. NULL is no value."""
    wanted = 2 * ceil(1 / min_share)
    sketch = df.agg(F.expr(f"approx_top_k(`{column}`, {wanted}, {max(10_000, 10 * wanted)})").alias("found"), F.count(F.lit(1)).alias("rows"))
    found = sketch.first()
    candidates = [r["item"] for r in found["found"] or [] if r["item"] is not None]
    counted = df.where(F.col(column).isin(candidates)).groupBy(column).agg(F.count(F.lit(1)).alias("est_rows"))
    return counted.where(F.col("est_rows") >= F.lit(min_share * found["rows"])).select(
        column, "est_rows", F.try_divide(F.col("est_rows"), F.lit(float(found["rows"]))).alias("share"))
