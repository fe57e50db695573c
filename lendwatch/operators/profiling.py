"""Table profiling as Spark jobs that return tables.

Each profile of a table is one aggregate over it, however many columns it
has, then reshaped from one wide row into long rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lendwatch.functions.text import is_missing_marker


def long_rows(wide: DataFrame, fields: Sequence[tuple[str, ...]], names: Sequence[str]) -> DataFrame:
    """Reshape one wide row into rows: each ``fields`` entry is a tuple of
    column names (or literals given as ``("lit", value)``) of ``wide``."""
    structs = []
    for entry in fields:
        parts = []
        for name, item in zip(names, entry):
            parts.append((F.lit(item[1]) if isinstance(item, tuple) else F.col(f"`{item}`")).alias(name))
        structs.append(F.struct(*parts))
    return wide.select(F.explode(F.array(*structs)).alias("_s")).select(*[f"_s.{n}" for n in names])


def missing_cell(df: DataFrame, column: str) -> Column:
    """True when the cell is NULL or, for text, exactly a missing marker."""
    c = F.col(f"`{column}`")
    dtype = df.schema[column].dataType
    if isinstance(dtype, StringType):
        return c.isNull() | is_missing_marker(c)
    return c.isNull()


def missing_profile(df: DataFrame, dataset: str) -> DataFrame:
    """``(dataset, column_name, missing_pct)`` on a 0-100 scale, unrounded."""
    n = F.count(F.lit(1))
    aliases = {c: f"_m{i}" for i, c in enumerate(df.columns)}
    wide = df.agg(*[(F.try_divide(F.lit(100.0) * F.count_if(missing_cell(df, c)), n)).alias(aliases[c]) for c in df.columns])
    return long_rows(
        wide,
        [(("lit", dataset), ("lit", c), aliases[c]) for c in df.columns],
        ["dataset", "column_name", "missing_pct"],
    )


def schema_rows(df: DataFrame, dataset: str) -> list[tuple]:
    """``(dataset, column_name, ordinal, data_type, is_date_name)`` rows from
    the schema (no data is read)."""
    return [
        (dataset, f.name, i, f.dataType.simpleString(), "date" in f.name.lower())
        for i, f in enumerate(df.schema.fields, start=1)
    ]


def value_counts(df: DataFrame, column: str, keep_null: bool = True, name: str = "row_count") -> DataFrame:
    """Frequency of each value; missing markers count as NULL, which is kept
    as a value of its own or left out."""
    c = F.col(f"`{column}`")
    if isinstance(df.schema[column].dataType, StringType):
        c = F.when(~is_missing_marker(c), c)
    counted = df.select(c.alias(column))
    if not keep_null:
        counted = counted.where(F.col(column).isNotNull())
    return counted.groupBy(column).agg(F.count(F.lit(1)).alias(name))
