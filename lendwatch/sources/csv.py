"""Headed CSV in and out.

Reading: every field is read as text, cells equal to a missing marker become
NULL, then each column is cast by name with ``try_cast`` so a malformed
number becomes NULL instead of failing the job. ``multiLine`` and the doubled
quote escape keep free text with commas, quotes and line breaks in one
record.

Writing: a header row, no index, surrounding whitespace kept, NULL as an
empty field and dates as ``yyyy-MM-dd``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, _parse_datatype_string

from lendwatch.functions.text import null_if_missing
from lendwatch.sources.sinks import replace_table
from lendwatch.sources.tables import RAW_SCHEMAS, table_path

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "mode": "PERMISSIVE",
    "nullValue": None,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a headed CSV. With ``schema``, columns are matched by header name
    (not position) and cast with ``try_cast``; columns the schema does not
    name stay text. A missing path raises Spark's ``PATH_NOT_FOUND`` error."""
    reader = spark.read
    for k, v in CSV_READ_OPTIONS.items():
        if v is not None:
            reader = reader.option(k, v)
    raw = reader.csv(path)
    cleaned = raw.select([null_if_missing(F.col(f"`{c}`")).alias(c) for c in raw.columns])
    return cleaned if schema is None else typed_by_name(cleaned, schema)


def typed_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """The columns that ``schema`` names cast with ``try_cast``; others stay text."""
    types = {f.name: f.dataType for f in schema.fields}
    typed = lambda c: F.col(f"`{c}`") if isinstance(types.get(c, StringType()), StringType) else F.col(f"`{c}`").try_cast(types[c])
    return df.select([typed(c).alias(c) for c in df.columns])


def csv_sink(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with a headed CSV export of ``df``."""
    writer = df.write.mode("overwrite")
    for k, v in CSV_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`csv_sink` back with its table schema."""
    reader = spark.read.schema(schema)
    for k, v in {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "quote": '"',
        # An unquoted empty field is NULL and a quoted one the empty string:
        # the parser hands back the null marker for the first, so the marker
        # must differ from the empty string.
        "nullValue": "\u0000",
        "emptyValue": "",
        "dateFormat": "yyyy-MM-dd",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def plain_name(header: str) -> str:
    """A published header without case, spaces or signs: ``Timely response?``
    and ``timely_response`` are the same."""
    return re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")


def with_table_names(df: DataFrame, schema: StructType) -> DataFrame:
    """The columns whose headers match one of ``schema``, under its names and
    in its order; others follow with their own header."""
    headers = {plain_name(c): c for c in df.columns}
    matched = {headers[plain_name(f.name)]: f.name for f in schema.fields if plain_name(f.name) in headers}
    return df.select(*[F.col(f"`{c}`").alias(name) for c, name in matched.items()], *[f"`{c}`" for c in df.columns if c not in matched])


def ingest_csv_delivery(spark: SparkSession, csv_paths: dict, out_base: str) -> dict:
    """Convert a delivery of headed CSV files into the Parquet tables the
    jobs read: ``csv_paths`` maps raw table names (see ``RAW_SCHEMAS``) to
    CSV files or folders; each becomes ``<out_base>/<name>.parquet``, named
    and typed by its headers, with missing markers as NULL, replacing any
    earlier version whole. All files are opened before the first table is
    written, so a missing one fails the delivery as a whole. Multi-line CSV
    cannot be split, so this runs once per delivery and every later job
    reads the columnar copy. Returns row counts."""
    schemas = {name: _parse_datatype_string(RAW_SCHEMAS[name]) for name in csv_paths}
    opened = {name: with_table_names(csv_scan(spark, path), schemas[name]) for name, path in csv_paths.items()}
    counts = {}
    for name, df in opened.items():
        out = table_path(out_base, name)
        replace_table(typed_by_name(df, schemas[name]), out)
        counts[name] = spark.read.parquet(out).count()
    return counts
