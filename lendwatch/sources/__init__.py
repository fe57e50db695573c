"""Reading raw inputs and writing tables, CSV exports and atomic replacements."""

from lendwatch.sources.tables import RAW_TABLES, RawInputs, read_raw_inputs, read_table
from lendwatch.sources.csv import csv_scan, csv_sink
from lendwatch.sources.sinks import replace_table, write_partitioned

__all__ = [
    "RAW_TABLES",
    "RawInputs",
    "csv_scan",
    "csv_sink",
    "read_raw_inputs",
    "read_table",
    "replace_table",
    "write_partitioned",
]
