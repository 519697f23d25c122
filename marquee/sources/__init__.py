"""Readers and writers: text lines, delimited exports, Parquet tables and CSV outputs."""

from marquee.sources.files import (
    TSV_NULL_MARKER,
    read_csv_inferred,
    read_csv_strings,
    read_csv_typed,
    read_lines,
    read_table,
    read_tsv,
    register_tables,
    write_csv,
    write_csv_single,
    write_key_value,
)

__all__ = [
    "TSV_NULL_MARKER",
    "read_csv_inferred",
    "read_csv_strings",
    "read_csv_typed",
    "read_lines",
    "read_table",
    "read_tsv",
    "register_tables",
    "write_csv",
    "write_csv_single",
    "write_key_value",
]
