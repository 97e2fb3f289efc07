"""Readers for landing tables, raw text files and (in ``binary``) binary records."""

from linework.sources.landing import (
    ADDRESS_SCHEMA,
    LANDING_SCHEMA,
    read_address_lines,
    read_landing,
    read_table,
)
from linework.sources.text import (
    scan_delimited,
    scan_fixed_width,
    scan_lines,
    scan_lines_with_file,
    scan_lines_with_offset,
    scan_numbered_lines,
)

__all__ = [
    "ADDRESS_SCHEMA",
    "LANDING_SCHEMA",
    "read_address_lines",
    "read_landing",
    "read_table",
    "scan_delimited",
    "scan_fixed_width",
    "scan_lines",
    "scan_lines_with_file",
    "scan_lines_with_offset",
    "scan_numbered_lines",
]
