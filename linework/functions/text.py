"""Line, token and field expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters: space, TAB, LF, CR and FF (the whitespace set of a
# Java StringTokenizer).  Vertical tab and no-break space are not delimiters, so they stay
# inside tokens.  The patterns are Java regular expressions.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
DELIMITER_PATTERN = r"[ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_text(c: Column | str = "line") -> Column:
    """The line without one trailing CR, as a reader of a CRLF file sees it.

    Null stays null.  Only one CR is removed, so ``'a\\r\\r'`` becomes ``'a\\r'``.
    """
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def token_array(c: Column | str) -> Column:
    """Array of the maximal runs of non-delimiter characters of a string.

    Case, punctuation and Unicode form are kept; a blank or null line gives
    an empty array (null for null).  A trailing CR is a delimiter, so the raw
    stored line and its CR-stripped text give the same tokens.

    Splitting on delimiter runs and removing the empty strings left at the
    ends gives the same tokens as extracting every match of
    :data:`TOKEN_PATTERN`, and is cheaper.
    """
    return F.array_remove(F.split(_col(c), DELIMITER_PATTERN, -1), "")


def base_name(c: Column | str = "file_path") -> Column:
    """Text after the last ``/`` of a path (the whole path if it has none)."""
    return F.substring_index(_col(c), "/", -1)


def first_field(c: Column | str, sep: str = ",") -> Column:
    """Text before the first ``sep``, or the whole text when it has none."""
    return F.substring_index(_col(c), sep, 1)


def _without_trailing(c: Column, sep: str) -> Column:
    return F.rtrim(c, F.lit(sep))


def tab_field_count_at_least(c: Column | str, n: int, sep: str = "\t") -> Column:
    """True when splitting on ``sep`` and dropping trailing empty fields
    leaves at least ``n`` fields (Java ``String.split`` semantics)."""
    stripped = _without_trailing(_col(c), sep)
    if n <= 1:
        return stripped.isNotNull()
    if n == 2:
        return F.instr(stripped, sep) > 0
    return F.size(F.split(stripped, sep, n)) >= n


def nth_tab_field(c: Column | str, n: int, sep: str = "\t") -> Column:
    """The ``n``-th (1-based) ``sep``-separated field, after dropping trailing
    empty fields.  Meaningful only where ``tab_field_count_at_least(c, n)``."""
    stripped = _without_trailing(_col(c), sep)
    if n == 1:
        return F.substring_index(stripped, sep, 1)
    return F.substring_index(F.substring_index(stripped, sep, n), sep, -1)


def utf8_length(c: Column | str) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(_col(c))
