"""Parsing of delimited and fixed-width lines into typed columns.

Fields are positional.  Delimited lines follow Java ``String.split``: the
text is cut at every separator and trailing empty fields are dropped, so
``'a\\t'`` has one field and ``'a\\t\\tb'`` has an empty second field.
Integers are strict (:func:`linework.functions.numbers.strict_int`).

``on_error`` decides what happens to a line that lacks a field or holds a
malformed integer: ``'fail'`` stops the query with an error, ``'drop'``
removes the line and ``'null'`` keeps it with nulls in the bad fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions.numbers import strict_int
from linework.functions.text import line_text, nth_tab_field, tab_field_count_at_least

_ERRORS = ("fail", "drop", "null")


def _typed(raw: Column, kind: str) -> Column:
    if kind == "string":
        return raw
    if kind == "int":
        return strict_int(raw)
    raise ValueError(f"unsupported field type {kind!r}; use 'string' or 'int'")


def _apply(df: DataFrame, cols: list[Column], names: list[str], ok: Column, on_error: str, what: str) -> DataFrame:
    if on_error not in _ERRORS:
        raise ValueError(f"on_error must be one of {_ERRORS}")
    out = df.withColumns(dict(zip(names, cols)))
    if on_error == "drop":
        return out.where(ok)
    if on_error == "fail":
        # The check sits in a filter, so column pruning cannot remove it.
        return out.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(f"malformed {what} line"))))
    return out


def parse_delimited(
    df: DataFrame,
    col: str,
    fields: Sequence[tuple[str, str]],
    sep: str = "\t",
    on_error: str = "fail",
) -> DataFrame:
    """Add one column per ``(name, type)`` field, taken by position.

    Extra fields are ignored.  A line is well formed when it has at least
    ``len(fields)`` fields after trailing empty ones are dropped and every
    ``int`` field is a strict integer.  A trailing CR is not part of the text.
    """
    text = line_text(col)
    n = len(fields)
    has_all = tab_field_count_at_least(text, n, sep)
    cols, names = [], []
    ok = has_all
    for i, (name, kind) in enumerate(fields, start=1):
        value = F.when(has_all, _typed(nth_tab_field(text, i, sep), kind))
        cols.append(value)
        names.append(name)
        if kind != "string":
            ok = ok & value.isNotNull()
    return _apply(df, cols, names, F.coalesce(ok, F.lit(False)), on_error, "delimited")


def parse_fixed_width(
    df: DataFrame,
    col: str,
    fields: Sequence[tuple[str, int, int | None, str]],
    on_error: str = "fail",
) -> DataFrame:
    """Add one column per ``(name, start, length, type)`` character range.

    ``start`` is 1-based; a ``length`` of None runs to the end of the line.
    Ranges may overlap.  A line is well formed when it is long enough for
    every range and every ``int`` field is a strict integer.
    """
    text = line_text(col)
    cols, names = [], []
    ok = text.isNotNull()
    for name, start, length, kind in fields:
        if length is None:
            enough = F.length(text) >= start
            raw = F.substring(text, start, 2**31 - 1)
        else:
            enough = F.length(text) >= start + length - 1
            raw = F.substring(text, start, length)
        value = F.when(enough, _typed(raw, kind))
        cols.append(value)
        names.append(name)
        ok = ok & enough & value.isNotNull()
    return _apply(df, cols, names, F.coalesce(ok, F.lit(False)), on_error, "fixed-width")


def score_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``name TAB score`` lines without dropping any row.

    Adds ``name`` (first field, unchanged), ``score`` (strict 32-bit integer
    of the second field) and ``reason``: null for a valid line, otherwise
    ``'null_line'``, ``'missing_field'`` (fewer than two fields after
    trailing empty ones are dropped) or ``'bad_integer'``.
    """
    text = line_text(line_col)
    has2 = tab_field_count_at_least(text, 2)
    score = F.when(has2, strict_int(nth_tab_field(text, 2)))
    reason = (
        F.when(F.col(line_col).isNull(), F.lit("null_line"))
        .when(~has2, F.lit("missing_field"))
        .when(score.isNull(), F.lit("bad_integer"))
    )
    return df.withColumns(
        {
            "name": F.when(has2, nth_tab_field(text, 1)),
            "score": score,
            "reason": reason,
        }
    )


def valid_scores(df: DataFrame, line_col: str = "line") -> DataFrame:
    """The valid ``name TAB score`` lines as ``name``, ``score`` columns plus
    the input's other columns."""
    return score_fields(df, line_col).where(F.col("reason").isNull()).drop("reason")


def reading_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse fixed-width ``yyyyMMddTT`` reading lines, keeping every row.

    Adds ``text`` (line without trailing CR), ``yr`` (first 4 characters,
    null if shorter), ``whole`` (the whole text as a strict integer),
    ``reading`` (characters 9-10 as an integer when both are ASCII digits)
    and ``exact`` (text is exactly 10 ASCII digits).
    """
    text = line_text(line_col)
    nine_ten = F.substring(text, 9, 2)
    return df.withColumns(
        {
            "text": text,
            "yr": F.when(F.length(text) >= 4, F.substring(text, 1, 4)),
            "whole": strict_int(text),
            "reading": F.when(
                (F.length(text) >= 10) & nine_ten.rlike(r"\A[0-9]{2}\z"), nine_ten.cast("int")
            ),
            "exact": text.rlike(r"\A[0-9]{10}\z"),
        }
    )
