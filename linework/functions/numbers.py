"""Strict integer parsing.

A field is an integer when it is an optional ``+`` or ``-`` followed by
decimal digits of any script (Unicode category Nd, so ``'٨٧'`` is 87) and
the value fits a signed 32-bit integer.  Nothing is trimmed: ``' 87'``,
``'87.5'`` and ``'1e2'`` are not integers.  Spark's own cast accepts
surrounding spaces and only ASCII digits, so the text is first mapped to
ASCII digits with ``translate`` and checked with a regular expression.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _digit_table() -> tuple[str, str]:
    """Every non-ASCII decimal digit and its ASCII value, derived from the
    Unicode database (about 650 characters in blocks of ten)."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_ascii_digits(c: Column | str) -> Column:
    """Replace decimal digits of any script by their ASCII digits."""
    src, dst = _digit_table()
    return F.translate(_col(c), src, dst)


def is_strict_int(c: Column | str) -> Column:
    """True when the text is a signed decimal integer within 32-bit range."""
    return strict_int(c).isNotNull()


def strict_int(c: Column | str) -> Column:
    """The text as a 32-bit integer, or null when it is not a strict integer.

    ``'+87'`` and ``'087'`` give 87, ``'-0'`` gives 0, ``'2147483648'``,
    ``' 87'`` and ``''`` give null.
    """
    t = to_ascii_digits(c)
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("int"))


def ascii_digits(c: Column | str, n: int | None = None) -> Column:
    """True when the text consists of ASCII digits only (exactly ``n`` of
    them when ``n`` is given)."""
    q = "+" if n is None else "{%d}" % n
    return _col(c).rlike(r"\A[0-9]" + q + r"\z")
