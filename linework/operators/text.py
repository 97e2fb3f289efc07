"""Row-level text operators: filters, projections and provider extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.functions.email import after_at_provider, first_dot_provider
from linework.functions.text import first_field as first_field_expr

PROVIDER_RULES = {"first_dot": first_dot_provider, "after_at": after_at_provider}


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Rows whose ``col`` contains the literal ``needle`` (null never does)."""
    return df.where(F.col(col).contains(needle))


def first_field(df: DataFrame, col: str, sep: str = ",", out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) ``col`` by its text before the first ``sep``."""
    return df.withColumn(out or col, first_field_expr(col, sep))


def email_provider(df: DataFrame, col: str, rule: str = "after_at", out: str = "provider") -> DataFrame:
    """Rows whose address the ``rule`` routes, with their provider in ``out``.

    ``rule='after_at'`` (the default) takes the host label right after the
    single ``@``; ``rule='first_dot'`` routes by the first ``@`` and the first
    ``.`` of the whole address.
    """
    provider = PROVIDER_RULES[rule](col)
    return df.withColumn(out, provider).where(F.col(out).isNotNull())
