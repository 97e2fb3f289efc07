"""Token operators over free-text lines.

Tokens are maximal runs of characters other than space, TAB, LF, CR and FF
(:data:`linework.functions.text.TOKEN_PATTERN`).  Counting plans are the
usual ``explode -> partial aggregate -> shuffle -> final aggregate``:
the partial aggregate combines a hot token inside each task, so a token
holding a third of all occurrences still ships one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.functions.text import token_array


def explode_tokens(
    df: DataFrame, col: str = "line", out: str = "word", keep: Sequence[str] = ()
) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``out``.

    Null and blank lines produce no rows.
    """
    return df.select(*keep, F.explode(token_array(col)).alias(out))


def word_count(
    df: DataFrame,
    col: str = "line",
    by: Sequence[str] = (),
    word: str = "word",
    count: str = "n",
) -> DataFrame:
    """Occurrences of each token, optionally per ``by`` group:
    ``(*by, word, n)`` with ``n`` a 64-bit count."""
    tokens = explode_tokens(df, col, word, keep=by)
    return tokens.groupBy(*by, word).agg(F.count(F.lit(1)).alias(count))


def distinct_words(df: DataFrame, col: str = "line", word: str = "word") -> DataFrame:
    """Each token once, ``(word)``."""
    return explode_tokens(df, col, word).distinct()


def token_occurrences(df: DataFrame, col: str = "line", value: int = 0) -> DataFrame:
    """One ``(word, n)`` row per token occurrence with a constant ``n``."""
    return explode_tokens(df, col).withColumn("n", F.lit(value).cast("bigint"))


def top_words(counts: DataFrame, k: int = 100, word: str = "word", count: str = "n") -> DataFrame:
    """The ``k`` most frequent tokens ranked from 1: ``(rank, word, n)``.

    Ties on the count are broken by the token in ascending byte order.  The
    sort is a per-task top-``k`` followed by a merge of ``k`` rows per task,
    so only ``k`` rows per task ever move; ranking ``k`` rows in one
    partition is then trivial.
    """
    top = counts.orderBy(F.col(count).desc(), F.col(word).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(count).desc(), F.col(word).asc()))
    return top.select(rank.cast("int").alias("rank"), word, count)


def distinct_tokens_by(df: DataFrame, by: Sequence[str], col: str = "line", word: str = "word") -> DataFrame:
    """Each token once per ``by`` group, ``(*by, word)``.

    A task keeps almost every token of its lines in memory, since few repeat
    within a group.  So the lines are first dealt into parts of even, moderate
    size, however large the stretches of input that they are read in.
    """
    lines = df.select(*by, col).where(F.col(col).isNotNull()).hint("rebalance")
    return explode_tokens(lines, col, word, keep=by).distinct()


def distinct_count_by(
    df: DataFrame, by: Sequence[str], col: str = "line", out: str = "distinct_words"
) -> DataFrame:
    """Exact number of distinct tokens per ``by`` group.

    Planned as two aggregations (distinct ``(group, token)``, then a count per
    group), both with partial aggregation, instead of collecting a set per
    group: a huge group is spread over many tasks.
    """
    pairs = distinct_tokens_by(df, by, col)
    return pairs.groupBy(*by).agg(F.count(F.lit(1)).alias(out))
