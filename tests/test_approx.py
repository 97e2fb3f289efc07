"""Approximate jobs checked against exact answers within their bounds."""

from __future__ import annotations

import pytest

from linework.plans import addresses, free_text, scores
from linework.plans import reference_sql as sql
from tests.conftest import duck


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_words_within_3_percent(spark, tables):
    exact = duck(tables).execute(f"SELECT count(*) FROM ({sql.DISTINCT_TOKENS_SQL})").fetchone()[0]
    est = free_text.approx_distinct_words(spark, tables).collect()[0].distinct_words
    assert abs(est - exact) <= 0.03 * exact


def test_approx_distinct_words_per_file_within_3_percent(spark, tables):
    exact = dict(duck(tables).execute(sql.DISTINCT_TOKENS_PER_FILE_SQL).fetchall())
    est = {r.file_path: r.distinct_words for r in free_text.approx_distinct_words_per_file(spark, tables).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[f] - exact[f]) <= 0.03 * exact[f] for f in exact)


def test_approx_top_words_bounds(spark, data_root):
    for scale in ("odd", "sf0.01"):
        tables = f"{data_root}/{scale}"
        counts = dict(duck(tables).execute(sql.TOKEN_COUNTS_SQL).fetchall())
        total = sum(counts.values())
        got = {r.word: r.n for r in free_text.approx_top_words(spark, tables).collect()}
        assert {w for w, c in counts.items() if c >= 0.001 * total} <= got.keys()
        assert all(counts[w] >= 0.0005 * total for w in got)
        assert all(abs(got[w] - counts[w]) <= 0.0001 * total for w in got)


def test_approx_score_quantiles_rank_error(spark, tables):
    values = sorted(r[0] for r in duck(tables).execute(f"SELECT score FROM ({sql.TYPED_SCORES_SQL})").fetchall())
    n = len(values)
    for r in scores.approx_score_quantiles(spark, tables).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.score]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n


def test_approx_distinct_addresses_per_provider(spark, tables):
    exact = dict(duck(tables).execute(
        f"SELECT provider, count(DISTINCT address) FROM ({sql.AFTER_AT_PROVIDERS_SQL}) GROUP BY provider").fetchall())
    got = {r.provider: r.addresses for r in addresses.approx_distinct_addresses_per_provider(spark, tables).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[p] - exact[p]) <= 0.03 * exact[p] for p in exact)
