"""The stored set of lines: results of the set operations, and what they shuffle."""

from __future__ import annotations

import pytest

from linework.plans.stored_lines import StoredLines
from linework.session import fresh_dir


def _rows(spark, *lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


@pytest.fixture
def stored(spark):
    path = fresh_dir(spark, "stored")
    return StoredLines(spark, path.rpartition("/")[2].replace("-", "_"), path)


def _lines(df):
    return sorted(r.line for r in df.collect())


def test_deliveries_are_compared_with_all_earlier_ones(spark, stored):
    first = _rows(spark, "1\ta", "1\ta\r", "2\tb", None, "")
    assert _lines(stored.missing(first)) == ["", "1\ta", "2\tb"] and _lines(stored.known(first)) == []
    stored.add(first)
    stored.add(first)  # again: changes nothing
    stored.add(_rows(spark, "2\tb", "3\tc"))
    assert _lines(stored.read()) == ["", "1\ta", "2\tb", "3\tc"]
    later = _rows(spark, "3\tc", "3\tc", "4\td")
    assert _lines(stored.known(later)) == ["3\tc"] and _lines(stored.missing(later)) == ["4\td"]
    assert _lines(stored.union(later)) == ["", "1\ta", "2\tb", "3\tc", "4\td"]


def test_stored_side_is_not_shuffled(spark, stored):
    stored.add(_rows(spark, *map(str, range(1000))))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # the test's few lines would be broadcast
    try:
        for found in (stored.missing(_rows(spark, "5", "x")), stored.known(_rows(spark, "5", "x"))):
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert "Bucketed: true" in plan and "SortMergeJoin" in plan
            assert plan.count("Exchange hashpartitioning") == 1  # that of the delivery
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
