"""Plan shapes: pruned scans, no Python in JVM-only jobs, one shuffle for
set operations, no single-partition exchange of row data."""

from __future__ import annotations

from linework.plans import free_text, relations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_reads_only_the_line_column_and_stays_in_the_jvm(spark, small):
    plan = _plan(free_text.word_counts(spark, small))
    assert "ReadSchema: struct<line:string>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_count" in plan


def test_set_operations_shuffle_once(spark, small):
    plan = _plan(relations.intersect_two_files(spark, small))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan
    assert "PushedFilters: [IsNotNull(line)]" in plan


def test_no_single_partition_exchange_in_sorted_output(spark, small):
    plan = _plan(free_text.word_counts(spark, small).orderBy("word"))
    assert "SinglePartition" not in plan
    assert "rangepartitioning" in plan


LAZY_JOBS = [
    "free_text.word_counts", "free_text.word_count_per_file", "free_text.top_words",
    "free_text.word_document_frequency", "free_text.distinct_words_per_file", "free_text.daily_word_counts",
    "free_text.word_count_latest_delivery", "free_text.corpus_totals", "free_text.file_line_stats",
    "free_text.approx_distinct_words", "free_text.approx_distinct_words_per_file",
    "scores.typed_scores", "scores.score_line_errors", "scores.score_stats_by_name", "scores.score_mean",
    "scores.score_errors_by_file", "scores.approx_score_quantiles",
    "readings.parse_reading_lines", "readings.hottest_reading_by_year", "readings.hottest_day_per_year",
    "readings.station_year_max_reading", "readings.approx_reading_median_by_year",
    "relations.second_field_counts", "relations.line_sources", "relations.lines_in_many_files",
    "relations.intersect_two_files", "relations.minus_two_files", "relations.symmetric_difference_two_files",
    "relations.lines_with_file_name", "addresses.address_counts", "addresses.provider_counts",
    "addresses.unroutable_addresses", "addresses.email_provider_after_at", "addresses.provider_counts_after_at",
    "addresses.approx_distinct_addresses_per_provider", "records.line_offsets",
]


def test_lazy_jobs_stay_in_the_jvm_without_cross_joins(spark, small):
    import importlib

    for dotted in LAZY_JOBS:
        module, name = dotted.split(".")
        fn = getattr(importlib.import_module(f"linework.plans.{module}"), name)
        plan = fn(spark, small)._jdf.queryExecution().executedPlan().toString()
        for banned in ("Python", "ArrowEval", "MapInArrow", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan, (dotted, banned)


def test_keywords_are_limited_before_the_rows_of_a_file_meet(spark, small):
    plan = free_text.token_weights_top(spark, small)._jdf.queryExecution().sparkPlan().toString()
    limits = [line.strip() for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert len(limits) == 2 and any("Partial" in line for line in limits)


def test_distinct_tokens_are_taken_from_parts_of_even_size(spark, small):
    for query in (free_text.word_document_frequency, free_text.distinct_words_per_file):
        plan = query(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        assert "RebalancePartitions" in plan.split("Generate explode")[1]
