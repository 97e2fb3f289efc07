"""What the exporting jobs leave on disk besides their result rows."""

from __future__ import annotations

import pytest

from linework.plans import free_text, relations, scores
from linework.session import fresh_dir
from linework.sources.landing import read_table


def test_typed_scores_and_errors_partition_the_line_ids(spark, odd):
    out = fresh_dir(spark, "typed")
    typed = scores.parse_score_lines(spark, odd, out)
    errors = spark.read.parquet(out + "_errors")
    ids = [r.line_id for r in typed.select("line_id").union(errors.select("line_id")).collect()]
    table_ids = [r.line_id for r in read_table(spark, odd, "score_lines").select("line_id").collect()]
    assert sorted(ids) == sorted(table_ids)


def test_score_average_sets_malformed_lines_aside(spark, odd):
    out = fresh_dir(spark, "avg")
    scores.score_average_job(spark, odd, out)
    rejects = spark.read.parquet(out + "_rejects")
    want = scores.score_line_errors(spark, odd).where("reason != 'null_line'")
    assert sorted(r.line_id for r in rejects.collect()) == sorted(r.line_id for r in want.collect())


def test_exporting_job_refuses_an_existing_output_folder(spark, small):
    out = fresh_dir(spark, "twice")
    free_text.word_count_job(spark, small, out)
    with pytest.raises(Exception, match="already exists"):
        free_text.word_count_job(spark, small, out)


@pytest.mark.parametrize("job", [scores.score_average_job, relations.select_second_field_job])
def test_job_writes_nothing_if_its_rejects_exist(spark, small, tmp_path, job):
    (tmp_path / "out_rejects").mkdir()
    with pytest.raises(FileExistsError):
        job(spark, small, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_lines_common_to_chosen_files(spark, small):
    out = fresh_dir(spark, "overlap")
    relations.file_overlap_job(spark, small, out)
    for files in (["A.txt", "B.txt"], ["C.txt"], ["A.txt", "B.txt", "b.txt"], ["none.txt"]):
        rows = relations.line_sources(spark, small).collect()
        want = sorted(r.line for r in rows if set(files) <= set(r.files))
        assert sorted(r.line for r in relations.common_lines(spark, out, files).collect()) == want
