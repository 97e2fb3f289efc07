"""The command-line runner lists and runs jobs."""

import pytest

from linework.__main__ import jobs, main


def test_every_exporting_job_is_listed():
    names = jobs()
    for name in ["word_count_job", "union_files_job", "emails_by_provider_job", "text_to_xml_job", "tokens_to_binary_job"]:
        assert name in names


def test_runs_a_job(spark, small, capsys):
    assert main(["union_files_job", small]) == 0
    assert "union_files_job:" in capsys.readouterr().out


def test_unknown_job_is_a_usage_error(capsys):


    with pytest.raises(SystemExit) as exit_info:
        main(["no_such_job", "/nowhere"])
    assert exit_info.value.code == 2
    assert "unknown job" in capsys.readouterr().err


def test_jobs_run_on_a_folder_of_text_files(spark, tmp_path, capsys):
    folder = tmp_path / "texts"
    folder.mkdir()
    (folder / "A.txt").write_bytes(b"ann\t90\r\nbo b\t7\r\n")
    (folder / "B.txt").write_bytes(b"\xef\xbb\xbfann\t90\n")
    out = str(tmp_path / "out")
    expected = {"word_count_job": 5, "union_files_job": 2, "minus_b_file_job": 1, "score_average_job": 2, "text_to_xml_job": 1}
    for job, rows in expected.items():
        assert main(["--text", job, str(folder), f"{out}/{job}"]) == 0
        assert f"{job}: {rows} rows" in capsys.readouterr().out
    assert main(["land_text_folder", str(folder), f"{out}/lines"]) == 0
    assert spark.read.parquet(f"{out}/lines").columns == ["file_path", "line_no", "byte_offset", "line"]
    with pytest.raises(FileExistsError):
        main(["land_text_folder", str(folder), f"{out}/lines"])
