"""The command-line runner finds the batch jobs and runs one."""

from clickstrand import cli


def test_jobs_are_listed():
    names = set(cli.jobs())
    assert {"hot_items", "behavior_counts", "activity_uv_pv", "category_totals", "word_count"} <= names
    assert "behavior_rows" not in names


def test_runs_a_job(spark, sf0001, capsys, tmp_path):
    assert cli.main(["word_count", sf0001, "--out", str(tmp_path)]) == 0
    assert "word_count:" in capsys.readouterr().out
