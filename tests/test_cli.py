"""The command-line runner."""

from __future__ import annotations

from lendwise.__main__ import jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs()) >= 60
    assert all(len(line.split(None, 1)) == 2 for line in listed)


def test_runs_a_job_and_writes_its_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "trend")
    assert main(["yearly_trend_report", small_dir, "--output", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() >= 2
