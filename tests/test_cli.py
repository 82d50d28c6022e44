"""The command-line runner lists the jobs and runs one over a folder of tables."""

from __future__ import annotations

import tempfile

from tarmac.__main__ import JOBS, main


def test_lists_jobs(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "merge_weather" in names and "roc_curve" in names and len(names) == len(JOBS)


def test_runs_a_job_to_parquet(spark, small_dir):
    out = f"{tempfile.mkdtemp(prefix='cli-')}/top"
    main(["top_origins", small_dir, "--out", out])
    assert spark.read.parquet(out).count() == 10
