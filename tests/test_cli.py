"""The command-line runner lists every job and runs one."""

from __future__ import annotations

from tillscope.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "sales_by_category" in out and "daily_report_store" in out
    assert len(available_jobs()) >= 70


def test_runs_a_job_to_parquet(spark, sf0001, scratch):
    assert main(["run", "sales_statistics", "--data", sf0001, "--out", scratch]) == 0
    assert spark.read.parquet(scratch).count() == 1


def test_cluster_settings_scale_with_input():
    from tillscope.session import cluster_settings

    small, big = cluster_settings(10 * 1024**3), cluster_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.enabled"] == "true"
