"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

from trendlens.__main__ import main
from trendlens.plans.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_the_result(spark, data_root, tmp_folder):
    out = tmp_folder + "/hot_items"
    assert main(["run", "hot_items", "--input", f"{data_root}/sf0.001", "--output", out]) == 0
    written = spark.read.parquet(out)
    expected = JOBS["hot_items"](spark, f"{data_root}/sf0.001")
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
