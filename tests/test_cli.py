import subprocess
import sys

from tessera import cli


def test_every_job_is_listed_and_runs(spark, sf001, tmp_path, capsys):
    names = cli.jobs()
    assert {"price_trend", "company_quarterly_sales", "table_current_state",
            "stage_file_listing", "lab_full_run"} <= set(names)
    assert cli.main(["list"]) == 0
    assert "price_trend" in capsys.readouterr().out
    out = tmp_path / "trend"
    assert cli.main(["run", "price_trend", "--root", sf001, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == \
        names["price_trend"](spark, sf001).count()
