"""The command-line runner writes a job's result where asked."""

from __future__ import annotations

from contrail.__main__ import main
from contrail.plans import flights
from conftest import data_dir


def test_cli_writes_result(spark, tmp_folder):
    folder = data_dir("sf0.001")
    main(["flights.avg_delay_by_weekday", folder, "--out", f"{tmp_folder}/q1"])
    got = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_folder}/q1").collect())
    assert got == sorted(tuple(r) for r in flights.avg_delay_by_weekday(spark, folder).collect())
