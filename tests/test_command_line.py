"""The command line runs jobs in the current session."""

from __future__ import annotations

import tempfile

from faultline.__main__ import main, reports
from tests.conftest import data_dir


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "vw_sla_compliance" in names and "key_integrity" in names and "sla_compliance_stream" in names
    assert set(names) == set(reports())


def test_report_writes_parquet(spark):
    out = tempfile.mkdtemp(prefix="report-", dir="/tmp") + "/sla"
    assert main(["report", "vw_sla_compliance", str(data_dir() / "sf0.001"), out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0


def test_refresh_loads_a_warehouse(spark, capsys):
    target = tempfile.mkdtemp(prefix="cli-wh-", dir="/tmp")
    assert main(["refresh", str(data_dir() / "sf0.001"), target, "--database", "t_cli"], spark=spark) == 0
    assert spark.table("t_cli.vw_repeat_fault_rate").count() > 0
