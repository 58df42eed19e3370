"""The command line runs named reports and refuses unknown names."""

from __future__ import annotations

from orderlake.__main__ import main
from tests.conftest import data_dir


def test_report_command(spark, capsys):
    assert main(["report", "order_status_audit", "--raw", data_dir("sf0.001"), "--rows", "2"]) == 0
    assert "clean_status" in capsys.readouterr().out


def test_unknown_report(spark):
    assert main(["report", "no_such_report", "--raw", data_dir("sf0.001")]) == 1


def test_refresh_command(spark, workdir, capsys):
    code = main(["refresh", "--raw", data_dir("sf0.001"), "--lake", f"{workdir}/lake", "--format", "parquet", "--no-enforce"])
    assert code == 0
    assert "freight_anomaly_rate" in capsys.readouterr().out
