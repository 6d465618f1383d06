"""The command line runs a load and prints its report."""

from __future__ import annotations

from almanac.__main__ import main
from almanac.sources import schemas as S


def test_cli_load_and_reconcile(spark, small_dir, tmp_path, capsys):
    assert main(["load", "temperature", small_dir, "--location", str(tmp_path / "t")]) == 0
    assert "rows_written" in capsys.readouterr().out
    assert spark.table(S.TEMPERATURE_TABLE).count() > 0
    assert main(["load-all", small_dir, "--temperature-location", str(tmp_path / "t"), "--pressure-location", str(tmp_path / "p")]) == 0
    assert main(["reconcile", small_dir]) == 0
    assert "true" in capsys.readouterr().out
