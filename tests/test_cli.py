"""End-to-end tests for the command-line interface."""

import pytest

from advertmart.cli import main
from tests.support.tables import write_files


def test_check_reports_violations_in_adopted_warehouse(
    spark, awkward_dir, tmp_path, capsys
):
    adopt_args = ["adopt", "--data", awkward_dir, "--warehouse", str(tmp_path)]
    assert [main(adopt_args), main(adopt_args)] == [0, 1]
    assert main(["check", "--warehouse", str(tmp_path)]) == 1
    assert "is held by" in capsys.readouterr().err


def test_query_by_name(spark, awkward_dir, capsys):
    assert main(["query", "--name", "salary_bounds", "--data", awkward_dir]) == 0
    assert "min_salary" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "--name", "no_such_query", "--data", awkward_dir])
