import pytest

from floatframe import cli
from floatframe.sources.text_exports import read_csv
from tests.building import day, report, collect_sorted_rows, write_tables


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_jobs_are_listed_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    assert "How many floats have reported from each region" in capsys.readouterr().out


def test_load_prints_summary_and_skips_already_imported_files(tmp_path, capsys):
    (tmp_path / "floats.csv").write_text(
        "float_id,latitude,longitude,measurement_date\nA,70,0,2023-01-01\n"
    )
    load_args = [
        "load",
        f"{tmp_path}/store",
        "--floats",
        f"{tmp_path}/floats.csv",
        "--tag-regions",
    ]
    assert cli.main(load_args) == 0
    assert "Arctic Ocean" in capsys.readouterr().out
    assert cli.main([*load_args, "--oxygen", f"{tmp_path}/absent.csv"]) == 1
    assert "missing" in capsys.readouterr().out
    cli.main(
        [
            "sql",
            f"{tmp_path}/store",
            "SELECT concat(count(*), ' report') FROM argo_floats",
        ]
    )
    assert "1 report" in capsys.readouterr().out


def test_run_parses_typed_settings_and_saves_result(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", argo_floats=[report("A", day(0))])
    settings = ["--set", "run_date=2023-01-05", "--set", "days=1"]
    cli.main(
        [
            "run",
            "forecast_trajectory",
            data_dir,
            *settings,
            "--save",
            f"{tmp_path}/out",
            "--format",
            "csv",
        ]
    )
    assert collect_sorted_rows(read_csv(spark, f"{tmp_path}/out")) == [
        ("A", day(5).date(), 0.0, 0.0)
    ]


@pytest.mark.parametrize(
    "command",
    [
        "run nothing .",
        "run forecast . --set colour=red",
        "run forecast . --set run_date=soon",
        "run forecast /no/store",
        "load x",
    ],
)
def test_invalid_arguments_exit_with_usage_error(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(command.split())
    assert exc_info.value.code == 2
    assert "error:" in capsys.readouterr().err
