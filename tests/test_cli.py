"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from cartilha.cli import JOBS, main

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_every_job_with_its_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)


def test_run_accepts_parameters_and_writes_output(awkward, tmp_path):
    output_path = tmp_path / "latest"
    main(
        [
            "run",
            "latest_events",
            f"--source={awkward}",
            "--set",
            "size=3",
            f"--output={output_path}",
        ]
    )
    assert sorted(pq.read_table(output_path)["posicao"].to_pylist()) == [1, 2, 3]


def test_show_prints_stored_table(awkward, tmp_path, capsys):
    main(["run", "bronze_state", f"--source={awkward}", f"--target={tmp_path}"])
    capsys.readouterr()
    main(["show", "bronze_estado", f"--source={tmp_path}", "--rows=2"])
    assert capsys.readouterr().out.count("BigQuery") == 2


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "no_such_job"], "no job named no_such_job"),
        (["run", "latest_events", "--target=elsewhere"], "latest_events has no target"),
        (["run", "stream_land_events"], "say where with --target"),
        (
            [
                "run",
                "bronze_refresh",
                "--target=catalog:default",
                "--set",
                "deliveries=[23]",
            ],
            "lacks the deliveries [23]",
        ),
        (["show", "gold_aluno"], "has no table gold_aluno"),
    ],
)
def test_invalid_arguments_exit_with_error_message(awkward, capsys, arguments, message):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, f"--source={awkward}"])
    assert exc_info.value.code == 1 and message in capsys.readouterr().err
