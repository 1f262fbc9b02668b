import pytest

from stintwise import cli
from stintwise.sources.stored import StoredTable
from tests.helpers import get_data_dir
from tests.test_validation import generate_history


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns stdout on success or stderr on failure."""

    def run_command(*args):
        exit_code = cli.run(spark, cli.parse_arguments([str(arg) for arg in args]))
        captured = capsys.readouterr()
        return captured.err if exit_code else captured.out

    return run_command


def test_stages_run_end_to_end_via_intermediate_csv_files(run, csv_sources, tmp_path):
    analysis_path = tmp_path / "analysis.csv"
    assert "8 rows, 2 races, 2 drivers" in run("merge", csv_sources, tmp_path)
    assert "7 rows" in run("prepare", tmp_path / "raw_stops.csv", csv_sources, tmp_path)
    assert "Power-Sensitive" in run(
        "prescribe", analysis_path, tmp_path, "--trees", 3, "--grid", 4, 9
    )
    assert "numeric" in run("describe", analysis_path, tmp_path)
    assert "metric" in run("predict", analysis_path, tmp_path, "--trees", 3)
    assert "column_kind" in run("profile", analysis_path, tmp_path)
    assert (
        run(
            "train",
            analysis_path,
            tmp_path / "models",
            "--trees",
            3,
            "--new-season",
            2022,
        )
        == ""
    )
    assert "forest_points" in run(
        "forecast", analysis_path, tmp_path / "models", tmp_path
    )


def test_query_result_can_be_saved_as_parquet(run, csv_sources, tmp_path):
    assert "2-stop" in run(
        "query", "points_by_strategy", csv_sources, "--save", tmp_path
    )
    assert (tmp_path / "points_by_strategy.parquet").is_dir()


@pytest.mark.parametrize(
    ("command", "name"),
    [("correct", "current_pit_stops"), ("stream clean-stops", "clean_stops")],
)
def test_update_commands_are_idempotent(spark, run, tmp_path, command, name):
    row_counts = []
    for _ in range(2):
        run(*command.split(), get_data_dir("sf0.001"), tmp_path)
        row_counts.append(StoredTable(spark, str(tmp_path / name)).read().count())
    assert row_counts[0] == row_counts[1] > 0


def test_missing_source_prints_error_without_stack_trace(run, tmp_path):
    assert run("merge", tmp_path, tmp_path).startswith(
        "stintwise: Table constructors is missing"
    )


def test_file_loading_and_model_validation_commands(spark, run, csv_sources, tmp_path):
    history_path = tmp_path / "analysis.parquet"
    generate_history(spark, 20).write.parquet(str(history_path))
    assert "record_no" in run(
        "load-file", f"{csv_sources}/races.csv", "year bigint", tmp_path
    )
    assert "missing_columns" in run("load-folder", csv_sources, tmp_path)
    assert (
        run("learn-features", history_path, tmp_path / "features", "--new-season", 2021)
        == ""
    )
    assert "mean_shift" in run(
        "drift", history_path, tmp_path / "features", tmp_path, "--by", "driver_name"
    )
    assert "true" in run(
        "cross-validate",
        history_path,
        tmp_path,
        "--folds",
        2,
        "--depths",
        1,
        2,
        "--trees",
        2,
    )
