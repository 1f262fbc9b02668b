from stintwise.jobs.describe import Report, run_describe
from stintwise.sources.schemas import ANALYSIS
from tests.helpers import read_csv_files


def test_skips_tables_and_charts_with_missing_columns(table, tmp_path):
    rows = [
        ("street", 1.0),
        ("street", 2.0),
        ("other", 0.0),
        ("other", 0.0),
        (None, 0.5),
    ]
    summary_df = run_describe(
        table("track_type string, race_points double", rows), tmp_path
    )

    assert {path.name for path in tmp_path.glob("*/*.csv")} == {
        "numeric.csv",
        "categorical.csv",
        "points_by_track_type.csv",
        "points_by_track.csv",
    }
    stats = {
        (row.subject, row.statistic): row.text_value or row.value
        for row in summary_df.collect()
    }
    assert [
        stats["Street", "mean"],
        stats["Other", "rank"],
        stats["track_type", "top"],
    ] == [1.17, 2, "Street"]
    assert (
        read_csv_files(tmp_path / "summary" / "numeric.csv")[0]["std_value"] == "0.854"
    )
    assert 0.8539 < stats["race_points", "std"] < 0.854


def test_empty_table_produces_empty_report(table, tmp_path):
    report = Report(table(ANALYSIS.schema, []))
    assert (report.n_rows, report.n_columns) == (0, len(ANALYSIS.columns))
    assert report.write_summary(tmp_path).isEmpty()
    assert report.write_charts(tmp_path).isEmpty()
