import shutil
from collections import Counter

import pytest

from stintwise.functions.numbers import Range
from stintwise.jobs import merge
from stintwise.jobs.stints import run_sorted_export
from stintwise.operators import joins, sieves
from stintwise.sources.schemas import TELEMETRY
from stintwise.sources.tables import SourceError, load_race_sources, load_table
from tests.helpers import read_csv_files, collect_row_counts


def test_merge_job_joins_and_exports_csv_sources(spark, csv_sources, tmp_path):
    merged = merge.run_merge(spark, csv_sources, tmp_path)

    assert (merged.n_rows, merged.n_races, merged.n_drivers) == (8, 2, 2)
    assert "air_temp_c" not in merged.rows.columns
    assert collect_row_counts(
        merged.rows.select(
            "race_year", "driver_name", "stop_no", "stint", "circuit_name"
        )
    ) == Counter(
        [
            *[
                (2021, "Ana Vél", stop, stint, "Monzaren Ring")
                for stop in (1, 2)
                for stint in (1, 2, 3)
            ],
            (2021, "Bo Kar", 1, None, "Monzaren Ring"),
            (2024, "Ana Vél", None, None, None),
        ]
    )
    exported = [
        (record["driver_name"], record["stop_no"])
        for record in read_csv_files(merged.csv_path)
    ]
    assert exported == [
        *[("Ana Vél", "1")] * 3,
        *[("Ana Vél", "2")] * 3,
        ("Bo Kar", "1"),
        ("Ana Vél", ""),
    ]

    other_team_result = merge.run_merge(
        spark, csv_sources, tmp_path, team="Relede", years=Range(2021, 2021)
    )
    assert [
        record["driver_name"] for record in read_csv_files(other_team_result.csv_path)
    ] == ["Cy Tor"]


def test_merge_parses_each_csv_file_with_its_own_header(spark, csv_sources, tmp_path):
    source_dir = shutil.copytree(
        csv_sources,
        tmp_path / "sources",
        ignore=shutil.ignore_patterns("telemetry.csv"),
    )
    (source_dir / "telemetry.csv").mkdir()
    (source_dir / "telemetry.csv" / "a.csv").write_text(
        "Season,Race Name,Driver,Stint,Stint Length,Stint Length\n2021,ESKAR GP,Ana Vél,1,,15\n"
    )
    (source_dir / "telemetry.csv" / "b.csv").write_text(
        "Driver,Stint Length,Stint,Race Name,Season\nBo Kar,30,2,Eskar GP,2021\n"
    )
    merged_df = merge.run_merge(spark, str(source_dir), tmp_path / "out").rows.filter(
        "race_year = 2021"
    )
    stint_counts = collect_row_counts(
        merged_df.select("driver_name", "stint", "stint_length")
    )
    assert stint_counts == Counter(
        [("Ana Vél", 1, 15), ("Ana Vél", 1, 15), ("Bo Kar", 2, 30)]
    )

    with (source_dir / "pit_stops.csv").open("a") as pit_stops_file:
        pit_stops_file.write("1,1,3,50,15:20:00,23,456\n")
    with pytest.raises(
        Exception, match="pit_stops.csv has a record with more fields than its header"
    ):
        merge.run_merge(spark, str(source_dir), tmp_path / "out")


def test_season_refresh_overwrites_only_target_season(spark, csv_sources, tmp_path):
    sources = load_race_sources(spark, csv_sources)
    with pytest.raises(SourceError, match="to refresh"):
        merge.run_season_refresh(sources, tmp_path, 2024)

    merge.run_merge_all_teams(
        sources | {"pit_stops": sources["pit_stops"].filter("stop_no = 1")}, tmp_path
    )
    expected = Counter(
        [
            (2021, "corvessa", 4, 1, 2, 3),
            (2021, "relede", 1, 1, 1, 0),
            (2024, "corvessa", 1, 1, 1, 0),
        ]
    )
    for _ in range(2):
        assert (
            collect_row_counts(
                merge.compute_season_coverage(
                    merge.run_season_refresh(sources, tmp_path, 2024)
                )
            )
            == expected
        )


def test_sorted_export_preserves_row_order_across_part_files(
    spark, folder, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    n_rows = run_sorted_export(load_table(spark, folder, TELEMETRY), tmp_path).count()
    assert len(list(tmp_path.glob("sorted_stints.csv/part-*"))) > 1
    row_numbers = [
        int(record["row_no"])
        for record in read_csv_files(tmp_path / "sorted_stints.csv")
    ]
    assert row_numbers == list(range(1, n_rows + 1))


def test_merge_all_teams_does_not_materialize_telemetry(
    spark, csv_sources, monkeypatch
):
    sources = load_race_sources(spark, csv_sources)
    single_team_counts = collect_row_counts(merge.merge_sources(sources))
    monkeypatch.setattr(
        joins, "materialize", lambda df: pytest.fail(f"Stored {df.columns}")
    )
    assert (
        collect_row_counts(
            merge.merge_all_teams(sources).filter("team = 'corvessa'").drop("team")
        )
        == single_team_counts
    )


def test_large_pit_stop_table_is_filtered_to_team_before_join(
    spark, csv_sources, monkeypatch
):
    def spy(left, right, keys, **options):
        captured_right_dfs.append(right)
        return joins.join_many_to_many(left, right, keys, **options)

    sources = load_race_sources(spark, csv_sources)
    captured_right_dfs = []
    expected = collect_row_counts(merge.merge_sources(sources))
    monkeypatch.setattr(sieves, "_MAX_UNSIEVED_TASKS", 0)
    monkeypatch.setattr(merge, "join_many_to_many", spy)
    assert collect_row_counts(merge.merge_sources(sources)) == expected
    assert collect_row_counts(captured_right_dfs[0].select("driver_id")) == {
        (1,): 4,
        (2,): 1,
    }


def test_large_telemetry_table_is_filtered_to_team_before_adding_race_keys(
    spark, csv_sources, monkeypatch
):
    def spy(telemetry):
        captured_dfs.append(telemetry)
        return original_keyed_telemetry(telemetry)

    sources = load_race_sources(spark, csv_sources)
    captured_dfs = []
    original_keyed_telemetry = merge.keyed_telemetry
    monkeypatch.setattr(sieves, "_MAX_UNSIEVED_TASKS", 0)
    monkeypatch.setattr(merge, "keyed_telemetry", spy)
    assert collect_row_counts(merge.merge_sources(sources).select("stint")) == {
        (1,): 2,
        (2,): 2,
        (3,): 2,
        (None,): 2,
    }
    assert collect_row_counts(captured_dfs[0].select("driver_name")) == {
        ("Ana Vél",): 3
    }
