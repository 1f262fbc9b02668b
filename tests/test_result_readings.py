from stintwise.jobs import cleaning, prepare
from stintwise.sources.scratch import materialize
from tests.helpers import get_physical_plan, collect_row_counts


def test_parsing_results_before_join_matches_parsing_after_join(table):
    # Synthetic results with messy strings. A whitespace-padded null marker is treated as text, not as null.
    results_df = table(
        "race_year bigint, race_name string, race_date string, driver_code string, finish_position string",
        [
            (2020, " usa  gp ", "2020-02-30", "vél", " 3 "),
            (2021, "Éskar\tTrophy", "2021-05-02", " N/A", "DSQ"),
            (2022, "N/A", "", "NA", "0"),
            (2023, None, None, None, None),
        ],
    )
    stops_df = table(
        "stop_no bigint, tire_compound string", [(1, "SOFT"), (1, " soft"), (2, None)]
    )
    expected_df = cleaning.standardize_records(results_df.crossJoin(stops_df))
    actual_df = cleaning.standardize_records(
        cleaning.with_result_readings(results_df).crossJoin(stops_df)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)
    assert actual_df.count() == 8


def test_result_strings_are_not_reparsed_per_stop_and_stint(
    spark, csv_sources, monkeypatch
):
    plans = []
    original_distinct = cleaning.stored_distinct
    monkeypatch.setattr(
        cleaning,
        "stored_distinct",
        lambda df: plans.append(get_physical_plan(df)) or original_distinct(df),
    )
    prepare.analysis_table(spark, str(csv_sources))
    (plan,) = plans
    assert "as timestamp_ntz" not in plan


def test_completeness_filter_prunes_constant_filled_columns(table):
    rows = [
        (1, 20.5, None),
        (2, float("nan"), "Soft"),
        (3, None, "Soft"),
        (None, 20.5, "Hard"),
    ]
    materialized_df = materialize(
        table("stop_no bigint, air_temp_c double, tire_compound string", rows)
    )
    complete_df = cleaning.filter_complete_records(
        materialized_df.fillna({"tire_compound": "Soft"})
    ).select("stop_no")
    assert collect_row_counts(complete_df) == {(1,): 1}
    assert "tire_compound" not in get_physical_plan(complete_df)
