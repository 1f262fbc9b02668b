from stintwise.jobs.prepare import build_analysis_table
from stintwise.operators.sizing import GROUP_LIMIT_SETTING
from tests.helpers import get_physical_plan, collect_row_counts


def test_single_shuffle_plan_matches_join_plan(spark, table, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    # Synthetic drives. The first two race names share a grid lookup key but are distinct races for the features.
    clean_df = spark.range(150, numPartitions=2).selectExpr(
        "hex(id % 2) AS team",
        "2020 + id % 3 AS season",
        "array('Eskar GP', 'Eskar Grand Prix', 'Quorrin Trophy')[pmod(hash(id), 3)] AS race_name",
        "'Ana ' || id % 5 AS driver_name",
        "1 + id % 4 AS stop_no",
        "10 + id % 7 AS pit_lap",
        "20 + id / 7 AS pit_seconds",
        "1L + pmod(hash(id, 1), 4) AS stint",
        "array('Soft', 'Hard')[pmod(hash(id, 2), 2)] AS tire_compound",
        "5 + id % 11 AS stint_length",
    )
    grid_lookup_df = table(
        "season bigint, folded_race_key string, folded_driver_name string, grid_position bigint, n_grids bigint",
        [
            (2020, "eskar gp", "Ana 1", 4, 1),
            (2020, "eskar gp", "Ana 2", None, 2),
            (2020, "eskar gp", "Bo", 9, 1),
        ],
    )
    single_shuffle_df = build_analysis_table(clean_df, grid_lookup_df, ["team"])
    row_counts = collect_row_counts(single_shuffle_df)
    assert get_physical_plan(single_shuffle_df).count("Exchange hashpartitioning") == 1
    assert row_counts.total() == 150
    assert {
        row[single_shuffle_df.columns.index("grid_position")] for row in row_counts
    } == {4, None}

    configure(GROUP_LIMIT_SETTING, 20)
    joined_df = build_analysis_table(clean_df, grid_lookup_df, ["team"])
    assert "Join" in get_physical_plan(joined_df)
    assert joined_df.dtypes == single_shuffle_df.dtypes
    assert collect_row_counts(joined_df) == row_counts
