"""Race outcomes by strategy, track and weather, aggregated directly from the source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.racing import canonical_compound, strategy_type
from stintwise.jobs.cleaning import derive_outcome_flags
from stintwise.jobs.linking import (
    NAME_KEY,
    keyed_telemetry,
    get_race_track_types,
    with_name_key,
)
from stintwise.jobs.merge import filter_team_results
from stintwise.jobs.stops import filter_valid_stop_numbers
from stintwise.operators.filters import filter_range, nullify_out_of_range
from stintwise.operators.joins import join_null_safe
from stintwise.operators.ordering import best_per_group, top_k_per_group
from stintwise.operators.reshape import stack
from stintwise.operators.statistics import (
    category_distribution,
    group_median,
    ranked_group_mean,
    scatter_table,
)
from stintwise.sources.scratch import materialize
from stintwise.sources.tables import Sources

_RESULT_RANKING = {"n_rows": "n_results", "mean": "avg_points"}


def _filter_valid_points(results: DataFrame) -> DataFrame:
    return filter_range(results, {"race_points": rules.REPORTED_POINTS_RANGE})


def _derive_drive_strategies(pit_stops: DataFrame) -> DataFrame:
    return (
        filter_valid_stop_numbers(pit_stops)
        .groupBy(*rules.DRIVE_ID_COLUMNS)
        .agg(
            strategy_type(F.max("stop_no")).alias("strategy_type"),
            F.count("*").alias("n_reports"),
        )
    )


def points_by_strategy(
    sources: Sources, team: str = rules.TARGET_TEAM, per_result: bool = False
) -> DataFrame:
    """Rank strategy types (number of stops) by the team's mean points.

    As in the analysis table, each result is weighted by its number of pit stop records, unless ``per_result`` is set.
    """
    results = _filter_valid_points(filter_team_results(sources, team))
    drives = join_null_safe(
        results,
        _derive_drive_strategies(sources["pit_stops"]),
        rules.DRIVE_ID_COLUMNS,
        "inner",
    )
    weight_column = None if per_result else "n_reports"
    ranked_df = ranked_group_mean(
        drives, "strategy_type", "race_points", weight=weight_column, fixed_labels=True
    )
    return ranked_df.withColumnRenamed("mean", "avg_points")


def points_by_track_type(sources: Sources) -> DataFrame:
    """Rank track types by mean points for each team."""
    results = _filter_valid_points(sources["race_results"]).join(
        get_race_track_types(sources), "race_id"
    )
    ranked_df = ranked_group_mean(
        results, "track_type", "race_points", ["constructor_id"], fixed_labels=True
    )
    return ranked_df.withColumnsRenamed(_RESULT_RANKING)


def points_by_opening_compound(sources: Sources) -> DataFrame:
    """Rank opening compounds by mean points per season. Results without telemetry are excluded."""
    first_stints = sources["telemetry"].filter(F.col("stint") == 1)
    first_stints = keyed_telemetry(
        first_stints.dropna(subset=[*rules.DRIVE_NAME_COLUMNS, "tire_compound"])
    )
    opening_compounds = (
        first_stints.withColumn("compound", canonical_compound("tire_compound"))
        .groupBy(*NAME_KEY)
        .agg(F.min("compound").alias("opening_compound"))
    )
    results = with_name_key(_filter_valid_points(sources["race_results"]), sources)
    joined_df = join_null_safe(
        results, opening_compounds, NAME_KEY, "inner"
    ).withColumnRenamed("season", "race_year")
    ranked_df = ranked_group_mean(
        joined_df, "opening_compound", "race_points", ["race_year"]
    )
    return ranked_df.withColumnsRenamed(_RESULT_RANKING)


def temperature_by_strategy(telemetry: DataFrame) -> DataFrame:
    """Compute median track temperature by number of stops and median air temperature by opening compound."""
    by_strategy = telemetry.dropna(subset=["total_pit_stops_source"]).select(
        strategy_type("total_pit_stops_source").alias("label"),
        F.col("track_temp_c").alias("reading"),
    )
    by_compound = telemetry.filter(F.col("stint") == 1).select(
        canonical_compound("tire_compound").alias("label"),
        F.col("air_temp_c").alias("reading"),
    )
    readings = stack(
        {"track_temp_c": by_strategy, "air_temp_c": by_compound}, "measure"
    )
    return group_median(materialize(readings), ["measure", "label"], "reading")


def strategy_mix_by_track(sources: Sources) -> DataFrame:
    """Compute the count and share of drives using each strategy within each track type."""
    drives = _derive_drive_strategies(sources["pit_stops"]).join(
        get_race_track_types(sources), "race_id"
    )
    return category_distribution(
        drives, "track_type", "strategy_type"
    ).withColumnRenamed("n_rows", "n_drives")


def points_vs_grid(sources: Sources) -> DataFrame:
    """Return scatter plot data: result and driver counts per track type, grid position and race points."""
    results = filter_range(
        _filter_valid_points(sources["race_results"]),
        {"grid": rules.GRID_POSITION_RANGE},
    )
    joined_df = results.join(get_race_track_types(sources), "race_id")
    scatter_df = scatter_table(
        joined_df, ["track_type", "grid", "race_points"], distinct="driver_id"
    )
    return scatter_df.withColumnsRenamed(
        {"n_rows": "n_results", "n_distinct": "n_drivers"}
    )


def outcome_rates(sources: Sources) -> DataFrame:
    """Compute the mean finish position, podium rate and scoring rate per team and season."""
    results = derive_outcome_flags(sources["race_results"]).join(
        sources["races"], "race_id"
    )
    return results.groupBy("constructor_id", "race_year").agg(
        F.count("*").alias("n_results"),
        F.avg("finish_position").alias("avg_finish"),
        F.avg("is_podium").alias("podium_rate"),
        F.avg("is_points_finish").alias("scoring_rate"),
    )


def team_race_results(race_results: DataFrame) -> DataFrame:
    """Return one row per race and team with ``n_cars`` and the results of its best (a) and second-best (b) driver.

    Results are ranked by points descending, then by result ID. Out-of-range points are set to null and rank last.
    Duplicate drives keep only their best result. ``team_points`` sums the two drivers' non-null points.
    """
    group_keys = ["race_id", "constructor_id"]
    results = nullify_out_of_range(
        race_results, {"race_points": rules.RECORDED_POINTS_RANGE}
    )
    results = results.select(
        *group_keys,
        "driver_id",
        "result_id",
        "grid",
        F.col("race_points").alias("points"),
    )
    best_per_driver = best_per_group(
        results, [*group_keys, "driver_id"], "points", ["result_id"]
    )
    pivot_columns = [
        F.max(F.when(F.col("place") == rank, F.col(name))).alias(f"{name}_{suffix}")
        for name in ("result_id", "grid", "points")
        for rank, suffix in enumerate("ab", 1)
    ]
    top_two = (
        top_k_per_group(
            best_per_driver, group_keys, [F.desc_nulls_last("points"), "result_id"], 2
        )
        .groupBy(*group_keys)
        .agg(*pivot_columns, F.sum("points").alias("team_points"))
    )
    return (
        results.groupBy(*group_keys)
        .agg(F.count_distinct("driver_id").alias("n_cars"))
        .join(top_two, group_keys)
    )
