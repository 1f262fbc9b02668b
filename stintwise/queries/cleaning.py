"""Queries that normalise, validate or impute a single source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions import racing, text
from stintwise.functions.numbers import coerce_timestamp
from stintwise.jobs import stints, stops
from stintwise.jobs.cleaning import derive_outcome_flags
from stintwise.jobs.linking import get_race_track_types
from stintwise.jobs.strategy import with_weather_flags
from stintwise.operators.imputation import impute_group_median, impute_mode
from stintwise.sources.schemas import (
    CIRCUITS,
    DRIVERS,
    PIT_STOPS,
    RACE_RESULTS,
    RACES,
    TELEMETRY,
)
from stintwise.sources.scratch import frees_scratch, new_scratch_path
from stintwise.sources.tables import load_table, load_tables

MEASUREMENTS = (
    "air_temp_c",
    "track_temp_c",
    "humidity_pct",
    "wind_speed_kmh",
    "avg_pit_stop_time",
    "stint_length",
)
CATEGORIES = ("tire_compound", "driver_name", "abbreviation", "locality", "country")


@frees_scratch
def driver_name_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each driver's full name, normalised name, match key and normalised driver code."""
    drivers = load_table(spark, sf_dir, DRIVERS).withColumn(
        "full_name", text.full_name("forename", "surname")
    )
    return drivers.select(
        "driver_id",
        "full_name",
        text.plain_text("full_name").alias("clean_name"),
        text.match_key("full_name").alias("match_key"),
        text.upper_code("driver_code").alias("driver_code"),
    )


@frees_scratch
def race_name_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each race's standard and ASCII-folded join keys, title, display name and parsed date."""
    return load_table(spark, sf_dir, RACES).select(
        "race_id",
        racing.race_key("race_name").alias("race_key"),
        racing.folded_race_key("race_name").alias("folded_key"),
        racing.race_title(text.plain_text("race_name")).alias("race_title"),
        racing.display_label(text.collapse_spaces("race_name")).alias("display_name"),
        coerce_timestamp("race_date").alias("race_date"),
    )


@frees_scratch
def canonical_tire_compounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each stint row's tyre compound to one of the five canonical names."""
    compound = racing.canonical_compound("tire_compound").alias("compound")
    return load_table(spark, sf_dir, TELEMETRY).select(
        *rules.STINT_NAME_COLUMNS, "tire_compound", compound
    )


@frees_scratch
def classify_track_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each race's track type by keywords in the circuit name."""
    return get_race_track_types(load_tables(spark, sf_dir, RACES, CIRCUITS))


@frees_scratch
def result_outcome_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each result's validated finish position and points, with podium and points-finish flags."""
    flagged = derive_outcome_flags(load_table(spark, sf_dir, RACE_RESULTS))
    return flagged.select(
        "result_id", "finish_position", "race_points", "is_podium", "is_points_finish"
    )


@frees_scratch
def weather_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stint row's rounded weather readings, with hot-race and rain-risk flags."""
    weather_columns = [*rules.WEATHER_DECIMALS, "humidity_pct"]
    return with_weather_flags(
        load_table(spark, sf_dir, TELEMETRY).select(
            *rules.STINT_NAME_COLUMNS, *weather_columns
        )
    )


@frees_scratch
def validate_pit_stops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate pit stops and return the stored valid and quarantined records with their seconds and verdict."""
    valid, quarantined = stops.run_validation(
        load_table(spark, sf_dir, PIT_STOPS), new_scratch_path(spark)
    )
    return valid.unionByName(quarantined).drop("pit_time")


@frees_scratch
def distinct_complete_stints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate stint records and drop zero-length stints and incomplete rows."""
    return stints.deduplicate_complete_stints(load_table(spark, sf_dir, TELEMETRY))


@frees_scratch
def first_record_per_stint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the earliest record for each stint."""
    return stints.get_first_stint_reports(load_table(spark, sf_dir, TELEMETRY))


@frees_scratch
def impute_season_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing stint measurements with the season median, falling back to the overall median."""
    df = load_table(spark, sf_dir, TELEMETRY).select(
        *rules.STINT_NAME_COLUMNS, *MEASUREMENTS
    )
    cast_df = df.withColumn("stint_length", F.col("stint_length").cast("double"))
    return impute_group_median(cast_df, MEASUREMENTS, by=["season"])


@frees_scratch
def impute_category_modes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing categorical values with the column mode and count the imputed values per stint row."""
    non_null_count = sum(F.isnotnull(name).cast("int") for name in CATEGORIES)
    df = load_table(spark, sf_dir, TELEMETRY).select(
        *rules.RACE_NAME_COLUMNS, "stint", *CATEGORIES
    )
    imputed = impute_mode(df.withColumn("n_before", non_null_count), CATEGORIES)
    return imputed.select(
        *df.columns, (non_null_count - F.col("n_before")).alias("n_filled")
    )
