"""DuckDB reference SQL for the ``cleaning`` queries."""

from stintwise.queries import expressions_sql as sql
from stintwise.queries.expressions_sql import (
    expand_template,
    nullify_non_finite,
    flag,
    round_half_even,
)

FINITE_TELEMETRY = f"(SELECT * REPLACE ({expand_template(nullify_non_finite('@') + ' AS @', sql.TELEMETRY_DOUBLE_COLUMNS)}) FROM telemetry)"

DRIVER_NAME_KEYS = f"""
SELECT driver_id, driver_name AS full_name, {sql.normalize_text("driver_name")} AS clean_name, lower(clean_name) AS match_key,
       upper({sql.normalize_text("driver_code")}) AS driver_code
FROM {sql.DRIVERS_WITH_NAME}
"""

RACE_NAME_KEYS = f"""
SELECT race_id, {sql.race_key("race_name")} AS race_key, {sql.race_key(sql.fold_to_ascii("race_name"))} AS folded_key,
       {sql.race_title(sql.normalize_text("race_name"))} AS race_title, {sql.display_label("race_name")} AS display_name,
       {sql.parse_date("race_date")} AS race_date
FROM races
"""

CANONICAL_TIRE_COMPOUNDS = f"""
SELECT season, race_name, driver_name, stint, tire_compound, {sql.normalize_compound("tire_compound")} AS compound
FROM telemetry
"""

CLASSIFY_TRACK_TYPES = f"""
SELECT race_id, circuit_id, {sql.track_type("circuit_name")} AS track_type
FROM races LEFT JOIN circuits USING (circuit_id)
"""

RESULT_OUTCOME_FLAGS = f"""
SELECT result_id,
       CASE WHEN place_no BETWEEN 1 AND 20 THEN place_no END AS finish_position,
       CASE WHEN race_points BETWEEN 0 AND 30 THEN race_points END AS race_points,
       {flag("place_no <= 3")} AS is_podium,
       {flag("isfinite(race_points) AND race_points > 0")} AS is_points_finish
FROM {sql.PARSED_RESULTS}
"""

WEATHER_FLAGS = f"""
SELECT season, race_name, driver_name, stint,
       {expand_template(round_half_even("@", 1) + " AS @", ("air_temp_c", "track_temp_c", "wind_speed_kmh"))},
       coalesce({round_half_even("humidity_pct")}, 0)::BIGINT AS humidity_pct,
       {flag("track_temp_c > 35")} AS hot_race_flag,
       {flag("humidity_pct >= 70")} AS rain_risk_flag
FROM {FINITE_TELEMETRY}
"""

VALIDATE_PIT_STOPS = f"""
SELECT * EXCLUDE (pit_time), nullif({sql.parse_duration_seconds("pit_duration")}, 0) AS pit_seconds,
       CASE WHEN stop_no NOT BETWEEN 1 AND 8 THEN 'bad_stop'
            WHEN pit_lap < 1 THEN 'bad_lap'
            WHEN pit_seconds NOT BETWEEN 1 AND 60 THEN 'bad_duration'
            ELSE 'ok' END AS verdict
FROM pit_stops
"""

_NEEDED = (
    "season",
    "race_name",
    "driver_name",
    "stint",
    "lap_time_variation",
    "tire_usage_aggression",
    "driver_aggression_score",
)

DISTINCT_COMPLETE_STINTS = f"""
SELECT DISTINCT * EXCLUDE (recorded_at) FROM {FINITE_TELEMETRY}
WHERE stint_length IS DISTINCT FROM 0 AND {expand_template("@ IS NOT NULL", _NEEDED, " AND ")}
"""

FIRST_RECORD_PER_STINT = """
SELECT season, race_name, driver_name, stint, recorded_at, tire_compound, stint_length, pit_lap,
       count(*) OVER reports AS n_records
FROM telemetry
WINDOW reports AS (PARTITION BY season, race_name, driver_name, stint)
QUALIFY row_number() OVER (reports ORDER BY recorded_at, tire_compound, stint_length, pit_lap) = 1
"""

_MEASUREMENTS = (
    "air_temp_c",
    "track_temp_c",
    "humidity_pct",
    "wind_speed_kmh",
    "avg_pit_stop_time",
    "stint_length",
)

IMPUTE_SEASON_MEDIANS = f"""
SELECT season, race_name, driver_name, stint, {expand_template("@", _MEASUREMENTS)}
FROM ({sql.impute_median(FINITE_TELEMETRY, _MEASUREMENTS)})
"""

_CATEGORIES = ("tire_compound", "driver_name", "abbreviation", "locality", "country")
_MODE = sql.column_mode("@", "telemetry")

IMPUTE_CATEGORY_MODES = f"""
SELECT season, race_name, stint, {expand_template(f"coalesce(@, {_MODE}) AS @", _CATEGORIES)},
       {expand_template(flag(f"@ IS NULL AND {_MODE} IS NOT NULL"), _CATEGORIES, " + ")} AS n_filled
FROM telemetry
"""
