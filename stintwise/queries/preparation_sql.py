"""DuckDB SQL equivalents of the ``preparation`` queries."""

from stintwise.queries import expressions_sql as sql
from stintwise.queries.expressions_sql import expand_template, flag, round_half_even
from stintwise.queries.merging_sql import MERGE_ALL_TEAMS, with_grid_position

_NAMES = (
    "race_name",
    "circuit_name",
    "locality",
    "country",
    "driver_name",
    "status_text",
)
_TEXTS = (
    *_NAMES,
    "driver_code",
    "race_date",
    "finish_position",
    "pit_duration",
    "tire_compound",
)
_MEDIAN_FILLED = (
    "race_points",
    "finish_position",
    "pit_seconds",
    "air_temp_c",
    "track_temp_c",
    "humidity_pct",
    "wind_speed_kmh",
    "avg_pit_stop_time",
    "stint_length",
    "total_pit_stops",
)
_MODE_FILLED = (
    "tire_compound",
    "driver_name",
    "driver_code",
    "locality",
    "country",
    "status_text",
)
_MODE_OF_TEAM = sql.column_mode(
    "other.@", "standardized other WHERE other.team = teams.team"
)


def _build_stage_ctes(team_filter: str) -> str:
    return f"""
    WITH raw AS (
        SELECT * EXCLUDE (pit_time) REPLACE (
            {expand_template(sql.nullify_missing_markers("@") + " AS @", _TEXTS)},
            {expand_template(sql.nullify_non_finite("@") + " AS @", ("race_points", *sql.TELEMETRY_DOUBLE_COLUMNS))}
        )
        FROM ({MERGE_ALL_TEAMS}) WHERE {team_filter}
    ),
    typed AS (
        SELECT DISTINCT team, race_year AS season,
            * EXCLUDE (team) REPLACE (
                {expand_template(sql.normalize_text("@") + " AS @", _NAMES)},
                upper({sql.normalize_text("driver_code")}) AS driver_code,
                {sql.normalize_compound("tire_compound")} AS tire_compound,
                {sql.parse_date("race_date")} AS race_date,
                {sql.parse_number("finish_position")} AS finish_position,
                coalesce(stint, stop_no) AS stint
            ),
            {sql.race_title(sql.normalize_text("race_name"))} AS race_title,
            {sql.parse_duration_seconds("pit_duration")} AS pit_seconds,
            {flag("stop_no IS NOT NULL")} AS is_pit_stop,
            {flag(sql.parse_number("finish_position") + " <= 3")} AS is_podium,
            {flag("race_points > 0")} AS is_points_finish
        FROM raw
    ),
    standardized AS MATERIALIZED (
        SELECT * REPLACE (
            nullif(pit_seconds, 0) AS pit_seconds,
            CASE WHEN finish_position BETWEEN 1 AND 20 THEN finish_position END AS finish_position,
            CASE WHEN race_points BETWEEN 0 AND 30 THEN race_points END AS race_points
        )
        FROM typed
        WHERE (stop_no NOT BETWEEN 1 AND 8 OR pit_lap < 1 OR pit_seconds > 60
               OR pit_seconds > 0 AND pit_seconds < 1) IS NOT TRUE
    ),
    modes AS (
        SELECT team, {expand_template(_MODE_OF_TEAM + " AS mode_@", _MODE_FILLED)}
        FROM (SELECT DISTINCT team FROM standardized) teams
    ),
    filled AS (
        SELECT stops.* REPLACE ({expand_template("coalesce(@, mode_@) AS @", _MODE_FILLED)})
        FROM ({sql.impute_median("standardized", _MEDIAN_FILLED, scope="team")}) stops JOIN modes USING (team)
    ),
    clean AS (
        SELECT * REPLACE (
            {expand_template(round_half_even("@") + "::BIGINT AS @", ("finish_position", "stint_length", "total_pit_stops"))}
        )
        FROM filled WHERE stint_length <> 0 AND COLUMNS(*) IS NOT NULL
    ),
    derived AS (
        SELECT * REPLACE (
                {round_half_even("humidity_pct")}::BIGINT AS humidity_pct,
                {expand_template(round_half_even("@", 1) + " AS @", ("air_temp_c", "track_temp_c", "wind_speed_kmh"))},
                {expand_template(round_half_even("@", 3) + " AS @", ("pit_seconds", "avg_pit_stop_time", "lap_time_variation"))}
            ),
            first_value(tire_compound) OVER by_stint AS opening_compound,
            last_value(tire_compound) OVER by_stint AS last_compound,
            max(stop_no) OVER drive AS num_stops,
            {round_half_even("sum(stint_length) OVER drive / count(*) OVER drive", 1)} AS avg_stint_length,
            pit_seconds - median(pit_seconds) OVER race AS stop_loss_seconds,
            avg(pit_seconds) OVER drive - avg(pit_seconds) OVER race AS driver_loss_seconds,
            min(pit_lap) OVER drive AS first_pit_lap,
            coalesce(nth_value(pit_lap, 2) OVER by_lap, 0) AS second_pit_lap,
            {sql.strategy_label("max(stop_no) OVER drive")} AS strategy_type,
            {expand_template("coalesce(first_value(CASE WHEN stint = @ THEN tire_compound END IGNORE NULLS) OVER by_stint, "
                  "'Unknown') AS stint@_compound", (1, 2, 3))},
            {expand_template("coalesce(first_value(CASE WHEN stint = @ THEN stint_length END IGNORE NULLS) OVER by_stint, "
                  "0) AS stint@_length", (1, 2, 3))},
            {flag("track_temp_c > 35")} AS hot_race_flag,
            {flag("humidity_pct >= 70")} AS rain_risk_flag
        FROM clean
        WINDOW race AS (PARTITION BY team, season, race_name),
            drive AS (PARTITION BY team, season, race_name, driver_name),
            by_stint AS (drive ORDER BY stint, tire_compound, stint_length
                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
            by_lap AS (drive ORDER BY pit_lap ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    ),
    analysis AS (
        SELECT * EXCLUDE (fast_lap_attempts, position_changes, n_grids),
               {sql.track_type("circuit_name")} AS track_type
        FROM ({with_grid_position("derived")})
    )
    """


def _target_team_query(stage: str) -> str:
    return (
        _build_stage_ctes("team = 'corvessa'") + f"SELECT * EXCLUDE (team) FROM {stage}"
    )


STANDARDIZE_STOP_RECORDS = _target_team_query("standardized")
CLEAN_STOP_RECORDS = _target_team_query("clean")
DERIVE_STRATEGY_FEATURES = _target_team_query("derived")
PREPARE_ANALYSIS_TABLE = _target_team_query("analysis")
PREPARE_ALL_TEAMS = _build_stage_ctes("TRUE") + "SELECT * FROM analysis"

INCOMPLETE_ROWS_BY_COLUMN = f"""
{_build_stage_ctes("team = 'corvessa'")},
reached AS (SELECT * EXCLUDE (team) FROM filled WHERE stint_length IS DISTINCT FROM 0),
cells AS (
    SELECT *, count_if(is_gap) OVER (PARTITION BY row_no) AS n_gaps
    FROM (
        UNPIVOT (SELECT row_number() OVER () AS row_no, COLUMNS('(.*)') IS NULL AS '\\1' FROM reached)
        ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE is_gap
    )
)
SELECT column_name, count(*) FILTER (is_gap) AS n_null, count(*) FILTER (is_gap AND n_gaps = 1) AS n_only,
       count(*) AS n_rows, count(*) FILTER (n_gaps > 0) AS n_dropped
FROM cells GROUP BY column_name
"""

_LABELS = (
    "track_type",
    "strategy_type",
    "opening_compound",
    "last_compound",
    "race_name",
    "circuit_name",
    "driver_name",
    "driver_code",
)
_WHOLE_NUMBERS = ("finish_position", "first_pit_lap", "grid_position")

CLEAN_FOR_ANALYSIS = f"""
WITH bounded AS (
    SELECT * REPLACE (
        {expand_template(sql.display_label("@") + " AS @", _LABELS)},
        CASE WHEN finish_position BETWEEN 1 AND 20 THEN finish_position END AS finish_position,
        CASE WHEN race_points BETWEEN 0 AND 26 THEN race_points END AS race_points,
        CASE WHEN first_pit_lap >= 1 THEN first_pit_lap END AS first_pit_lap,
        CASE WHEN grid_position >= 1 THEN grid_position END AS grid_position
    )
    FROM (SELECT DISTINCT * FROM ({PREPARE_ANALYSIS_TABLE}))
    WHERE stint1_length <> 0 AND stint2_length <> 0
)
SELECT * REPLACE ({expand_template(round_half_even("@") + "::BIGINT AS @", _WHOLE_NUMBERS)})
FROM ({sql.impute_median("bounded", (*_WHOLE_NUMBERS, "race_points"))})
WHERE COLUMNS(*) IS NOT NULL
"""
