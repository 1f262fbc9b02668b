"""DuckDB reference SQL for the ``merging`` queries."""

from stintwise.queries.expressions_sql import (
    RACES_WITH_KEY,
    TELEMETRY_WITH_KEY,
    DRIVERS_WITH_NAME,
    fold_to_ascii,
    normalize_text,
    race_key,
    trim_whitespace,
)

_DESCRIBED_RESULTS = f"""(
    SELECT *, lower(constructor_ref) AS team
    FROM race_results
    JOIN constructors USING (constructor_id)
    JOIN {RACES_WITH_KEY} USING (race_id)
    LEFT JOIN circuits USING (circuit_id)
    LEFT JOIN {DRIVERS_WITH_NAME} USING (driver_id)
    LEFT JOIN statuses USING (status_id)
    WHERE race_year BETWEEN 2018 AND 2024 AND constructor_ref IS NOT NULL
)"""

_GRID_SLOTS = f"""(
    SELECT race_year, {race_key(fold_to_ascii("race_name"))} AS race, {trim_whitespace(fold_to_ascii("driver_name"))} AS who,
           count(DISTINCT grid) AS n, min(grid) AS grid
    FROM race_results JOIN races USING (race_id) JOIN {DRIVERS_WITH_NAME} USING (driver_id)
    GROUP BY 1, 2, 3
)"""


def all_teams_merged(pit_stops: str = "pit_stops", telemetry: str = "telemetry") -> str:
    """Return SQL that builds the raw table for all teams from the given pit stop and telemetry tables."""
    return f"""
    SELECT r.team, r.race_year, r.race_name, r.race_date, r.circuit_name, r.locality, r.country, r.driver_name,
           r.driver_code, r.finish_position, r.race_points, r.status_text,
           p.stop_no, p.pit_lap, p.pit_time, p.pit_duration,
           t.tire_compound, t.stint_length, t.stint, t.air_temp_c, t.track_temp_c, t.humidity_pct, t.wind_speed_kmh,
           t.total_pit_stops_source, t.avg_pit_stop_time, t.lap_time_variation, t.total_pit_stops,
           t.tire_usage_aggression, t.fast_lap_attempts, t.position_changes, t.driver_aggression_score
    FROM {_DESCRIBED_RESULTS} r
    JOIN {pit_stops} p USING (race_id, driver_id)
    LEFT JOIN {telemetry} t
        ON t.season = r.race_year AND t.driver_name = r.driver_name AND {race_key("t.race_name")} = r.race_key
    """


def with_grid_position(table: str) -> str:
    """Return SQL that adds ``grid_position`` and ``n_grids`` to a table."""
    return f"""
    SELECT drive.*, CASE WHEN slots.n = 1 THEN slots.grid END AS grid_position, coalesce(slots.n, 0) AS n_grids
    FROM {table} drive
    LEFT JOIN {_GRID_SLOTS} slots ON slots.race_year = drive.season
        AND slots.race = {race_key(fold_to_ascii("drive.race_name"))}
        AND slots.who = {trim_whitespace(fold_to_ascii("drive.driver_name"))}
    """


TEAM_RESULTS_WITH_DIMENSIONS = f"""
SELECT result_id, race_year, race_name, race_date, circuit_name, locality, country, forename, surname,
       driver_code, grid, finish_position, race_points, status_text
FROM {_DESCRIBED_RESULTS} WHERE team = 'corvessa'
"""

MERGE_ALL_TEAMS = all_teams_merged()

MERGE_RACE_SOURCES = (
    f"SELECT * EXCLUDE (team) FROM ({MERGE_ALL_TEAMS}) WHERE team = 'corvessa'"
)

_LOOSE_KEYS = f"{race_key(fold_to_ascii('race_name'))} AS loose_race, lower({normalize_text('driver_name')}) AS loose_name"

TELEMETRY_MATCH_COVERAGE = f"""
WITH stints AS (SELECT *, {_LOOSE_KEYS} FROM {TELEMETRY_WITH_KEY}),
results AS (
    SELECT *, {_LOOSE_KEYS}
    FROM race_results JOIN {RACES_WITH_KEY} USING (race_id) LEFT JOIN {DRIVERS_WITH_NAME} USING (driver_id)
),
marked AS (
    SELECT race_year,
        EXISTS (FROM stints t WHERE t.season = r.season AND t.race_key = r.race_key
                AND t.driver_name = r.driver_name) AS exact,
        EXISTS (FROM stints t WHERE t.season = r.season AND t.loose_race = r.loose_race
                AND t.loose_name = r.loose_name) AS loose
    FROM results r
)
SELECT race_year, count(*) AS n_results, count(*) FILTER (exact) AS n_matched,
       count(*) FILTER (NOT exact AND loose) AS n_loose_only, count(*) FILTER (NOT exact AND NOT loose) AS n_unmatched
FROM marked GROUP BY race_year
"""

LOOKUP_GRID_POSITIONS = with_grid_position(
    "(SELECT season, race_name, driver_name, stint FROM telemetry)"
)

GRID_SLOT_CONFLICTS = f"""
SELECT race_year AS season, race AS folded_race_key, who AS folded_driver_name, n AS n_grids
FROM {_GRID_SLOTS} WHERE n > 1 AND who IS NOT NULL
"""

STOPS_MATCHED_TO_STINTS = f"""
WITH stops AS (
    SELECT *, row_number() OVER () AS stop_row
    FROM pit_stops LEFT JOIN {RACES_WITH_KEY} USING (race_id) LEFT JOIN {DRIVERS_WITH_NAME} USING (driver_id)
)
SELECT p.race_id, p.driver_id, p.stop_no, p.pit_lap, t.tire_compound, t.stint_length,
       count(t.stint) OVER (PARTITION BY stop_row) AS n_matches
FROM stops p
LEFT JOIN {TELEMETRY_WITH_KEY} t
    ON t.season = p.season AND t.race_key = p.race_key AND t.driver_name = p.driver_name AND t.stint = p.stop_no
QUALIFY row_number() OVER (PARTITION BY stop_row ORDER BY t.recorded_at, t.tire_compound, t.stint_length) = 1
"""

TEAMMATE_PAIRS = """
WITH cars AS (SELECT *, CASE WHEN race_points BETWEEN 0 AND 30 THEN race_points END AS points FROM race_results)
SELECT a.result_id AS result_id_a, b.result_id AS result_id_b, race_id, constructor_id,
       a.grid AS grid_a, b.grid AS grid_b, a.points AS points_a, b.points AS points_b,
       a.points + b.points AS team_points
FROM cars a JOIN cars b USING (race_id, constructor_id)
WHERE a.driver_id <> b.driver_id AND a.result_id < b.result_id
"""

_LOOSE_NAMES = f"""replace(lower({normalize_text("race_name")}), 'grand prix', 'gp') AS race,
    lower({normalize_text("driver_name")}) AS who"""

LINK_GARBLED_NAMES = f"""
WITH candidates AS MATERIALIZED (
    SELECT race_id, driver_id, season, race_key, driver_name, {_LOOSE_NAMES}
    FROM (SELECT DISTINCT race_id, driver_id FROM race_results)
    JOIN {RACES_WITH_KEY} USING (race_id) JOIN {DRIVERS_WITH_NAME} USING (driver_id)
    WHERE driver_name IS NOT NULL
),
missed AS MATERIALIZED (
    SELECT season, race_name, driver_name, {_LOOSE_NAMES}
    FROM (SELECT DISTINCT season, race_name, race_key, driver_name FROM {TELEMETRY_WITH_KEY})
    ANTI JOIN candidates USING (season, race_key, driver_name)
    WHERE season IS NOT NULL AND race_name IS NOT NULL AND driver_name IS NOT NULL
),
closest AS (
    SELECT season, m.race_name, m.driver_name, race_id, driver_id,
           (levenshtein(m.race, c.race) + levenshtein(m.who, c.who))::INTEGER AS distance
    FROM missed m JOIN candidates c USING (season)
    WHERE '' NOT IN (m.race, c.race, m.who, c.who) AND distance <= 4
    QUALIFY distance = min(distance) OVER (PARTITION BY season, m.race_name, m.driver_name)
)
SELECT season, race_name, driver_name,
       CASE WHEN count(distance) = 1 THEN min(race_id) END AS race_id,
       CASE WHEN count(distance) = 1 THEN min(driver_id) END AS driver_id,
       min(distance) AS distance, count(distance) AS n_best
FROM missed LEFT JOIN closest USING (season, race_name, driver_name)
GROUP BY season, race_name, driver_name
"""
