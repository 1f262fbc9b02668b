"""DuckDB SQL equivalents of the queries in the ``strategy`` module."""

from stintwise.queries.expressions_sql import (
    TIMED_STOPS,
    normalize_compound,
    expand_template,
    strategy_label,
)

_STINTS = f"""(
    SELECT *, {normalize_compound("tire_compound")} AS compound,
           season IS NOT NULL AND race_name IS NOT NULL AND driver_name IS NOT NULL AS has_drive
    FROM telemetry
)"""

TIRE_STRATEGY_FEATURES = f"""
SELECT season, race_name, driver_name, stint, compound,
       first_value(usable IGNORE NULLS) OVER drive AS opening_compound,
       last_value(usable IGNORE NULLS) OVER drive AS last_compound,
       avg(CASE WHEN has_drive THEN stint_length END) OVER drive AS avg_stint_length
FROM (SELECT *, CASE WHEN has_drive AND stint IS NOT NULL THEN compound END AS usable FROM {_STINTS})
WINDOW drive AS (
    PARTITION BY season, race_name, driver_name ORDER BY stint, compound
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
"""

PIVOT_FIRST_THREE_STINTS = f"""
WITH first_reports AS (
    SELECT * FROM {_STINTS} WHERE has_drive
    QUALIFY row_number() OVER (
        PARTITION BY season, race_name, driver_name, stint ORDER BY recorded_at, tire_compound, stint_length
    ) = 1
)
SELECT season, race_name, driver_name,
       {expand_template("coalesce(min(compound) FILTER (stint = @), 'Unknown') AS stint@_compound", (1, 2, 3))},
       {expand_template("coalesce(min(stint_length) FILTER (stint = @), 0) AS stint@_length", (1, 2, 3))}
FROM first_reports GROUP BY ALL
"""

STINT_LENGTHS_LONG = f"""
SELECT season, race_name, driver_name, unnest([{expand_template("'stint@_length'", (1, 2, 3))}]) AS stint,
       unnest([{expand_template("stint@_length", (1, 2, 3))}]) AS length
FROM ({PIVOT_FIRST_THREE_STINTS})
"""

PIT_STRATEGY_PER_DRIVE = f"""
SELECT race_id, driver_id, max(stop_no) AS num_stops, {strategy_label("max(stop_no)")} AS strategy_type,
       min(pit_lap) AS first_pit_lap,
       coalesce(list_sort(list(pit_lap))[2], 0) AS second_pit_lap,
       coalesce(list_sort(list(DISTINCT pit_lap))[2], 0) AS second_distinct_pit_lap,
       array_to_string(list_sort(list(DISTINCT pit_lap)), '/') AS pit_laps
FROM pit_stops WHERE stop_no BETWEEN 1 AND 8 AND pit_lap >= 1
GROUP BY race_id, driver_id
"""

RANK_STOPS_BY_LAP = """
SELECT race_id, driver_id, stop_no, pit_lap, recorded_at,
       CASE WHEN pit_lap IS NOT NULL
            THEN row_number() OVER (PARTITION BY race_id, driver_id ORDER BY pit_lap, recorded_at, stop_no)
       END AS lap_rank
FROM pit_stops
"""

STOP_LOSS_VS_RACE_MEDIAN = f"""
SELECT race_id, driver_id, stop_no, pit_seconds,
       median(pit_seconds) OVER (PARTITION BY race_id) AS race_median_seconds,
       pit_seconds - race_median_seconds AS stop_loss_seconds
FROM {TIMED_STOPS}
"""

DRIVER_LOSS_VS_RACE_MEAN = f"""
SELECT race_id, driver_id, count(*) AS n_stops, avg(pit_seconds) AS driver_mean_seconds,
       min(race_mean) AS race_mean_seconds, driver_mean_seconds - race_mean_seconds AS driver_loss_seconds
FROM (SELECT *, avg(pit_seconds) OVER (PARTITION BY race_id) AS race_mean FROM {TIMED_STOPS})
GROUP BY race_id, driver_id
"""

FASTEST_STOPS_PER_TEAM = f"""
WITH stops AS (
    SELECT constructor_id, race_year, race_id, driver_id, stop_no, min(pit_seconds) AS pit_seconds
    FROM {TIMED_STOPS} JOIN race_results USING (race_id, driver_id) JOIN races USING (race_id)
    WHERE stop_no BETWEEN 1 AND 8
    GROUP BY ALL
)
SELECT constructor_id, race_year,
       row_number() OVER (
           PARTITION BY constructor_id, race_year ORDER BY pit_seconds, race_id, driver_id, stop_no
       )::INTEGER AS place,
       race_id, driver_id, stop_no, pit_seconds
FROM stops QUALIFY place <= 20
"""

BEST_RESULT_PER_DRIVER = """
SELECT driver_id, result_id, race_id, constructor_id, grid, finish_position, race_points
FROM race_results WHERE race_points BETWEEN 0 AND 30
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY race_points DESC, result_id) = 1
"""
