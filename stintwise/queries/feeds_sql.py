"""DuckDB reference SQL for the final results of the ``feeds`` queries, except those that parse files or fit a model."""

from stintwise.queries.cleaning_sql import VALIDATE_PIT_STOPS
from stintwise.queries.expressions_sql import (
    RACES_WITH_KEY,
    TELEMETRY_WITH_KEY,
    DRIVERS_WITH_NAME,
    TIMED_STOPS,
    strategy_label,
)

STREAM_CLEAN_PIT_STOPS = f"""
SELECT DISTINCT race_id, driver_id, stop_no, pit_lap, pit_seconds FROM ({VALIDATE_PIT_STOPS}) WHERE verdict = 'ok'
"""

STREAM_DRIVE_STRATEGY = f"""
WITH current_stops AS (
    SELECT * FROM pit_stops WHERE stop_no BETWEEN 1 AND 8 AND pit_lap >= 1
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, stop_no ORDER BY recorded_at DESC, pit_lap DESC) = 1
)
SELECT race_id, driver_id, max(stop_no) AS num_stops, {strategy_label("max(stop_no)")} AS strategy_type,
       min(pit_lap) AS first_pit_lap, coalesce(list_sort(list(pit_lap))[2], 0) AS second_pit_lap,
       max(recorded_at) AS updated_at
FROM current_stops GROUP BY race_id, driver_id
"""

STREAM_DAILY_TEAM_PIT_TIMES = f"""
SELECT constructor_id, recorded_at::DATE::TIMESTAMP AS day_start, count(*) AS n_stops,
       avg(pit_seconds) AS avg_seconds, min(pit_seconds) AS min_seconds, max(pit_seconds) AS max_seconds
FROM (SELECT DISTINCT stops.*, constructor_id FROM {TIMED_STOPS} stops JOIN race_results USING (race_id, driver_id))
GROUP BY ALL
"""

STREAM_STOP_TELEMETRY_JOIN = f"""
SELECT race_id, driver_id, p.stop_no, p.pit_lap, p.recorded_at AS stop_recorded_at,
       t.tire_compound, t.stint_length, t.recorded_at AS stint_recorded_at
FROM pit_stops p
JOIN {RACES_WITH_KEY} USING (race_id)
JOIN {DRIVERS_WITH_NAME} USING (driver_id)
JOIN {TELEMETRY_WITH_KEY} t USING (season, race_key, driver_name)
WHERE t.stint = p.stop_no AND t.recorded_at BETWEEN p.recorded_at AND p.recorded_at + INTERVAL 24 HOUR
"""
