"""DuckDB SQL equivalents of the ``reports`` queries, except the approximate aggregations."""

from collections.abc import Sequence

from stintwise.queries import expressions_sql as sql
from stintwise.queries.cleaning_sql import CLASSIFY_TRACK_TYPES, FINITE_TELEMETRY
from stintwise.queries.expressions_sql import expand_template, flag
from stintwise.queries.preparation_sql import CLEAN_FOR_ANALYSIS
from stintwise.queries.strategy_sql import STOP_LOSS_VS_RACE_MEDIAN
from stintwise.sources.schemas import ANALYSIS


def _build_numeric_profile_sql(table: str, columns: Sequence[str]) -> str:
    return f"""
    SELECT column_name, count(value) AS n_values, avg(value) AS mean_value, median(value) AS median_value,
           stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value
    FROM ({sql.unpivot(table, columns, "DOUBLE")}) GROUP BY column_name
    """


def _build_text_profile_sql(table: str, columns: Sequence[str]) -> str:
    return f"""
    SELECT column_name, sum(n)::BIGINT AS n_values, count(value) AS n_distinct,
           first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
    FROM (SELECT column_name, value, count(value) AS n FROM ({sql.unpivot(table, columns, "VARCHAR")}) GROUP BY ALL)
    GROUP BY column_name
    """


def _build_points_ranking_sql(
    rows: str, label: str, count_alias: str, within: str | None = None
) -> str:
    group_keys = f"{within}, {label}" if within else label
    return f"""
    SELECT {group_keys}, count(*) AS {count_alias}, {sql.round_half_even("sum(race_points) / count(*)", 2)} AS avg_points,
           row_number() OVER (PARTITION BY {within or "TRUE"} ORDER BY avg_points DESC, {label})::INTEGER AS place
    FROM {rows} WHERE race_points BETWEEN 0 AND 26 GROUP BY {group_keys}
    """


def _build_correlations_sql(table: str, columns: Sequence[str]) -> str:
    return f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {table}),
    cells AS ({expand_template("SELECT row_no, '@' AS name, @::DOUBLE AS value FROM numbered", columns, " UNION ALL ")})
    SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n_pairs,
           {sql.nullify_non_finite("corr(a.value, b.value)")} AS pearson
    FROM cells a JOIN cells b USING (row_no) GROUP BY a.name, b.name
    """


def _build_loss_histogram_sql(table: str) -> str:
    return f"""
    WITH losses AS MATERIALIZED (SELECT stop_loss_seconds AS loss FROM {table}),
    span AS (SELECT min(loss) AS low, max(loss) AS high, CASE WHEN high - low > 1e-9 THEN 40 ELSE 1 END AS bins
             FROM losses HAVING count(*) > 0),
    edges AS (
        SELECT bin_no::INTEGER AS bin_no, bin_no = bins AS is_last,
               low + (high - low) * (bin_no - 1) / bins AS bin_low, low + (high - low) * bin_no / bins AS bin_high
        FROM (SELECT *, unnest(range(1, bins + 1)) AS bin_no FROM span)
    )
    SELECT bin_no, bin_low, bin_high, count(loss) AS n_stops
    FROM edges LEFT JOIN losses ON loss + 1e-9 > bin_low AND loss + 1e-9 <= if(is_last, 'inf'::DOUBLE, bin_high)
    GROUP BY ALL
    """


def _build_box_stats_sql(rows: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, count(*) AS n_values, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
           max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
    FROM (
        SELECT *, quantile_cont(value, 0.25) OVER box AS q1, median(value) OVER box AS median,
               quantile_cont(value, 0.75) OVER box AS q3,
               value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM ({rows}) WINDOW box AS (PARTITION BY {group_keys})
    ) GROUP BY ALL
    """


_TELEMETRY_NUMBERS = (*sql.TELEMETRY_INTEGER_COLUMNS, *sql.TELEMETRY_DOUBLE_COLUMNS)
_RESULTS_ON_TRACKS = f"race_results JOIN ({CLASSIFY_TRACK_TYPES}) USING (race_id)"
_LABELLED_STOPS = f"""(
    SELECT race_id, driver_id, {sql.strategy_label("max(stop_no) OVER (PARTITION BY race_id, driver_id)")} AS strategy_type
    FROM pit_stops WHERE stop_no BETWEEN 1 AND 8
)"""

NUMERIC_SUMMARY = f"WITH stints AS {FINITE_TELEMETRY} " + _build_numeric_profile_sql(
    "stints", _TELEMETRY_NUMBERS
)

CATEGORICAL_SUMMARY = _build_text_profile_sql("telemetry", sql.TELEMETRY_STRING_COLUMNS)

CORRELATION_MATRIX = _build_correlations_sql(FINITE_TELEMETRY, _TELEMETRY_NUMBERS)

POINTS_BY_STRATEGY = _build_points_ranking_sql(
    f"""(FROM race_results JOIN constructors USING (constructor_id) JOIN {_LABELLED_STOPS} USING (race_id, driver_id)
         WHERE lower(constructor_ref) = 'corvessa')""",
    "strategy_type",
    "n_rows",
)

POINTS_BY_STRATEGY_PER_RESULT = _build_points_ranking_sql(
    f"""(FROM race_results JOIN constructors USING (constructor_id)
         JOIN (SELECT DISTINCT * FROM {_LABELLED_STOPS}) USING (race_id, driver_id)
         WHERE lower(constructor_ref) = 'corvessa')""",
    "strategy_type",
    "n_results",
)

POINTS_BY_TRACK_TYPE = _build_points_ranking_sql(
    _RESULTS_ON_TRACKS, "track_type", "n_results", within="constructor_id"
)

POINTS_BY_OPENING_COMPOUND = _build_points_ranking_sql(
    f"""(SELECT result_id, race_year, race_points, min({sql.normalize_compound("tire_compound")}) AS opening_compound
         FROM race_results
         JOIN {sql.RACES_WITH_KEY} USING (race_id)
         JOIN {sql.DRIVERS_WITH_NAME} USING (driver_id)
         JOIN {sql.TELEMETRY_WITH_KEY} USING (season, race_key, driver_name)
         WHERE stint = 1 AND tire_compound IS NOT NULL
         GROUP BY 1, 2, 3)""",
    "opening_compound",
    "n_results",
    within="race_year",
)

TEMPERATURE_BY_STRATEGY = f"""
SELECT measure, label, count(reading) AS n_values, median(reading) AS median_value
FROM (
    SELECT 'track_temp_c' AS measure, {sql.strategy_label("total_pit_stops_source")} AS label, track_temp_c AS reading
    FROM {FINITE_TELEMETRY} WHERE total_pit_stops_source IS NOT NULL
    UNION ALL
    SELECT 'air_temp_c', {sql.normalize_compound("tire_compound")}, air_temp_c
    FROM {FINITE_TELEMETRY} WHERE stint = 1 AND tire_compound IS NOT NULL
) GROUP BY ALL
"""

STRATEGY_MIX_BY_TRACK = f"""
SELECT track_type, strategy_type, count(*) AS n_drives, n_drives / sum(n_drives) OVER (PARTITION BY track_type) AS share
FROM (SELECT DISTINCT * FROM {_LABELLED_STOPS}) JOIN ({CLASSIFY_TRACK_TYPES}) USING (race_id)
GROUP BY track_type, strategy_type
"""

POINTS_VS_GRID = f"""
SELECT track_type, grid, race_points, count(*) AS n_results, count(DISTINCT driver_id) AS n_drivers
FROM {_RESULTS_ON_TRACKS} WHERE grid >= 1 AND race_points BETWEEN 0 AND 26 GROUP BY ALL
"""

OUTCOME_RATES = f"""
SELECT constructor_id, race_year, count(*) AS n_results,
       avg(place_no) FILTER (place_no BETWEEN 1 AND 20) AS avg_finish,
       avg({flag("place_no <= 3")}) AS podium_rate,
       avg({flag("isfinite(race_points) AND race_points > 0")}) AS scoring_rate
FROM {sql.PARSED_RESULTS} JOIN races USING (race_id) GROUP BY ALL
"""

PIT_LOSS_HISTOGRAM = _build_loss_histogram_sql(f"({STOP_LOSS_VS_RACE_MEDIAN})")

PIT_LOSS_BOX_STATS = f"""
SELECT * EXCLUDE (whole)
FROM ({_build_box_stats_sql(f"SELECT 0 AS whole, stop_loss_seconds AS value FROM ({STOP_LOSS_VS_RACE_MEDIAN})", "whole")})
"""

STINT_LENGTH_BOX_STATS = _build_box_stats_sql(
    """SELECT constructor_name, stint, stint_length::DOUBLE AS value FROM telemetry
       WHERE stint IN (1, 2, 3) AND constructor_name IS NOT NULL AND stint_length IS NOT NULL""",
    "constructor_name, stint",
)

_ANALYSIS_NUMBERS = [
    name
    for name, dtype in ANALYSIS.columns.items()
    if dtype in ("bigint", "int", "double")
]
_ANALYSIS_TEXTS = [
    name for name, dtype in ANALYSIS.columns.items() if dtype == "string"
]

DESCRIPTIVE_SUMMARY_REPORT = f"""
WITH report AS MATERIALIZED ({CLEAN_FOR_ANALYSIS})
SELECT 'numeric' AS section, column_name AS subject, unnest(['mean', 'median', 'std', 'min', 'max']) AS statistic,
       unnest([mean_value, median_value, std_value, min_value, max_value]) AS value, NULL::VARCHAR AS text_value
FROM ({_build_numeric_profile_sql("report", _ANALYSIS_NUMBERS)})
UNION ALL
SELECT 'categorical', column_name, unnest(['count', 'unique', 'top', 'freq']),
       unnest([n_values, n_distinct, NULL, top_count]), unnest([NULL, NULL, top_value, NULL])
FROM ({_build_text_profile_sql("report", _ANALYSIS_TEXTS)})
UNION ALL
""" + expand_template(
    f"""SELECT 'points_by_@', @, unnest(['mean', 'rank']), unnest([avg_points, place]), NULL
        FROM ({_build_points_ranking_sql("report", "@", "n_rows")})""",
    ("track_type", "strategy_type", "opening_compound"),
    " UNION ALL ",
)

TEAM_POINTS_VS_GRID = f"""
SELECT grid_position, race_points, track_type, strategy_type, opening_compound, last_compound, count(*) AS n_rows
FROM ({CLEAN_FOR_ANALYSIS}) GROUP BY ALL
"""

TEAM_KEY_FINDINGS = f"""
WITH report AS MATERIALIZED ({CLEAN_FOR_ANALYSIS})
SELECT 'best_track_type' AS finding, track_type AS subject, avg_points AS value
FROM ({_build_points_ranking_sql("report", "track_type", "n_rows")}) WHERE place = 1
UNION ALL
SELECT 'best_strategy_type', strategy_type, avg_points
FROM ({_build_points_ranking_sql("report", "strategy_type", "n_rows")}) WHERE place = 1
UNION ALL
(SELECT 'worst_opening_compound', opening_compound, avg_points
 FROM ({_build_points_ranking_sql("report", "opening_compound", "n_rows")}) ORDER BY avg_points, opening_compound LIMIT 1)
UNION ALL
SELECT unnest(['rows', 'race_weekends', 'mean_finish', 'podium_rate', 'scoring_rate']), NULL,
       unnest([count(*), count(DISTINCT (season, race_name)),
               avg(finish_position), avg(is_podium), avg(is_points_finish)])
FROM report
"""

_CORRELATED = (
    "race_points",
    "finish_position",
    "second_pit_lap",
    "lap_time_variation",
    "grid_position",
    "num_stops",
    "first_pit_lap",
    "avg_stint_length",
    "stint1_length",
    "stint2_length",
    "stint3_length",
    "air_temp_c",
    "track_temp_c",
    "humidity_pct",
    "wind_speed_kmh",
    "avg_pit_stop_time",
    "stop_loss_seconds",
    "driver_loss_seconds",
)
_STINT_LENGTHS = expand_template(
    "SELECT track_type, 'stint@_length' AS stint, stint@_length::DOUBLE AS value FROM report",
    (1, 2, 3),
    " UNION ALL ",
)

DESCRIPTIVE_CHART_DATA = f"""
WITH report AS MATERIALIZED ({CLEAN_FOR_ANALYSIS})
SELECT 'points_by_track' AS chart, track_type AS label_a, NULL::VARCHAR AS label_b, NULL::DOUBLE AS x,
       NULL::DOUBLE AS y, 'mean' AS statistic, avg(race_points) AS value
FROM report GROUP BY track_type
UNION ALL
SELECT 'points_vs_grid', track_type, NULL, grid_position, race_points, 'count', count(*)
FROM report GROUP BY track_type, grid_position, race_points
UNION ALL
SELECT 'strategy_mix', track_type, strategy_type, NULL, NULL, 'count', count(*)
FROM report GROUP BY track_type, strategy_type
UNION ALL
SELECT 'pit_loss', NULL, NULL, bin_no, NULL, 'count', n_stops FROM ({_build_loss_histogram_sql("report")})
UNION ALL
SELECT 'stint_profile', track_type, stint, NULL, NULL, unnest(['q1', 'median', 'q3', 'whisker_low', 'whisker_high']),
       unnest([q1, median, q3, whisker_low, whisker_high])
FROM ({_build_box_stats_sql(_STINT_LENGTHS, "track_type, stint")})
UNION ALL
SELECT 'track_temp', strategy_type, NULL, NULL, NULL, 'median', median(track_temp_c) FROM report GROUP BY strategy_type
UNION ALL
SELECT 'air_temp', opening_compound, NULL, NULL, NULL, 'median', median(air_temp_c)
FROM report GROUP BY opening_compound
UNION ALL
SELECT 'correlation', column_a, column_b, NULL, NULL, 'pearson', pearson FROM ({_build_correlations_sql("report", _CORRELATED)})
"""

TEAM_RACE_RESULTS = """
WITH cars AS (
    SELECT race_id, constructor_id, result_id, grid,
           CASE WHEN race_points BETWEEN 0 AND 30 THEN race_points END AS points
    FROM race_results
    QUALIFY row_number() OVER (
        PARTITION BY race_id, constructor_id, driver_id ORDER BY points DESC NULLS LAST, result_id
    ) = 1
),
teams AS (
    SELECT race_id, constructor_id, list(cars ORDER BY points DESC NULLS LAST, result_id) AS ranked
    FROM cars GROUP BY ALL
)
SELECT race_id, constructor_id, len(ranked) AS n_cars,
       ranked[1].result_id AS result_id_a, ranked[2].result_id AS result_id_b,
       ranked[1].grid AS grid_a, ranked[2].grid AS grid_b, ranked[1].points AS points_a, ranked[2].points AS points_b,
       points_a + coalesce(points_b, 0) AS team_points
FROM teams
"""
