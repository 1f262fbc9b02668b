"""DuckDB reference SQL for the ``deliveries`` queries, except those that parse input files."""

from stintwise.queries import expressions_sql as sql
from stintwise.queries.expressions_sql import expand_template

TELEMETRY_CSV_ROUND_TRIP = f"""
SELECT * REPLACE (
    {expand_template(sql.nullify_missing_markers("@") + " AS @", sql.TELEMETRY_STRING_COLUMNS)},
    {expand_template(sql.nullify_non_finite("@") + " AS @", sql.TELEMETRY_DOUBLE_COLUMNS)}
)
FROM telemetry
"""

SORT_STINT_RECORDS = """
SELECT row_number() OVER (
           ORDER BY season, race_name, driver_name, stint, recorded_at DESC, tire_compound, stint_length
       ) AS row_no,
       season, race_name, driver_name, stint, recorded_at, tire_compound, stint_length
FROM telemetry
"""


def _counts(table: str, key: tuple[str, ...], orphan_condition: str = "FALSE") -> str:
    return f"""
    SELECT '{table}' AS table_name,
        (SELECT count(*) FROM {table}) AS n_rows,
        (SELECT count(*) FROM (DESCRIBE {table}))::INTEGER AS n_columns,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_distinct_rows,
        (SELECT count(*) FROM (SELECT DISTINCT {expand_template("@", key)} FROM {table}) WHERE COLUMNS(*) IS NOT NULL) AS n_keys,
        (SELECT count(*) FROM {table} child WHERE {orphan_condition}) AS n_orphans
    """


SOURCE_TABLE_COUNTS = " UNION ALL ".join(
    [
        _counts("constructors", ("constructor_ref",)),
        _counts("circuits", ("circuit_name",)),
        _counts("statuses", ("status_text",)),
        _counts("drivers", ("forename", "surname")),
        _counts(
            "races",
            ("race_year", "race_name"),
            "circuit_id NOT IN (SELECT circuit_id FROM circuits)",
        ),
        _counts(
            "race_results",
            ("race_id", "driver_id"),
            """race_id NOT IN (SELECT race_id FROM races) OR driver_id NOT IN (SELECT driver_id FROM drivers)
            OR constructor_id NOT IN (SELECT constructor_id FROM constructors)
            OR status_id NOT IN (SELECT status_id FROM statuses)""",
        ),
        _counts(
            "pit_stops",
            ("race_id", "driver_id", "stop_no"),
            "NOT EXISTS (FROM race_results r WHERE r.race_id = child.race_id AND r.driver_id = child.driver_id)",
        ),
        _counts("telemetry", ("season", "race_name", "driver_name", "stint")),
    ]
)


def _rule_hit_count_sql(rule: str, table: str, condition: str) -> str:
    return f"""
    SELECT '{rule}' AS rule, '{table}' AS table_name, count(*) AS n_rows, count(*) FILTER ({condition}) AS n_hit
    FROM {table}
    """


_SECONDS = sql.parse_duration_seconds("pit_duration")
_POSITION = sql.parse_number("finish_position")

CLEANING_RULE_AUDIT = " UNION ALL ".join(
    [
        _rule_hit_count_sql("stop_range", "pit_stops", "stop_no NOT BETWEEN 1 AND 8"),
        _rule_hit_count_sql("lap_range", "pit_stops", "pit_lap < 1"),
        _rule_hit_count_sql(
            "duration_unreadable",
            "pit_stops",
            f"pit_duration IS NOT NULL AND {_SECONDS} IS NULL",
        ),
        _rule_hit_count_sql("duration_zero", "pit_stops", f"{_SECONDS} = 0"),
        _rule_hit_count_sql(
            "duration_range",
            "pit_stops",
            f"{_SECONDS} > 60 OR {_SECONDS} > 0 AND {_SECONDS} < 1",
        ),
        _rule_hit_count_sql(
            "finish_unreadable",
            "race_results",
            f"finish_position IS NOT NULL AND {_POSITION} IS NULL",
        ),
        _rule_hit_count_sql(
            "finish_range", "race_results", f"{_POSITION} NOT BETWEEN 1 AND 20"
        ),
        _rule_hit_count_sql(
            "points_range",
            "race_results",
            "isfinite(race_points) AND race_points NOT BETWEEN 0 AND 30",
        ),
        _rule_hit_count_sql("stint_zero", "telemetry", "stint_length = 0"),
    ]
)
