"""Table definitions: column names, data types and CSV header mappings."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from stintwise.functions.headers import PASCAL_EXCEPTIONS, to_pascal_case, snake_name

BIGINT = "bigint"
INT = "int"
DOUBLE = "double"
STRING = "string"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and CSV header mapping.

    ``headers`` maps column names to CSV headers where the two differ. ``required`` lists the mandatory columns
    and defaults to all of them. ``other_name`` is an alternative file name. If ``takes_other_columns`` is set,
    columns that are not in the schema are preserved.
    """

    name: str
    columns: Mapping[str, str]
    headers: Mapping[str, str] = field(default_factory=dict)
    required: tuple[str, ...] | None = None
    other_name: str | None = None
    takes_other_columns: bool = False

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def aliases(self) -> dict[str, str]:
        """A mapping from normalised header to column name."""
        return {
            snake_name(alias): name
            for name in self.columns
            for alias in (name, self.header(name))
        }

    def header(self, name: str) -> str:
        """Return the CSV header for a column."""
        return self.headers.get(name, name)


CONSTRUCTORS = Table(
    "constructors",
    {"constructor_id": BIGINT, "constructor_ref": STRING, "constructor_name": STRING},
    headers={
        "constructor_id": "constructorId",
        "constructor_ref": "constructorRef",
        "constructor_name": "name",
    },
    required=("constructor_id", "constructor_ref"),
)

CIRCUITS = Table(
    "circuits",
    {
        "circuit_id": BIGINT,
        "circuit_name": STRING,
        "locality": STRING,
        "country": STRING,
    },
    headers={"circuit_id": "circuitId", "circuit_name": "name", "locality": "location"},
)

STATUSES = Table(
    "statuses",
    {"status_id": BIGINT, "status_text": STRING},
    headers={"status_id": "statusId", "status_text": "status"},
    other_name="status",
)

DRIVERS = Table(
    "drivers",
    {"driver_id": BIGINT, "forename": STRING, "surname": STRING, "driver_code": STRING},
    headers={"driver_id": "driverId", "driver_code": "code"},
)

RACES = Table(
    "races",
    {
        "race_id": BIGINT,
        "race_year": BIGINT,
        "race_name": STRING,
        "circuit_id": BIGINT,
        "race_date": STRING,
    },
    headers={
        "race_id": "raceId",
        "race_year": "year",
        "race_name": "name",
        "circuit_id": "circuitId",
        "race_date": "date",
    },
)

RACE_RESULTS = Table(
    "race_results",
    {
        "result_id": BIGINT,
        "race_id": BIGINT,
        "driver_id": BIGINT,
        "constructor_id": BIGINT,
        "status_id": BIGINT,
        "grid": BIGINT,
        "finish_position": STRING,
        "race_points": DOUBLE,
    },
    headers={
        "result_id": "resultId",
        "race_id": "raceId",
        "driver_id": "driverId",
        "constructor_id": "constructorId",
        "status_id": "statusId",
        "finish_position": "position",
        "race_points": "points",
    },
    other_name="results",
)

PIT_STOPS = Table(
    "pit_stops",
    {
        "race_id": BIGINT,
        "driver_id": BIGINT,
        "stop_no": BIGINT,
        "pit_lap": BIGINT,
        "pit_time": STRING,
        "pit_duration": STRING,
        "recorded_at": TIMESTAMP,
    },
    headers={
        "race_id": "raceId",
        "driver_id": "driverId",
        "stop_no": "stop",
        "pit_lap": "lap",
        "pit_time": "time",
        "pit_duration": "duration",
    },
    required=("race_id", "driver_id", "stop_no", "pit_lap", "pit_duration"),
)

TELEMETRY = Table(
    "telemetry",
    {
        "season": BIGINT,
        "race_name": STRING,
        "driver_name": STRING,
        "constructor_name": STRING,
        "laps": BIGINT,
        "finish_position": BIGINT,
        "total_pit_stops_source": BIGINT,
        "avg_pit_stop_time": DOUBLE,
        "race_date": STRING,
        "time_of_race": STRING,
        "locality": STRING,
        "country": STRING,
        "air_temp_c": DOUBLE,
        "track_temp_c": DOUBLE,
        "humidity_pct": DOUBLE,
        "wind_speed_kmh": DOUBLE,
        "lap_time_variation": DOUBLE,
        "total_pit_stops": DOUBLE,
        "tire_usage_aggression": DOUBLE,
        "fast_lap_attempts": DOUBLE,
        "position_changes": DOUBLE,
        "driver_aggression_score": DOUBLE,
        "abbreviation": STRING,
        "stint": BIGINT,
        "tire_compound": STRING,
        "stint_length": BIGINT,
        "pit_lap": BIGINT,
        "pit_time": STRING,
        "recorded_at": TIMESTAMP,
    },
    headers={
        "season": "Season",
        "race_name": "Race Name",
        "driver_name": "Driver",
        "constructor_name": "Constructor",
        "laps": "Laps",
        "finish_position": "Position",
        "total_pit_stops_source": "TotalPitStops",
        "avg_pit_stop_time": "AvgPitStopTime",
        "race_date": "Date",
        "time_of_race": "Time_of_race",
        "locality": "Location",
        "country": "Country",
        "air_temp_c": "Air_Temp_C",
        "track_temp_c": "Track_Temp_C",
        "humidity_pct": "Humidity_%",
        "wind_speed_kmh": "Wind_Speed_KMH",
        "lap_time_variation": "Lap Time Variation",
        "total_pit_stops": "Total Pit Stops",
        "tire_usage_aggression": "Tire Usage Aggression",
        "fast_lap_attempts": "Fast Lap Attempts",
        "position_changes": "Position Changes",
        "driver_aggression_score": "Driver Aggression Score",
        "abbreviation": "Abbreviation",
        "stint": "Stint",
        "tire_compound": "Tire Compound",
        "stint_length": "Stint Length",
        "pit_lap": "Pit_Lap",
        "pit_time": "Pit_Time",
    },
    required=("season", "race_name", "driver_name"),
)

TELEMETRY_FILES = Table(
    "telemetry_files",
    {
        "file_id": BIGINT,
        "file_name": STRING,
        "received_at": TIMESTAMP,
        "csv_text": STRING,
    },
)

PLAN_CONTEXTS = Table(
    "plan_contexts",
    {
        "context_id": BIGINT,
        "track_type": STRING,
        "grid_a": BIGINT,
        "grid_b": BIGINT,
        "requested_at": TIMESTAMP,
    },
    required=("context_id", "track_type", "grid_a", "grid_b"),
)

RACE_SOURCES = (
    CONSTRUCTORS,
    CIRCUITS,
    STATUSES,
    DRIVERS,
    RACES,
    RACE_RESULTS,
    PIT_STOPS,
    TELEMETRY,
)

# Raw table columns that are sourced only from telemetry.
TELEMETRY_MEASURES = (
    "tire_compound",
    "stint_length",
    "stint",
    "air_temp_c",
    "track_temp_c",
    "humidity_pct",
    "wind_speed_kmh",
    "total_pit_stops_source",
    "avg_pit_stop_time",
    "lap_time_variation",
    "total_pit_stops",
    "tire_usage_aggression",
    "fast_lap_attempts",
    "position_changes",
    "driver_aggression_score",
)

RAW_STOPS = Table(
    "raw_stops",
    {
        "race_year": BIGINT,
        "race_name": STRING,
        "race_date": STRING,
        "circuit_name": STRING,
        "locality": STRING,
        "country": STRING,
        "driver_name": STRING,
        "driver_code": STRING,
        "finish_position": STRING,
        "race_points": DOUBLE,
        "status_text": STRING,
        "stop_no": BIGINT,
        "pit_lap": BIGINT,
        "pit_time": STRING,
        "pit_duration": STRING,
        **{name: TELEMETRY.columns[name] for name in TELEMETRY_MEASURES},
    },
    headers={
        "race_year": "year",
        "race_date": "date",
        "locality": "location",
        "driver_name": "Driver",
        "status_text": "status",
        "stop_no": "stop",
        **{name: TELEMETRY.headers[name] for name in TELEMETRY_MEASURES},
    },
    required=("race_year", "race_name", "driver_name"),
)

_ANALYSIS_COLUMNS = {
    "season": BIGINT,
    "race_year": BIGINT,
    "race_name": STRING,
    "race_date": TIMESTAMP,
    "circuit_name": STRING,
    "locality": STRING,
    "country": STRING,
    "driver_name": STRING,
    "driver_code": STRING,
    "finish_position": BIGINT,
    "race_points": DOUBLE,
    "status_text": STRING,
    "stop_no": BIGINT,
    "pit_lap": BIGINT,
    "pit_duration": STRING,
    "tire_compound": STRING,
    "stint_length": BIGINT,
    "stint": BIGINT,
    "air_temp_c": DOUBLE,
    "track_temp_c": DOUBLE,
    "humidity_pct": BIGINT,
    "wind_speed_kmh": DOUBLE,
    "total_pit_stops_source": BIGINT,
    "avg_pit_stop_time": DOUBLE,
    "lap_time_variation": DOUBLE,
    "total_pit_stops": BIGINT,
    "tire_usage_aggression": DOUBLE,
    "driver_aggression_score": DOUBLE,
    "race_title": STRING,
    "pit_seconds": DOUBLE,
    "is_pit_stop": INT,
    "is_podium": INT,
    "is_points_finish": INT,
    "opening_compound": STRING,
    "last_compound": STRING,
    "num_stops": BIGINT,
    "avg_stint_length": DOUBLE,
    "stop_loss_seconds": DOUBLE,
    "driver_loss_seconds": DOUBLE,
    "first_pit_lap": BIGINT,
    "second_pit_lap": BIGINT,
    "strategy_type": STRING,
    "stint1_compound": STRING,
    "stint2_compound": STRING,
    "stint3_compound": STRING,
    "stint1_length": BIGINT,
    "stint2_length": BIGINT,
    "stint3_length": BIGINT,
    "hot_race_flag": INT,
    "rain_risk_flag": INT,
    "grid_position": BIGINT,
    "track_type": STRING,
}

# Header overrides for the published analysis table. Other headers are the column names in PascalCase.
_ANALYSIS_HEADERS = {
    **PASCAL_EXCEPTIONS,
    "race_year": "Year",
    "race_date": "Date",
    "locality": "Location",
    "driver_name": "Driver",
    "status_text": "Status",
    "stop_no": "Stop",
    "race_title": "RaceKey",
    "pit_seconds": "PitDurationSeconds",
    "stop_loss_seconds": "StopRelativePitLossSeconds",
    "driver_loss_seconds": "DriverAvgRelativePitLossSeconds",
}

ANALYSIS = Table(
    "analysis",
    _ANALYSIS_COLUMNS,
    headers={
        name: to_pascal_case(name, _ANALYSIS_HEADERS) for name in _ANALYSIS_COLUMNS
    },
    required=(),
    takes_other_columns=True,
)
