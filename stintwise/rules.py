"""Domain rules for the study: scope, category mappings, valid ranges and feature lists."""

from stintwise.functions.labels import Category
from stintwise.functions.numbers import Range

TARGET_TEAM = "corvessa"
STUDY_YEARS = Range(2018, 2024)
SEED = 42
TEST_FRACTION = 0.2

# A drive is one driver's race. It is keyed by IDs in the championship tables and by names in telemetry.
DRIVE_ID_COLUMNS = ("race_id", "driver_id")
STOP_ID_COLUMNS = (*DRIVE_ID_COLUMNS, "stop_no")
RACE_NAME_COLUMNS = ("season", "race_name")
DRIVE_NAME_COLUMNS = (*RACE_NAME_COLUMNS, "driver_name")
STINT_NAME_COLUMNS = (*DRIVE_NAME_COLUMNS, "stint")

# Valid value ranges.
STOP_NUMBER_RANGE = Range(1, 8)
PIT_LAP_RANGE = Range(low=1)
PIT_SECONDS_RANGE = Range(1, 60)
GRID_POSITION_RANGE = Range(low=1)
FINISH_POSITION_RANGE = Range(1, 20)
RECORDED_POINTS_RANGE = Range(0, 30)
REPORTED_POINTS_RANGE = Range(0, 26)

# Thresholds for the flag columns.
MAX_PODIUM_POSITION = 3
HOT_TRACK_THRESHOLD_C = 35
RAIN_RISK_THRESHOLD_PCT = 70

# Decimal places for published measurements.
WEATHER_DECIMALS = {"air_temp_c": 1, "track_temp_c": 1, "wind_speed_kmh": 1}
TIMING_DECIMALS = {
    "avg_stint_length": 1,
    "pit_seconds": 3,
    "avg_pit_stop_time": 3,
    "lap_time_variation": 3,
}
LOSS_DECIMALS = {"stop_loss_seconds": 3, "driver_loss_seconds": 3}

# Race name normalisation: abbreviations used in join keys, and acronyms that stay uppercase in titles.
RACE_ABBREVIATIONS = {"grand prix": "gp"}
ACRONYMS = ("GP", "USA", "UK")

# Strategy label by number of stops.
STRATEGY_LABELS = {0: "NoStop", 1: "1-stop", 2: "2-stop", 3: "3-stop"}
MANY_STOPS_LABEL = "3+-stop"

UNKNOWN = "Unknown"
PROFILED_STINTS = (1, 2, 3)

# Keywords and aliases for each tyre compound. The first match wins, so "medium-hard" maps to Medium.
COMPOUNDS = (
    Category("Soft", keywords=("soft",), aliases=("s", "c5", "c4")),
    Category("Medium", keywords=("medium",), aliases=("m", "c3")),
    Category("Hard", keywords=("hard",), aliases=("h", "c2", "c1")),
    Category("Intermediate", keywords=("inter", "green")),
    Category("Wet", keywords=("wet", "blue", "full")),
)

# Keywords that map a circuit name to its track type. The first substring match wins, even inside a word.
TRACK_TYPES = (
    Category(
        "Street/Semi-Street",
        keywords=(
            "baku city circuit",
            "jeddah",
            "marina bay",
            "miami international autodrome",
            "las vegas strip",
            "circuit gilles villeneuve",
            "albert park",
            "monaco",
        ),
    ),
    Category(
        "High-Degradation",
        keywords=(
            "circuit de barcelona",
            "catalunya",
            "bahrain international",
            "silverstone",
            "suzuka",
            "zandvoort",
            "losail",
            "lusail",
            "circuit of the americas",
            "cota",
            "paul ricard",
        ),
    ),
    Category(
        "Power-Sensitive",
        keywords=("hermanos rodriguez", "red bull ring", "monza", "spa", "mexico"),
    ),
    Category(
        "Technical/Traction-Limited",
        keywords=(
            "hungaroring",
            "autodromo enzo e dino",
            "imola",
            "sochi autodrom",
            "valencia",
            "shanghai international",
            "yas marina",
            "interlagos",
            "jose carlos pace",
        ),
    ),
)
OTHER_TRACK_TYPE = "Other"

# Input features of the outcome models, in feature vector order.
NUMERIC_FEATURES = (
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
CATEGORICAL_FEATURES = (
    "track_type",
    "strategy_type",
    "opening_compound",
    "last_compound",
)

# Numeric features available at race planning time.
PLAN_NUMERIC_FEATURES = (
    "grid_position",
    "num_stops",
    "first_pit_lap",
    "avg_stint_length",
)
