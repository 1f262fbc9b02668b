"""DuckDB expression builders shared by the reference SQL modules.

The SQL is an independent implementation of each query for tests to compare against. It shares only the
category definitions with the library, and favours being easy to verify over scalability.
"""

import unicodedata
from collections.abc import Iterable, Sequence

from stintwise.functions.labels import Category
from stintwise.rules import COMPOUNDS, TRACK_TYPES

_WHITESPACE_PATTERN = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"

TELEMETRY_INTEGER_COLUMNS = (
    "season",
    "laps",
    "finish_position",
    "total_pit_stops_source",
    "stint",
    "stint_length",
    "pit_lap",
)
TELEMETRY_DOUBLE_COLUMNS = (
    "avg_pit_stop_time",
    "air_temp_c",
    "track_temp_c",
    "humidity_pct",
    "wind_speed_kmh",
    "lap_time_variation",
    "total_pit_stops",
    "tire_usage_aggression",
    "fast_lap_attempts",
    "position_changes",
    "driver_aggression_score",
)
TELEMETRY_STRING_COLUMNS = (
    "race_name",
    "driver_name",
    "constructor_name",
    "race_date",
    "time_of_race",
    "locality",
    "country",
    "abbreviation",
    "tire_compound",
    "pit_time",
)


def expand_template(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Render the template once per name, substituting the name for every '@', and join the results."""
    return separator.join(template.replace("@", str(name)) for name in names)


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_whitespace(text: str) -> str:
    """Trim the text and collapse each run of whitespace to a single space."""
    return f"trim(regexp_replace({text}, '{_WHITESPACE_PATTERN}+', ' ', 'g'))"


def fold_to_ascii(text: str) -> str:
    """Apply NFKD to Latin text and drop non-ASCII characters. DuckDB strips accents but ignores compatibility forms."""
    for char in map(chr, [*range(0xA0, 0x180), *range(0xFB00, 0xFB07)]):
        decomposed = unicodedata.normalize("NFKD", char)
        if unicodedata.decomposition(char).startswith("<") and any(
            map(str.isascii, decomposed)
        ):
            text = f"replace({text}, chr({ord(char)}), '{''.join(filter(str.isascii, decomposed))}')"
    return f"regexp_replace(strip_accents({text}), '[^[:ascii:]]', '', 'g')"


def normalize_text(text: str) -> str:
    """Fold to ASCII, then normalise whitespace."""
    return normalize_whitespace(fold_to_ascii(text))


def title_case(text: str) -> str:
    """Uppercase the first letter of each run of letters and lowercase the rest."""
    tokens = rf"regexp_extract_all({text}, '\pL+|\PL+|^$')"
    return f"list_aggregate(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), 'string_agg', '')"


def race_title(normalized_text: str) -> str:
    """Convert to title case and uppercase acronyms that appear as whole words."""
    text = title_case(normalized_text)
    for acronym in ("Gp", "Usa", "Uk"):
        text = rf"regexp_replace({text}, '\b{acronym}\b', '{acronym.upper()}', 'g')"
    return text


def display_label(text: str) -> str:
    """Normalise whitespace, convert to title case and uppercase acronyms, even within longer words."""
    return f"replace(replace(replace({title_case(normalize_whitespace(text))}, 'Gp', 'GP'), 'Usa', 'USA'), 'Uk', 'UK')"


def race_key(text: str) -> str:
    """Build the join key for a race name."""
    return normalize_whitespace(f"replace(lower({text}), 'grand prix', 'gp')")


FULL_NAME = f"nullif(concat_ws(' ', nullif({trim_whitespace('forename')}, ''), nullif({trim_whitespace('surname')}, '')), '')"


def nullify_non_finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def nullify_missing_markers(text: str) -> str:
    """Replace missing-value markers with null."""
    return f"(CASE WHEN {text} NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN {text} END)"


def parse_number(text: str) -> str:
    """Parse a decimal number, returning null for invalid input."""
    numeric_text = rf"regexp_extract({trim_whitespace(text)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    return nullify_non_finite(f"try_cast({numeric_text} AS DOUBLE)")


def parse_duration_seconds(text: str) -> str:
    """Parse a duration into seconds, returning null for invalid input."""
    minutes, seconds = (
        rf"try_cast(regexp_extract({trim_whitespace(text)}, '^(?:([0-9]+):)?([0-9]+(?:\.[0-9]+)?)$', {group}) AS DOUBLE)"
        for group in (1, 2)
    )
    return f"(coalesce({minutes}, 0) * 60 + {seconds})"


def parse_date(text: str) -> str:
    """Parse a YYYY-MM-DD date into a midnight timestamp, returning null for invalid input."""
    return rf"try_cast(regexp_extract({trim_whitespace(text)}, '^\d\d\d\d-\d\d-\d\d$') AS DATE)::TIMESTAMP"


def round_half_even(value: str, decimals: int = 0) -> str:
    """Round half to even at ``decimals`` places by scaling, rounding and scaling back."""
    return f"(round_even(({value})::DOUBLE * {10**decimals}, 0) / {10**decimals})"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, otherwise 0."""
    return f"(CASE WHEN {condition} THEN 1 ELSE 0 END)"


def strategy_label(num_stops: str) -> str:
    """Map a pit stop count to its strategy label."""
    return f"(CASE WHEN {num_stops} = 0 THEN 'NoStop' WHEN {num_stops} IN (1, 2, 3) THEN {num_stops} || '-stop' ELSE '3+-stop' END)"


def _category_case_branches(key: str, categories: Iterable[Category]) -> str:
    branches = []
    for category in categories:
        patterns = [
            *(f"%{keyword}%" for keyword in category.keywords),
            *category.aliases,
        ]
        condition = expand_template(f"lower({key}) LIKE '@'", patterns, " OR ")
        branches.append(f"WHEN {condition} THEN '{category.label}'")
    return " ".join(branches)


def normalize_compound(text: str) -> str:
    """Map a tyre compound to its canonical name."""
    return f"""list_transform([{normalize_text(text)}], lambda spelling:
        CASE {_category_case_branches("spelling", COMPOUNDS)} ELSE {title_case("spelling")} END)[1]"""


def track_type(text: str) -> str:
    """Map a circuit name to its track type."""
    return f"""list_transform([{normalize_text(text)}], lambda circuit:
        CASE WHEN circuit IS NULL THEN 'Unknown' {_category_case_branches("circuit", TRACK_TYPES)} ELSE 'Other' END)[1]"""


def impute_median(table: str, columns: Sequence[str], scope: str = "TRUE") -> str:
    """Impute nulls with the season median, then any remaining nulls with the median of the imputed column."""
    by_season = expand_template(
        "coalesce(@, CASE WHEN season IS NOT NULL THEN median(@::DOUBLE) OVER season END) AS @",
        columns,
    )
    overall = expand_template("coalesce(@, median(@) OVER whole) AS @", columns)
    return f"""
        SELECT * REPLACE ({overall})
        FROM (SELECT * REPLACE ({by_season}) FROM {table} WINDOW season AS (PARTITION BY {scope}, season))
        WINDOW whole AS (PARTITION BY {scope})"""


def column_mode(column: str, table: str) -> str:
    """Return the mode of a column in ``table``, breaking ties by the smallest value."""
    return f"(SELECT {column} FROM {table} GROUP BY 1 HAVING {column} IS NOT NULL ORDER BY count(*) DESC, 1 LIMIT 1)"


def unpivot(table: str, columns: Sequence[str], value_type: str) -> str:
    """Unpivot the columns into ``column_name`` and ``value`` rows, keeping nulls."""
    return expand_template(
        f"SELECT '@' AS column_name, @::{value_type} AS value FROM {table}",
        columns,
        " UNION ALL ",
    )


TIMED_STOPS = f"(SELECT *, {parse_duration_seconds('pit_duration')} AS pit_seconds FROM pit_stops WHERE pit_seconds BETWEEN 1 AND 60)"
PARSED_RESULTS = (
    f"(SELECT *, {parse_number('finish_position')} AS place_no FROM race_results)"
)
DRIVERS_WITH_NAME = f"(SELECT *, {FULL_NAME} AS driver_name FROM drivers)"
RACES_WITH_KEY = (
    f"(SELECT *, race_year AS season, {race_key('race_name')} AS race_key FROM races)"
)
TELEMETRY_WITH_KEY = f"(SELECT *, {race_key('race_name')} AS race_key FROM telemetry)"
