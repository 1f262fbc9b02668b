"""Normalize source file headers to canonical column names.

Each rule has two implementations: a string function for DataFrame column names, and a column expression
for headers stored as row values.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stintwise.functions.common import ColumnOrName, nested_literal
from stintwise.functions.text import WHITE_SPACE_CLASS, strip

# Maps alternative snake_case spellings to canonical column names.
HEADER_ALIASES = {
    "tyre_compound": "tire_compound",
    "stint_len": "stint_length",
    "total_pit_stops": "total_pitstops",
    "avg_pitstoptime": "avg_pit_stop_time",
    "avgpitstoptime": "avg_pit_stop_time",
    "humidity": "humidity_pct",
    "humidity_": "humidity_pct",
    "humidity_%": "humidity_pct",
}

# PascalCase names that cannot be derived by capitalizing each word.
PASCAL_EXCEPTIONS = {
    "air_temp_c": "AirTemp",
    "track_temp_c": "TrackTemp",
    "wind_speed_kmh": "WindSpeedKMH",
    "total_pitstops": "TotalPitStops",
}

# Matches headers such as '4' and '7_y', which are artifacts of pivots and merges.
MERGE_ARTIFACT_PATTERN = "^[0-9]+(_[xy])?$"


def snake_name(header: str) -> str:
    """The standard snake-case name of a header: ' Tyre/Compound ' gives 'tire_compound'."""
    name = "_".join(re.split(r"[\s/]+", header.strip().lower()))
    return HEADER_ALIASES.get(name, name)


def to_pascal_case(name: str, overrides: Mapping[str, str] = PASCAL_EXCEPTIONS) -> str:
    """Convert a snake_case name to PascalCase."""
    return overrides.get(name) or "".join(
        word[:1].upper() + word[1:] for word in name.split("_")
    )


def snake_name_of(header: ColumnOrName) -> Column:
    """Normalize a column of headers; the column expression equivalent of ``snake_name``."""
    name = F.lower(F.regexp_replace(strip(header), f"[{WHITE_SPACE_CLASS}/]+", "_"))
    return F.coalesce(
        F.try_element_at(nested_literal(HEADER_ALIASES, "map<string, string>"), name),
        name,
    )


def to_pascal_case_column(name: ColumnOrName) -> Column:
    """Convert a column of snake_case names; the column expression equivalent of ``to_pascal_case``."""
    words = F.transform(
        F.split(name, "_"),
        lambda word: F.concat(
            F.upper(F.left(word, F.lit(1))), F.substr(word, F.lit(2))
        ),
    )
    override = F.try_element_at(
        nested_literal(PASCAL_EXCEPTIONS, "map<string, string>"), name
    )
    return F.coalesce(override, F.array_join(words, ""))
