"""Racing domain rules as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.common import ColumnOrName, as_column
from stintwise.functions.labels import (
    normalize_category,
    classify_by_keywords,
    flag,
    map_labels,
)
from stintwise.functions.numbers import duration_seconds, finite
from stintwise.functions.text import (
    build_abbreviated_key,
    title_case_with_acronyms,
    title_with_fixups,
)


def race_key(race_name: ColumnOrName) -> Column:
    """Build the accent-sensitive join key for matching race names across the two sources."""
    return build_abbreviated_key(race_name, rules.RACE_ABBREVIATIONS)


def folded_race_key(race_name: ColumnOrName) -> Column:
    """Build an accent-insensitive race join key."""
    return build_abbreviated_key(race_name, rules.RACE_ABBREVIATIONS, fold=True)


def race_title(plain_race_name: ColumnOrName) -> Column:
    """Format a normalized race name as a title, such as 'USA GP'."""
    return title_case_with_acronyms(plain_race_name, rules.ACRONYMS)


def display_label(tidy_text: ColumnOrName) -> Column:
    """Format a cleaned label for display in reports."""
    return title_with_fixups(tidy_text, rules.ACRONYMS)


def canonical_compound(tire_compound: ColumnOrName) -> Column:
    """Normalize to one of the five standard tyre compounds; unrecognized values are returned in title case."""
    return normalize_category(tire_compound, rules.COMPOUNDS)


def track_type(circuit_name: ColumnOrName) -> Column:
    """Infer the track type from keywords in the circuit name."""
    return classify_by_keywords(
        circuit_name, rules.TRACK_TYPES, rules.OTHER_TRACK_TYPE, rules.UNKNOWN
    )


def strategy_type(num_stops: ColumnOrName) -> Column:
    """Map a pit stop count to its strategy label."""
    return map_labels(num_stops, rules.STRATEGY_LABELS, rules.MANY_STOPS_LABEL)


def timed_seconds(pit_duration: ColumnOrName) -> Column:
    """Parse a pit stop duration as seconds. Zero (an untimed stop) and unparseable values become null."""
    return F.nullif(duration_seconds(pit_duration), F.lit(0.0))


def is_podium(finish_position: ColumnOrName) -> Column:
    """Return 1 if the numeric finish position is in the top three, otherwise 0."""
    return flag(as_column(finish_position) <= rules.MAX_PODIUM_POSITION)


def is_points_finish(race_points: ColumnOrName) -> Column:
    """Return 1 if the result scored points, otherwise 0."""
    return flag(finite(race_points) > 0)
