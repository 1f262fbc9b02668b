"""Fuzzy matching for telemetry that the exact name join misses because a race or driver name is misspelled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.text import match_key, replace_all
from stintwise.jobs.linking import (
    NAME_KEY,
    with_race_key,
    keyed_telemetry,
    with_driver_name,
)
from stintwise.operators.columns import with_pushdown_barrier
from stintwise.operators.joins import join_null_safe
from stintwise.operators.similarity import find_closest_matches
from stintwise.sources.scratch import materialize
from stintwise.sources.tables import Sources

MAX_EDIT_DISTANCE = 4

_NORMALIZED_NAME_COLUMNS = ("loose_race", "loose_driver")


def _normalize_name(col_name: str) -> Column:
    """Strip accents and normalize case and whitespace in a name, returning null if the result is empty."""
    return F.nullif(match_key(col_name), F.lit(""))


def _with_normalized_race(df: DataFrame) -> DataFrame:
    return with_pushdown_barrier(
        df,
        {
            "loose_race": replace_all(
                _normalize_name("race_name"), rules.RACE_ABBREVIATIONS
            )
        },
    )


def _with_normalized_driver(df: DataFrame) -> DataFrame:
    return with_pushdown_barrier(df, {"loose_driver": _normalize_name("driver_name")})


def _get_reference_drives(sources: Sources) -> DataFrame:
    """Return the distinct race result drives that have a driver name, with their IDs and exact and normalized names."""
    races = _with_normalized_race(with_race_key(sources["races"]))
    drivers = _with_normalized_driver(
        with_driver_name(sources["drivers"]).dropna(subset=["driver_name"])
    )
    drives = sources["race_results"].select(*rules.DRIVE_ID_COLUMNS).distinct()
    return (
        drives.join(races, "race_id")
        .join(drivers, "driver_id")
        .select(*rules.DRIVE_ID_COLUMNS, *NAME_KEY, *_NORMALIZED_NAME_COLUMNS)
    )


def fuzzy_match_names(
    sources: Sources, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return one row per telemetry drive missed by the exact name join, with its closest match in the same season.

    ``distance`` is the combined edit distance of the normalized race and driver names, or null if no candidate is
    within ``max_distance``. ``n_best`` counts the candidates at that distance. ``race_id`` and ``driver_id`` are set
    only if there is exactly one, so ambiguous matches are reported but left unresolved.
    """
    reference_drives = materialize(_get_reference_drives(sources))
    telemetry_drives = keyed_telemetry(
        sources["telemetry"].select(*rules.DRIVE_NAME_COLUMNS).dropna().distinct()
    )
    unmatched = materialize(
        _with_normalized_driver(
            _with_normalized_race(
                telemetry_drives.join(reference_drives, list(NAME_KEY), "left_anti")
            )
        )
    )
    candidates = reference_drives.drop("race_key", "driver_name")
    closest_matches = find_closest_matches(
        unmatched, candidates, ["season"], _NORMALIZED_NAME_COLUMNS, max_distance
    )
    id_columns = [
        F.when(F.col("n_best") == 1, F.col("match")[name]).alias(name)
        for name in rules.DRIVE_ID_COLUMNS
    ]
    joined = join_null_safe(
        unmatched, closest_matches, ["season", *_NORMALIZED_NAME_COLUMNS]
    )
    return joined.select(
        *rules.DRIVE_NAME_COLUMNS,
        *id_columns,
        "distance",
        F.zeroifnull("n_best").alias("n_best"),
    )


def correct_telemetry_names(sources: Sources, matches: DataFrame) -> DataFrame:
    """Replace the names of matched telemetry drives with the championship's spelling so that they join in the merge."""
    races = sources["races"].select("race_id", F.col("race_name").alias("_race_name"))
    drivers = with_driver_name(sources["drivers"]).select(
        "driver_id", F.col("driver_name").alias("_driver_name")
    )
    name_mapping = (
        matches.select(*rules.DRIVE_NAME_COLUMNS, *rules.DRIVE_ID_COLUMNS)
        .join(races, "race_id")
        .join(drivers, "driver_id")
    )
    joined = join_null_safe(
        sources["telemetry"],
        name_mapping.drop(*rules.DRIVE_ID_COLUMNS),
        rules.DRIVE_NAME_COLUMNS,
    )
    corrected_names = {
        name: F.coalesce(f"_{name}", name) for name in ("race_name", "driver_name")
    }
    return joined.withColumns(corrected_names).select(*sources["telemetry"].columns)
