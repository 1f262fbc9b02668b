"""Join keys and lookups that link the championship tables (keyed by ID) to telemetry (keyed by season and names).

Join keys are derived on the dimension tables before joining, so they are computed once per name, not per fact row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.racing import folded_race_key, race_key, track_type
from stintwise.functions.text import fold_accents, full_name, match_key, strip
from stintwise.operators.columns import with_pushdown_barrier
from stintwise.operators.joins import (
    join_null_safe,
    lookup_dimensions,
    build_unique_lookup,
)
from stintwise.operators.ordering import first_per_key
from stintwise.operators.sieves import should_prefilter, prefilter_for_join
from stintwise.sources.scratch import materialize
from stintwise.sources.tables import Sources

NAME_KEY = ("season", "race_key", "driver_name")
GRID_KEY = ("season", "folded_race_key", "folded_driver_name")
RACE_HASH = "_race_hash"
_FUZZY_KEY = ("season", "folded_race_key", "driver_key")


def with_race_key(races: DataFrame) -> DataFrame:
    """Add ``season`` and ``race_key`` to the races table."""
    return with_pushdown_barrier(
        races.selectExpr("*", "race_year AS season"),
        {"race_key": race_key("race_name")},
    )


def with_driver_name(drivers: DataFrame) -> DataFrame:
    """Add each driver's full name as ``driver_name``."""
    return with_pushdown_barrier(
        drivers, {"driver_name": full_name("forename", "surname")}
    )


def keyed_telemetry(telemetry: DataFrame) -> DataFrame:
    """Add ``race_key`` to the telemetry table."""
    return with_pushdown_barrier(telemetry, {"race_key": race_key("race_name")})


def with_name_key(facts: DataFrame, sources: Sources) -> DataFrame:
    """Look up the ``NAME_KEY`` columns by ``race_id`` and ``driver_id``. Unmatched IDs produce nulls."""
    races = with_race_key(sources["races"]).select("race_id", "season", "race_key")
    drivers = with_driver_name(sources["drivers"]).select("driver_id", "driver_name")
    return lookup_dimensions(facts, [(races, "race_id"), (drivers, "driver_id")])


def get_drive_teams(race_results: DataFrame) -> DataFrame:
    """Return the distinct combinations of drive and constructor."""
    return race_results.select(*rules.DRIVE_ID_COLUMNS, "constructor_id").distinct()


def get_race_track_types(sources: Sources) -> DataFrame:
    """Return the ``circuit_id`` and ``track_type`` of each race."""
    circuits = sources["circuits"].select(
        "circuit_id", track_type("circuit_name").alias("track_type")
    )
    races = lookup_dimensions(sources["races"], [(circuits, "circuit_id")])
    return races.select("race_id", "circuit_id", "track_type").fillna(
        {"track_type": rules.UNKNOWN}
    )


def _with_folded_race_key(df: DataFrame) -> DataFrame:
    return with_pushdown_barrier(df, {"folded_race_key": folded_race_key("race_name")})


def _folded_driver_name() -> Column:
    return strip(fold_accents("driver_name"))


def _with_folded_driver_name(df: DataFrame) -> DataFrame:
    return with_pushdown_barrier(df, {"folded_driver_name": _folded_driver_name()})


def build_grid_lookup(
    sources: Sources, wanted_by: DataFrame | None = None
) -> DataFrame:
    """Build a lookup by ``GRID_KEY`` of ``n_grids`` (distinct grid positions) and ``grid_position`` (if unique).

    If ``wanted_by`` is given, only its keys are computed; it must have season, race name and driver name columns.
    In that case, a large results table is prefiltered to the requested drivers before the join.
    """
    races = _with_folded_race_key(
        sources["races"].withColumnRenamed("race_year", "season")
    )
    drivers = _with_folded_driver_name(with_driver_name(sources["drivers"]))
    results = sources["race_results"]
    if wanted_by is not None and should_prefilter(results):
        driver_names = _with_folded_driver_name(
            wanted_by.select("driver_name").distinct()
        )
        matched_drivers = drivers.select("driver_id", "folded_driver_name").join(
            driver_names, "folded_driver_name", "left_semi"
        )
        drivers = materialize(matched_drivers)
        results = prefilter_for_join(results, drivers, ["driver_id"])
    grid_positions = (
        results.join(races, "race_id")
        .join(drivers, "driver_id")
        .withColumnRenamed("grid", "grid_position")
    )
    if wanted_by is not None:
        drives = _with_folded_driver_name(
            _with_folded_race_key(
                wanted_by.select(*rules.DRIVE_NAME_COLUMNS).distinct()
            )
        )
        grid_positions = grid_positions.join(drives, list(GRID_KEY), "left_semi")
    return build_unique_lookup(grid_positions, GRID_KEY, "grid_position", "n_grids")


def grid_conflicts(lookup: DataFrame) -> DataFrame:
    """Return the keys from ``build_grid_lookup`` that have conflicting grid positions."""
    return lookup.filter(F.col("n_grids") > 1).drop("grid_position")


def with_grid_position(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``grid_position`` and ``n_grids`` to rows that have a season, race name and driver name."""
    joined_df = join_null_safe(
        _with_folded_driver_name(_with_folded_race_key(df)), lookup, GRID_KEY
    )
    return joined_df.drop("folded_race_key", "folded_driver_name").fillna(
        {"n_grids": 0}
    )


def _race_hash() -> Column:
    return F.xxhash64("season", "folded_race_key")


def estimate_shuffle_sizes(counts: DataFrame, lookup: DataFrame) -> tuple[int, int]:
    """Return the total and the largest per-race row count that ``repartition_by_race_with_grid`` would shuffle.

    ``counts`` must have a ``count`` column along with the season and race name.
    """
    input_counts = _with_folded_race_key(counts).select(
        _race_hash().alias(RACE_HASH), "count"
    )
    race_sizes = (
        input_counts.union(lookup.select(_race_hash(), F.lit(1)))
        .groupBy(RACE_HASH)
        .agg(F.sum("count").alias("size"))
    )
    return tuple(
        race_sizes.agg(F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))).first()
    )


def repartition_by_race_with_grid(
    df: DataFrame, lookup: DataFrame, n_partitions: int
) -> DataFrame:
    """Repartition by a new ``RACE_HASH`` column and add ``grid_position`` in the same shuffle.

    The lookup is unioned with the input because a join would shuffle the wide rows a second time, by driver.
    """
    lookup_rows = lookup.select(
        *GRID_KEY, "grid_position", F.lit(True).alias("_is_slot")
    )
    key_columns = {
        "folded_race_key": folded_race_key("race_name"),
        "folded_driver_name": _folded_driver_name(),
    }
    combined_df = df.withColumns(key_columns).unionByName(
        lookup_rows, allowMissingColumns=True
    )
    partitioned_df = combined_df.withColumn(RACE_HASH, _race_hash()).repartition(
        n_partitions, RACE_HASH
    )
    # Lead with a hash so the window's sort compares the remaining keys only on ties.
    drive_window = Window.partitionBy(F.xxhash64(*GRID_KEY), RACE_HASH, *GRID_KEY)
    enriched_df = partitioned_df.withColumn(
        "grid_position", F.max("grid_position").over(drive_window)
    )
    return enriched_df.filter(F.isnull("_is_slot")).drop(
        "_is_slot", "folded_race_key", "folded_driver_name"
    )


def stops_matched_to_stints(sources: Sources) -> DataFrame:
    """Join each pit stop to the earliest record of the stint it ends, and count the matching records."""
    join_keys = [*NAME_KEY, "stop_no"]
    order_by = ["recorded_at", "tire_compound", "stint_length"]
    stints = keyed_telemetry(sources["telemetry"]).withColumnRenamed("stint", "stop_no")
    stints = stints.dropna(subset=[*rules.DRIVE_NAME_COLUMNS, "stop_no"]).select(
        *join_keys, *order_by
    )
    joined_df = join_null_safe(
        with_name_key(sources["pit_stops"], sources),
        first_per_key(stints, join_keys, order_by, "n"),
        join_keys,
    )
    return joined_df.select(
        *rules.STOP_ID_COLUMNS,
        "pit_lap",
        "tire_compound",
        "stint_length",
        F.zeroifnull("n").alias("n_matches")
    )


def compute_match_coverage(sources: Sources) -> DataFrame:
    """Count the results per season that match telemetry on ``NAME_KEY``, only on the fuzzy key, or not at all."""
    races = _with_folded_race_key(with_race_key(sources["races"]))
    drivers = with_driver_name(sources["drivers"]).withColumn(
        "driver_key", match_key("driver_name")
    )
    results = (
        sources["race_results"]
        .join(races, "race_id")
        .join(drivers, "driver_id", "left")
    )

    drives = keyed_telemetry(
        sources["telemetry"].select(*rules.DRIVE_NAME_COLUMNS).dropna().distinct()
    )
    drives = _with_folded_race_key(drives).withColumn(
        "driver_key", match_key("driver_name")
    )
    for join_keys, flag_column in ((NAME_KEY, "exact"), (_FUZZY_KEY, "loose")):
        results = join_null_safe(
            results,
            drives.select(*join_keys).distinct().withColumn(flag_column, F.lit(True)),
            join_keys,
        )

    is_exact_match = F.isnotnull("exact")
    is_fuzzy_match = F.isnotnull("loose")
    return results.groupBy("race_year").agg(
        F.count("*").alias("n_results"),
        F.count_if(is_exact_match).alias("n_matched"),
        F.count_if(~is_exact_match & is_fuzzy_match).alias("n_loose_only"),
        F.count_if(~is_exact_match & ~is_fuzzy_match).alias("n_unmatched"),
    )
