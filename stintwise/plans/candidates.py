"""Candidate plan generation. Each planning request is expanded within its partition, without a join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.common import nested_literal
from stintwise.functions.draws import random_integer
from stintwise.functions.numbers import clamp
from stintwise.functions.racing import strategy_type
from stintwise.operators.columns import with_pushdown_barrier
from stintwise.plans.spec import Car, PlanSpec

PLAN_COLUMNS = (
    "context_id",
    "car",
    "plan_id",
    "track_type",
    "grid_position",
    "strategy_type",
    "opening_compound",
    "middle_compound",
    "last_compound",
    "num_stops",
    "first_pit_lap",
    "second_pit_lap",
    "stint1_length",
    "stint2_length",
    "stint3_length",
    "avg_stint_length",
)

_TEMPLATE_TYPE = """array<struct<
    plan_id: string, num_stops: bigint, opening_compound: string, middle_compound: string,
    last_compound: string, min_laps: array<bigint>, max_laps: array<bigint>>>"""


def plan_id(sequence: Sequence[str]) -> str:
    """Build a plan ID from the initials of its compounds, such as 'M/S/H'."""
    return "/".join(compound[0] for compound in sequence)


def _build_plan_templates(spec: PlanSpec) -> Column:
    templates = [
        {
            "plan_id": plan_id(sequence),
            "num_stops": len(sequence) - 1,
            "opening_compound": sequence[0],
            "middle_compound": sequence[1] if len(sequence) == 3 else None,
            "last_compound": sequence[-1],
            "min_laps": [spec.stint_laps[compound].low for compound in sequence],
            "max_laps": [spec.stint_laps[compound].high for compound in sequence],
        }
        for sequence in spec.sequences()
    ]
    return nested_literal(templates, _TEMPLATE_TYPE)


def _build_car_struct(name: str, car: Car, grid_position: Column) -> Column:
    requires_two_stops = grid_position >= F.lit(car.two_stops_from)
    return F.struct(
        F.lit(name).alias("car"),
        grid_position.cast("bigint").alias("grid_position"),
        F.lit(car.offset).alias("offset"),
        F.when(requires_two_stops, 2).otherwise(1).alias("min_stops"),
    )


def _sample_stint_laps(spec: PlanSpec, stint_index: int) -> Column:
    low = F.get("min_laps", stint_index)
    high = F.get("max_laps", stint_index)
    return random_integer(
        low, high, spec.seed, "context_id", "car", "plan_id", F.lit(stint_index)
    )


def expand_plan_templates(contexts_df: DataFrame, spec: PlanSpec) -> DataFrame:
    """Expand each request with a ``track_type`` to a row per car and eligible compound sequence, without pit laps."""
    cars = F.array(
        *[
            _build_car_struct(name, car, F.col(f"grid_{name.lower()}"))
            for name, car in spec.cars.items()
        ]
    )
    per_car_df = (
        contexts_df.dropna(subset=["track_type"])
        .select("*", F.inline(cars))
        .drop("grid_a", "grid_b")
    )
    num_stops = F.col("num_stops")
    eligible_df = per_car_df.select("*", F.inline(_build_plan_templates(spec))).filter(
        num_stops >= F.col("min_stops")
    )
    return eligible_df.withColumns(
        {
            "strategy_type": strategy_type(num_stops),
            "avg_stint_length": spec.race_laps / (num_stops + 1),
        }
    )


def candidate_plans(contexts_df: DataFrame, spec: PlanSpec) -> DataFrame:
    """Generate all plans for both cars of each request with a ``track_type``, starting from ``grid_a`` and ``grid_b``.

    Every stint length but the last is sampled from its compound's range, and the last stint covers the remaining laps.
    Sampling depends only on the seed, the ``context_id``, the car and the plan. Lengths are never negative,
    and two-stop plans with an empty stint are dropped.
    """
    templates_df = expand_plan_templates(
        contexts_df.select("context_id", "track_type", "grid_a", "grid_b"), spec
    )
    is_two_stop = F.col("num_stops") == 2
    sampled_cols = {
        "opening_laps": _sample_stint_laps(spec, 0) + F.col("offset"),
        "middle_laps": F.when(is_two_stop, _sample_stint_laps(spec, 1)),
    }
    sampled_df = with_pushdown_barrier(templates_df, sampled_cols)
    opening_laps = clamp("opening_laps", low=0)
    middle_laps = F.col("middle_laps")
    remaining_laps = clamp(
        spec.race_laps - opening_laps - F.zeroifnull(middle_laps), low=0
    )
    feasible_df = sampled_df.filter(
        ~is_two_stop | (F.least(opening_laps, middle_laps, remaining_laps) > 0)
    )
    return feasible_df.withColumns(
        {
            "first_pit_lap": opening_laps,
            "second_pit_lap": opening_laps + middle_laps,
            "stint1_length": opening_laps,
            "stint2_length": F.coalesce(middle_laps, remaining_laps),
            "stint3_length": F.when(is_two_stop, remaining_laps).otherwise(0),
        }
    ).select(*PLAN_COLUMNS)
