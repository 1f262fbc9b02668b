"""Rank and select scored plans by their integer ``points``.

A request has at most a few dozen plans, so window partitions stay small regardless of table size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.aggregates import first_by
from stintwise.functions.text import concat_parts
from stintwise.operators.ordering import top_k_per_group
from stintwise.session import get_shuffle_partitions

REPORT_SCHEMA = (
    "context_id bigint, track_type string, "
    "a_grid bigint, a_strategy_type string, a_compounds string, a_stints string, a_pit_laps string, a_points bigint, "
    "b_grid bigint, b_strategy_type string, b_compounds string, b_stints string, b_pit_laps string, b_points bigint, "
    "team_points bigint"
)


def repartition_by_request(contexts: DataFrame) -> DataFrame:
    """Repartition requests by ``context_id`` before expanding them into plans, to avoid downstream shuffles."""
    return contexts.repartition(
        get_shuffle_partitions(contexts.sparkSession), "context_id"
    )


def shortlist_plans(plans: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` plans per request and car, ranked in ``place``. Ties are broken by ``plan_id``."""
    return top_k_per_group(
        plans, ["context_id", "car"], [F.desc("points"), "plan_id"], size
    )


def select_pair_candidates(shortlists: DataFrame, max_points: int) -> DataFrame:
    """Keep the candidates for the best pair: each car's top plan, plus car B plans that may tie with it once capped."""
    may_tie = (F.col("car") == "B") & (F.col("points") >= max_points - 1)
    return shortlists.filter((F.col("place") == 1) | may_tie)


def cap_second_car(plans: DataFrame, max_points: int) -> DataFrame:
    """Cap car B at ``max_points - 1`` when car A's best plan reaches ``max_points``, since only one car can win."""
    car = F.col("car")
    best_points_a = F.max(F.when(car == "A", F.col("points"))).over(
        Window.partitionBy("context_id")
    )
    capped_points = F.when(
        (car == "B") & (best_points_a >= max_points),
        F.least("points", F.lit(max_points - 1)),
    )
    return plans.withColumn("points", F.coalesce(capped_points, "points"))


def _plan_report_columns(prefix: str) -> list[Column]:
    plan = F.col(prefix)
    third_stint = F.when(plan["num_stops"] == 2, plan["stint3_length"])
    fields = {
        "grid": plan["grid_position"],
        "strategy_type": plan["strategy_type"],
        "compounds": plan["plan_id"],
        "stints": concat_parts(
            plan["stint1_length"], plan["stint2_length"], third_stint
        ),
        "pit_laps": concat_parts(plan["first_pit_lap"], plan["second_pit_lap"]),
        "points": plan["points"],
    }
    return [value.alias(f"{prefix}_{name}") for name, value in fields.items()]


def best_joint_plan(plans: DataFrame, max_points: int) -> DataFrame:
    """Return the highest-scoring pair of plans for each request, after capping car B.

    Team points are additive, so the best pair consists of each car's best plan and no cross join is needed.
    Ties are broken by ``plan_id``. Requests where either car has no plan are dropped.
    """
    plan = F.struct(
        "track_type",
        "grid_position",
        "strategy_type",
        "plan_id",
        "num_stops",
        "first_pit_lap",
        "second_pit_lap",
        "stint1_length",
        "stint2_length",
        "stint3_length",
        "points",
    )
    sort_key = F.struct(-F.col("points").cast("double"), "plan_id")
    pairs = (
        cap_second_car(plans, max_points)
        .groupBy("context_id")
        .agg(
            first_by(plan, sort_key, where=F.col("car") == "A").alias("a"),
            first_by(plan, sort_key, where=F.col("car") == "B").alias("b"),
        )
    )
    report = pairs.dropna().select(
        "context_id",
        "a.track_type",
        *_plan_report_columns("a"),
        *_plan_report_columns("b"),
    )
    return report.withColumn("team_points", F.try_add("a_points", "b_points"))
