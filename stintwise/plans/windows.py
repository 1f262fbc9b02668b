"""Find each car's optimal first pit lap by exact search rather than random sampling.

A forest's prediction is constant between split thresholds, so a plan's valid laps fall into a few intervals and
only one lap per interval needs scoring. Each scenario (car, track type and grid position) is scored once,
regardless of how many requests share it.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.aggregates import first_by
from stintwise.functions.common import nested_literal
from stintwise.functions.numbers import round_to_integer
from stintwise.models.estimators import Regressor
from stintwise.models.trees import Trees
from stintwise.operators.joins import join_null_safe
from stintwise.plans.candidates import candidate_plans, expand_plan_templates, plan_id
from stintwise.plans.spec import PlanSpec
from stintwise.sources.scratch import materialize

WINDOW_SCHEMA = (
    "context_id bigint, car string, track_type string, grid_position bigint, plan_id string, first_pit_lap bigint, "
    "window_first bigint, window_last bigint, prediction double, points bigint, gain double"
)

_SCENARIO_KEYS = ("car", "track_type", "grid_position")
_PLAN_KEYS = (*_SCENARIO_KEYS, "plan_id")


def _lap_intervals(trees: Trees, laps: range) -> Iterator[dict[str, int]]:
    for _, group in groupby(
        zip(trees.intervals_of("first_pit_lap", laps), laps), itemgetter(0)
    ):
        interval_laps = [lap for _, lap in group]
        yield {"first_pit_lap": interval_laps[0], "last_lap": interval_laps[-1]}


def _score_lap_intervals(
    contexts: DataFrame, forest: Regressor, spec: PlanSpec
) -> DataFrame:
    """Compute ``prediction`` and ``points`` per scenario, plan and interval (``first_pit_lap`` to ``last_lap``)."""
    trees = Trees.of(contexts.sparkSession, forest)
    intervals = {
        name
        + plan_id(sequence): list(
            _lap_intervals(trees, spec.first_pit_laps(sequence, car))
        )
        for name, car in spec.cars.items()
        for sequence in spec.sequences()
    }
    interval_map = nested_literal(
        intervals, "map<string, array<struct<first_pit_lap: bigint, last_lap: bigint>>>"
    )
    plans = expand_plan_templates(
        contexts.select("track_type", "grid_a", "grid_b").distinct(), spec
    ).distinct()
    candidates = plans.select("*", F.inline(interval_map[F.concat("car", "plan_id")]))
    scored = forest.predict(candidates).select(
        *_PLAN_KEYS, "first_pit_lap", "last_lap", "prediction"
    )
    return scored.withColumn("points", round_to_integer("prediction"))


def _select_best_windows(intervals: DataFrame) -> DataFrame:
    """Return each scenario's best candidate and the contiguous laps with equal points. The spec bounds group sizes."""
    lap_window = Window.partitionBy(*_PLAN_KEYS).orderBy("first_pit_lap")
    changes = intervals.repartition(*_SCENARIO_KEYS).withColumn(
        "change", F.col("points") != F.lag("points").over(lap_window)
    )
    run_window = Window.partitionBy(*_PLAN_KEYS, "run")
    runs = changes.withColumn("run", F.count_if("change").over(lap_window)).withColumns(
        {
            "window_first": F.min("first_pit_lap").over(run_window),
            "window_last": F.max("last_lap").over(run_window),
        }
    )
    candidate = F.struct(
        "plan_id",
        "first_pit_lap",
        "window_first",
        "window_last",
        "prediction",
        "points",
    )
    best = first_by(
        candidate, F.struct(-F.col("prediction"), "plan_id", "first_pit_lap")
    )
    return (
        runs.groupBy(*_SCENARIO_KEYS)
        .agg(best.alias("best"))
        .select(*_SCENARIO_KEYS, "best.*")
    )


def find_pit_windows(
    contexts: DataFrame, forest: Regressor, spec: PlanSpec
) -> DataFrame:
    """Return the plan and first pit lap that maximise the prediction within the spec, per request and car.

    Ties are broken by smallest ``plan_id``, then earliest lap. Every lap from ``window_first`` to ``window_last``
    yields the same integer ``points``. ``gain`` is the improvement in prediction over the best sampled plan.
    """
    intervals = materialize(_score_lap_intervals(contexts, forest, spec))
    lap_scores = intervals.withColumn(
        "first_pit_lap", F.explode(F.sequence("first_pit_lap", "last_lap"))
    )
    sampled = join_null_safe(
        candidate_plans(contexts, spec),
        lap_scores,
        [*_PLAN_KEYS, "first_pit_lap"],
        "inner",
    )
    baselines = sampled.groupBy("context_id", *_SCENARIO_KEYS).agg(
        F.max("prediction").alias("best_drawn")
    )
    best = join_null_safe(
        baselines, materialize(_select_best_windows(intervals)), _SCENARIO_KEYS
    )
    return best.withColumn("gain", F.col("prediction") - F.col("best_drawn")).drop(
        "best_drawn"
    )
