"""Walk-forward backtest: compare each drive's actual strategy with the plan recommended from earlier seasons."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.aggregates import first_by
from stintwise.functions.common import all_of
from stintwise.jobs.predict import POINTS, Task, build_modelling_table
from stintwise.jobs.prescribe import DEFAULT_PLANS, PLAN_FEATURES, PLAN_FOREST
from stintwise.models.estimators import ForestSpec, TrainingSet, fit_forest_regressor
from stintwise.operators.joins import join_null_safe
from stintwise.plans.candidates import candidate_plans
from stintwise.plans.spec import PlanSpec
from stintwise.session import map_concurrently
from stintwise.sources.schemas import ANALYSIS
from stintwise.sources.scratch import materialize
from stintwise.sources.tables import require_columns

_DRIVE = (*rules.DRIVE_NAME_COLUMNS, "track_type")
_STRATEGY_COLUMNS = ("strategy_type", "opening_compound", "last_compound")
_SCENARIO_COLUMNS = ("season", *PLAN_FEATURES)


def _aggregate_drives(df: DataFrame) -> DataFrame:
    """Return one row per drive with its mean points and its features, which are constant within a drive."""
    features = F.min(
        F.struct(*[name for name in PLAN_FEATURES if name not in _DRIVE])
    ).alias("features")
    drives_df = df.groupBy(*_DRIVE).agg(F.avg(POINTS).alias(POINTS), features)
    return drives_df.select(*_DRIVE, POINTS, "features.*")


def _generate_candidate_plans(drives_df: DataFrame, spec: PlanSpec) -> DataFrame:
    """Generate car A's candidate plans for each drive, using the drive key as ``context_id``."""
    grid = F.col("grid_position")
    contexts_df = drives_df.withColumns(
        {"context_id": F.struct(*_DRIVE), "grid_a": grid, "grid_b": grid}
    )
    return (
        candidate_plans(contexts_df, spec)
        .filter(F.col("car") == "A")
        .withColumn("season", F.col("context_id.season"))
    )


def _score_scenarios(
    modelling_df: DataFrame,
    scenarios_df: DataFrame,
    seasons: list[int],
    forest: ForestSpec,
) -> DataFrame:
    """Add a ``prediction`` to each season's scenarios, from a forest fit on the ``n_train`` rows of earlier seasons."""

    def build_training_set(season: int) -> TrainingSet:
        split_df = modelling_df.withColumn("is_test", F.col("season") >= season)
        return Task.from_split(split_df, POINTS, rules.PLAN_NUMERIC_FEATURES).training

    scored_dfs = [
        scenarios_df.limit(0).selectExpr(
            "*", "double(NULL) AS prediction", "bigint(NULL) AS n_train"
        )
    ]
    for season, training_set in zip(
        seasons,
        map_concurrently(modelling_df.sparkSession, build_training_set, seasons),
    ):
        predictions_df = fit_forest_regressor(training_set, forest).predict(
            scenarios_df.filter(F.col("season") == season)
        )
        scored_dfs.append(
            materialize(predictions_df).withColumn(
                "n_train", F.lit(training_set.n_rows)
            )
        )
    return reduce(DataFrame.union, scored_dfs)


def backtest_plans(
    analysis: DataFrame,
    spec: PlanSpec = DEFAULT_PLANS,
    forest: ForestSpec = PLAN_FOREST,
) -> DataFrame:
    """Return one row per drive after the first season, scored by a random forest trained only on earlier seasons.

    ``run_prediction`` is the predicted points for the actual strategy, and ``plan_prediction`` for the best candidate
    plan, with ties broken by the smallest ``plan_id``. ``followed`` is true if the drive matches the plan's number of
    stops and its opening and last compounds. Scenarios are deduplicated, so a forest scores each feature vector once.
    """
    require_columns(
        analysis, ANALYSIS.name, (*rules.DRIVE_NAME_COLUMNS, POINTS, *PLAN_FEATURES)
    )
    modelling_df = build_modelling_table(analysis, PLAN_FEATURES).dropna(
        subset=["season", POINTS]
    )
    test_seasons = sorted(
        season for (season,) in modelling_df.select("season").distinct().collect()
    )[1:]
    drives_df = materialize(
        _aggregate_drives(modelling_df.filter(F.col("season").isin(test_seasons)))
    )
    plans_df = _generate_candidate_plans(drives_df, spec)
    scenarios_df = materialize(
        drives_df.select(*_SCENARIO_COLUMNS)
        .union(plans_df.select(*_SCENARIO_COLUMNS))
        .distinct()
    )
    scores_df = _score_scenarios(modelling_df, scenarios_df, test_seasons, forest)

    plan = F.struct("plan_id", "first_pit_lap", "prediction", *_STRATEGY_COLUMNS)
    best_plan = first_by(plan, F.struct(-F.col("prediction"), "plan_id")).alias("plan")
    best_plans_df = (
        join_null_safe(plans_df, scores_df, _SCENARIO_COLUMNS)
        .groupBy("context_id")
        .agg(best_plan)
        .select("context_id.*", "plan")
    )
    return join_null_safe(
        join_null_safe(drives_df, scores_df, _SCENARIO_COLUMNS), best_plans_df, _DRIVE
    ).select(
        *_DRIVE,
        "grid_position",
        POINTS,
        "n_train",
        F.col("prediction").alias("run_prediction"),
        "plan.plan_id",
        F.col("plan.first_pit_lap").alias("plan_pit_lap"),
        F.col("plan.prediction").alias("plan_prediction"),
        all_of(F.equal_null(name, f"plan.{name}") for name in _STRATEGY_COLUMNS).alias(
            "followed"
        ),
    )
