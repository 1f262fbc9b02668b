import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stintwise.functions.numbers import Range
from stintwise.jobs import prescribe
from stintwise.jobs.backtest import backtest_plans
from stintwise.models.estimators import ForestSpec
from stintwise.models.trees import Trees
from stintwise.plans.spec import Car, PlanSpec
from tests.helpers import collect_row_counts

REQUESTS_SCHEMA = "context_id bigint, track_type string, grid_a bigint, grid_b bigint"
OPTIONS_SCHEMA = (
    "context_id bigint, car string, plan_id string, track_type string, grid_position bigint, first_pit_lap bigint, "
    "num_stops bigint, avg_stint_length double, strategy_type string, opening_compound string, last_compound string"
)
WIDE_STINT_RANGES = {
    "Soft": Range(1, 20),
    "Medium": Range(8, 33),
    "Hard": Range(15, 45),
}
SHORT_RACE = PlanSpec(
    race_laps=44,
    stint_laps=WIDE_STINT_RANGES,
    car_a=Car(offset=-3),
    car_b=Car(2, two_stops_from=4),
)


def enumerate_options(request, spec):
    """Yield a row for every car, plan and first pit lap that sampling the stint lengths could produce."""
    context_id, track_type, *grids = request
    for (car_name, car), grid in zip(spec.cars.items(), grids):
        for sequence in spec.sequences():
            n_stops = len(sequence) - 1
            if (
                n_stops == 1
                and car.two_stops_from
                and (grid or 0) >= car.two_stops_from
            ):
                continue
            lap_ranges = [
                range(spec.stint_laps[compound].low, spec.stint_laps[compound].high + 1)
                for compound in sequence[:-1]
            ]
            stint_lengths = [
                (max(first + car.offset, 0), *middle)
                for first, *middle in itertools.product(*lap_ranges)
            ]
            for lap in sorted(
                {
                    lengths[0]
                    for lengths in stint_lengths
                    if n_stops == 1 or min(lengths) > 0 < spec.race_laps - sum(lengths)
                }
            ):
                features = (
                    n_stops,
                    spec.race_laps / len(sequence),
                    f"{n_stops}-stop",
                    sequence[0],
                    sequence[-1],
                )
                yield context_id, car_name, "/".join(
                    compound[0] for compound in sequence
                ), track_type, grid, lap, *features


@pytest.mark.parametrize(
    "spec", [PlanSpec(), SHORT_RACE], ids=["usual race", "short race with wide stints"]
)
def test_pit_windows_match_exhaustive_search(table, recommender, spec):
    scenarios = itertools.product(
        ["Other", "Power-Sensitive", "moon"], [(1, 2), (None, None), (14, 9)] * 2
    )
    requests = [
        (context_id, track_type, *grids)
        for context_id, (track_type, grids) in enumerate(scenarios)
    ]
    contexts_df = table(REQUESTS_SCHEMA, [*requests, (99, None, 1, 2)])
    options_by_car = defaultdict(list)
    sampled_predictions = defaultdict(list)
    all_options_df = table(
        OPTIONS_SCHEMA,
        [option for request in requests for option in enumerate_options(request, spec)],
    )
    for option in recommender.points_model.predict(all_options_df).collect():
        options_by_car[option.context_id, option.car].append(option)
    for plan in recommender.score(contexts_df, spec).collect():
        sampled_predictions[plan.context_id, plan.car].append(plan.prediction)

    def build_expected_row(key):
        best = min(
            options_by_car[key],
            key=lambda option: (
                -option.prediction,
                option.plan_id,
                option.first_pit_lap,
            ),
        )
        points = round(best.prediction)
        lap = best.first_pit_lap
        best_plan_options = [
            option for option in options_by_car[key] if option.plan_id == best.plan_id
        ]
        tied_laps = {
            option.first_pit_lap
            for option in best_plan_options
            if round(option.prediction) == points
        }
        window_bounds = [
            next(
                end for end in itertools.count(lap, step) if end + step not in tied_laps
            )
            for step in (-1, 1)
        ]
        gain = best.prediction - max(sampled_predictions[key])
        return (
            *key,
            best.track_type,
            best.grid_position,
            best.plan_id,
            lap,
            *window_bounds,
            best.prediction,
            points,
            gain,
        )

    windows_df = prescribe.optimize_plans(recommender, contexts_df, spec)
    actual = sorted(map(tuple, windows_df.collect()))
    assert actual == sorted(map(build_expected_row, sampled_predictions))
    assert min(row[-1] for row in actual) >= 0 < max(row[-1] for row in actual)
    assert prescribe.optimize_plans(None, contexts_df).dtypes == windows_df.dtypes


def test_laps_between_adjacent_split_thresholds_share_an_interval(spark, recommender):
    trees = Trees.of(spark, recommender.points_model)
    intervals = trees.intervals_of("first_pit_lap", range(200))
    assert (
        intervals == sorted(intervals)
        and 5 < len(set(intervals)) <= ForestSpec.max_bins
    )
    assert trees.intervals_of("no_feature", [1, 2]) == [0, 0]


@pytest.fixture(scope="module")
def seasons(spark):
    """Return three synthetic seasons of 150 drives, two rows per drive. A Hard start adds ten points through 2021."""
    return spark.range(900).selectExpr(
        "2020 + id DIV 300 AS season",
        "string(id DIV 2) AS race_name",
        "'Ana' AS driver_name",
        "'Other' AS track_type",
        "nullif(id DIV 2 % 5, 0) AS grid_position",
        "1L AS num_stops",
        "30L AS first_pit_lap",
        "30D AS avg_stint_length",
        "'1-stop' AS strategy_type",
        "IF(id DIV 2 % 2 = 0, 'Hard', 'Medium') AS opening_compound",
        "'Medium' AS last_compound",
        "IF((opening_compound = 'Hard') = (season < 2022), 15D, 5D) AS race_points",
    )


def test_backtest_trains_only_on_prior_seasons(seasons):
    backtest_df = backtest_plans(seasons, forest=ForestSpec(trees=5)).cache()
    outcome_columns = [
        "season",
        "n_train",
        "race_points",
        "run_prediction",
        "plan_id",
        "plan_prediction",
        "followed",
    ]
    assert collect_row_counts(backtest_df.select(*outcome_columns)) == {
        (2021, 300, 15, 15, "H/M", 15, True): 75,
        (2021, 300, 5, 5, "H/M", 15, False): 75,
        (2022, 600, 5, 15, "H/M", 15, True): 75,
        (2022, 600, 15, 5, "H/M", 15, False): 75,
    }
    assert set(collect_row_counts(backtest_df.select("plan_pit_lap"))) == {
        (lap,) for lap in range(28, 35)
    }
    assert backtest_df.filter(F.isnull("grid_position")).count() == 60
    backtest_df.unpersist()

    single_season_df = backtest_plans(seasons.filter("season = 2020"))
    assert (single_season_df.collect(), single_season_df.dtypes) == (
        [],
        backtest_df.dtypes,
    )
