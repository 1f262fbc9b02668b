"""Pit stop and tyre strategy analytics on Apache Spark."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stintwise import rules
from stintwise.functions.numbers import Range
from stintwise.jobs import (
    backtest,
    describe,
    drift,
    forecast,
    incremental,
    ingest,
    loading,
    merge,
    predict,
    prepare,
    prescribe,
    profile,
    relinking,
    stops,
    study,
    validation,
)
from stintwise.models.estimators import ForestSpec
from stintwise.plans.spec import PlanSpec
from stintwise.queries.catalog import QUERIES
from stintwise.session import build_session
from stintwise.sources import schemas
from stintwise.sources.scratch import delete_scratch_dir
from stintwise.sources.sinks import write_table
from stintwise.sources.tables import (
    SourceError,
    load_race_sources,
    load_table,
    load_tables,
    read_table,
)
from stintwise.streaming.catalog import STREAMS

_MAX_DISPLAY_ROWS = 40

_ARGUMENTS = {
    "sources": {"help": "folder of the source tables, each NAME.parquet or NAME.csv"},
    "output": {"help": "folder that receives the job's tables"},
    "raw": {"help": "the raw table that the merge wrote"},
    "analysis": {"help": "the analysis table that the preparation wrote"},
    "csv": {"help": "any CSV file with a header, or a folder of them"},
    "models": {"help": "folder of the trained models"},
    "schema": {"help": "the columns to load, such as 'season bigint, driver string'"},
    "preprocessing": {"help": "folder of the stored preprocessing"},
    "requests": {"help": "a table of planning requests"},
    "reports": {"help": "folder with the load's pit_stops and telemetry"},
    "load": {"type": int, "help": "the load's number, counted from 1"},
    "season": {"type": int, "help": "the season to rebuild"},
    "job": {"choices": STREAMS},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of: " + ", ".join(QUERIES),
    },
    "--team": {
        "default": rules.TARGET_TEAM,
        "help": "the constructor's handle (default: %(default)s)",
    },
    "--years": {
        "type": int,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "default": (rules.STUDY_YEARS.low, rules.STUDY_YEARS.high),
        "help": "seasons to include (default: %(default)s)",
    },
    "--trees": {
        "type": int,
        "help": "trees per forest (default: 400 to compare models, 200 to plan)",
    },
    "--depth": {
        "type": int,
        "default": ForestSpec.max_depth,
        "help": "depth of the trees (default: %(default)s)",
    },
    "--race-laps": {
        "type": int,
        "default": PlanSpec.race_laps,
        "help": "length of a race (default: %(default)s)",
    },
    "--grid": {
        "type": int,
        "nargs": 2,
        "metavar": ("A", "B"),
        "default": prescribe.FRONT_ROW_SLOTS,
        "help": "the two cars' grid slots (default: %(default)s)",
    },
    "--new-season": {
        "type": int,
        "help": "the first season not to train on (default: the table's newest)",
    },
    "--requests": {
        "help": "a table of planning requests to answer in place of one per track type"
    },
    "--by": {
        "nargs": "+",
        "default": ["season"],
        "help": "columns to report by (default: %(default)s)",
    },
    "--folds": {
        "type": int,
        "default": validation.N_FOLDS,
        "help": "number of folds (default: %(default)s)",
    },
    "--depths": {
        "type": int,
        "nargs": "+",
        "default": validation.DEPTHS,
        "help": "to compare (default: %(default)s)",
    },
    "--stage": {
        "action": "append",
        "choices": study.STAGES,
        "help": "run only this stage; may be repeated",
    },
    "--interval": {
        "help": "keep running with this trigger interval, such as '1 minute'"
    },
    "--save": {"metavar": "FOLDER", "help": "store the whole result there as Parquet"},
}


def _build_forest_spec(args: Namespace, default: ForestSpec) -> ForestSpec:
    return replace(default, trees=args.trees or default.trees, max_depth=args.depth)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the sources into one team's raw table."""
    merged = merge.run_merge(
        spark, args.sources, args.output, args.team, Range(*args.years)
    )
    print(
        f"{merged.csv_path}: {merged.n_rows} rows, {merged.n_races} races, {merged.n_drivers} drivers"
    )


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Clean a raw table and derive the analysis table."""
    prepared = prepare.run_prepare(spark, args.raw, args.sources, args.output)
    print(
        f"{prepared.rows.count()} rows; {prepared.grid_conflicts.count()} drives with conflicting grid slots"
    )


def _describe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the summary tables and chart data."""
    return describe.run_describe(
        read_table(spark, args.analysis, schemas.ANALYSIS), args.output
    )


def _predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare models that predict race points and podiums."""
    analysis_df = read_table(spark, args.analysis, schemas.ANALYSIS)
    return predict.run_predict(
        analysis_df, args.output, _build_forest_spec(args, predict.OUTCOME_FOREST)
    ).metrics


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the four models on past seasons and save them."""
    analysis_df = read_table(spark, args.analysis, schemas.ANALYSIS)
    cutoff_season = args.new_season or forecast.get_latest_season(analysis_df)
    forecast.train_models(
        analysis_df,
        args.models,
        cutoff_season,
        _build_forest_spec(args, predict.OUTCOME_FOREST),
    )


def _forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast drives in later seasons using the saved models."""
    forecasts_df = forecast.forecast_drives(
        read_table(spark, args.analysis, schemas.ANALYSIS), args.models
    )
    return write_table(forecasts_df, args.output, "forecasts")


def _prescribe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recommend tyre and pit plans for both cars."""
    analysis_df = read_table(spark, args.analysis, schemas.ANALYSIS)
    plan_spec = PlanSpec(race_laps=args.race_laps)
    forest_spec = _build_forest_spec(args, prescribe.PLAN_FOREST)
    if args.requests:
        requests_df = read_table(spark, args.requests, schemas.PLAN_CONTEXTS)
        return prescribe.run_prescribe_for_requests(
            analysis_df, requests_df, args.output, plan_spec, forest_spec
        )
    return prescribe.run_prescribe(
        analysis_df, args.output, plan_spec, tuple(args.grid), forest_spec
    )


def _pit_windows(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find each car's best plan and pit window for every request."""
    analysis_df = read_table(spark, args.analysis, schemas.ANALYSIS)
    recommender = prescribe.train_recommender(
        analysis_df, _build_forest_spec(args, prescribe.PLAN_FOREST)
    )
    requests_df = read_table(spark, args.requests, schemas.PLAN_CONTEXTS)
    pit_windows_df = prescribe.optimize_plans(
        recommender, requests_df, PlanSpec(race_laps=args.race_laps)
    )
    return write_table(pit_windows_df, args.output, "pit_windows")


def _backtest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backtest plans recommended from earlier seasons' data against the actual plans."""
    analysis_df = read_table(spark, args.analysis, schemas.ANALYSIS)
    backtest_df = backtest.backtest_plans(
        analysis_df,
        PlanSpec(race_laps=args.race_laps),
        _build_forest_spec(args, prescribe.PLAN_FOREST),
    )
    return write_table(backtest_df, args.output, "backtest")


def _cross_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune the max depth of the random forest for points, using cross-validation grouped by drive."""
    analysis_df = read_table(spark, args.analysis, schemas.ANALYSIS)
    forest_spec = replace(
        predict.OUTCOME_FOREST, trees=args.trees or predict.OUTCOME_FOREST.trees
    )
    scores_df = write_table(
        validation.cross_validate(analysis_df, args.folds, args.depths, forest_spec),
        args.output,
        "folds",
    )
    return (
        scores_df.select("max_depth", "cv_rmse", "is_best")
        .distinct()
        .orderBy("max_depth")
    )


def _error_bars(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the models, with a 95 percent confidence interval for every metric."""
    analysis_df = read_table(spark, args.analysis, schemas.ANALYSIS)
    intervals_df = validation.error_bars(
        predict.compare_models(
            analysis_df, _build_forest_spec(args, predict.OUTCOME_FOREST)
        )
    )
    return write_table(intervals_df, args.output, "error_bars")


def _learn_features(spark: SparkSession, args: Namespace) -> None:
    """Fit imputation, scaling and categorical encoding on past seasons, and save them as pipeline stages."""
    analysis_df = read_table(spark, args.analysis, schemas.ANALYSIS)
    cutoff_season = args.new_season or forecast.get_latest_season(analysis_df)
    drift.learn_preprocessing(
        analysis_df.filter(analysis_df["season"] < cutoff_season), args.preprocessing
    )


def _drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report feature drift between an analysis table and the training data of a saved preprocessing pipeline."""
    report_df = drift.drift_report(
        read_table(spark, args.analysis, schemas.ANALYSIS), args.preprocessing, args.by
    )
    return write_table(report_df, args.output, "feature_drift")


def _study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume all five stages, from source tables to recommendations."""
    settings = study.StudySettings(
        team=args.team,
        years=Range(*args.years),
        outcome_forest=_build_forest_spec(args, predict.OUTCOME_FOREST),
        plan_forest=_build_forest_spec(args, prescribe.PLAN_FOREST),
        plans=PlanSpec(race_laps=args.race_laps),
        grid_slots=tuple(args.grid),
    )
    return study.Study(spark, args.sources, args.output, settings).run(
        args.stage or study.STAGES
    )


def _merge_all(spark: SparkSession, args: Namespace) -> None:
    """Write the raw table for all teams, partitioned by year."""
    merge.run_merge_all_teams(
        load_race_sources(spark, args.sources), args.output, Range(*args.years)
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one season's partition of the table written by merge-all."""
    merge.run_season_refresh(
        load_race_sources(spark, args.sources), args.output, args.season
    )


def _prepare_all(spark: SparkSession, args: Namespace) -> None:
    """Write the analysis table for all teams, partitioned by season."""
    prepare.run_prepare_all_teams(
        load_race_sources(spark, args.sources), args.output, Range(*args.years)
    )


def _update(spark: SparkSession, args: Namespace) -> None:
    """Apply an incremental load of new and corrected reports to an existing analysis table."""
    report_schemas = (schemas.PIT_STOPS, schemas.TELEMETRY)
    static_tables = load_tables(
        spark,
        args.sources,
        *[schema for schema in schemas.RACE_SOURCES if schema not in report_schemas],
    )
    store = incremental.AnalysisStore(spark, args.output, args.team, Range(*args.years))
    print(
        f"{store.apply_load(args.load, static_tables | load_tables(spark, args.reports, *report_schemas))} races rebuilt"
    )


def _relink(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fuzzy-match telemetry drives with misspelled names, and write the corrected telemetry."""
    source_schemas = (
        schemas.TELEMETRY,
        schemas.RACE_RESULTS,
        schemas.RACES,
        schemas.DRIVERS,
    )
    sources = load_tables(spark, args.sources, *source_schemas)
    matches_df = write_table(
        relinking.fuzzy_match_names(sources), args.output, "name_links"
    )
    write_table(
        relinking.correct_telemetry_names(sources, matches_df),
        args.output,
        "respelled_telemetry",
    )
    return matches_df


def _load_file(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load one large CSV file in parallel and number its records."""
    return write_table(
        loading.read_numbered(spark, args.csv, args.schema), args.output, "records"
    )


def _load_folder(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of CSV files with schema drift, and report on each file."""
    return loading.run_folder_load(spark, args.csv, args.output).report


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw telemetry files into one typed table."""
    ingest.run_ingest(
        load_table(spark, args.sources, schemas.TELEMETRY_FILES), args.output
    )


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile every column of CSV files that have no declared schema."""
    return profile.run_profile(spark, args.csv, args.output)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split pit stop reports into valid and rejected records."""
    stops.run_validation(
        load_table(spark, args.sources, schemas.PIT_STOPS), args.output
    )


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Upsert pit stop reports into the current stops table."""
    reports_df = load_table(spark, args.sources, schemas.PIT_STOPS)
    stops.run_corrections(
        reports_df, stops.get_or_create_current_stops_table(spark, args.output)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a streaming job."""
    job, input_stream = STREAMS[args.job](spark, args.sources, args.output)
    job.start(input_stream, args.interval).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the predefined queries."""
    result_df = QUERIES[args.name](spark, args.sources)
    return write_table(result_df, args.save, args.name) if args.save else result_df


_COMMANDS = {
    "merge": (_merge, "sources output --team --years"),
    "prepare": (_prepare, "raw sources output"),
    "describe": (_describe, "analysis output"),
    "predict": (_predict, "analysis output --trees --depth"),
    "train": (_train, "analysis models --new-season --trees --depth"),
    "forecast": (_forecast, "analysis models output"),
    "prescribe": (
        _prescribe,
        "analysis output --race-laps --grid --requests --trees --depth",
    ),
    "pit-windows": (
        _pit_windows,
        "analysis requests output --race-laps --trees --depth",
    ),
    "backtest": (_backtest, "analysis output --race-laps --trees --depth"),
    "cross-validate": (_cross_validate, "analysis output --folds --depths --trees"),
    "error-bars": (_error_bars, "analysis output --trees --depth"),
    "learn-features": (_learn_features, "analysis preprocessing --new-season"),
    "drift": (_drift, "analysis preprocessing output --by"),
    "study": (
        _study,
        "sources output --stage --team --years --race-laps --grid --trees --depth",
    ),
    "merge-all": (_merge_all, "sources output --years"),
    "refresh": (_refresh, "sources output season"),
    "prepare-all": (_prepare_all, "sources output --years"),
    "update": (_update, "sources reports load output --team --years"),
    "relink": (_relink, "sources output"),
    "load-file": (_load_file, "csv schema output"),
    "load-folder": (_load_folder, "csv output"),
    "ingest": (_ingest, "sources output"),
    "profile": (_profile, "csv output"),
    "validate": (_validate, "sources output"),
    "correct": (_correct, "sources output"),
    "stream": (_stream, "job sources output --interval"),
    "query": (_query, "name sources --save"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the subcommand and its arguments."""
    parser = argparse.ArgumentParser(prog="stintwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command, show the first rows of its result if it has one, and return the exit status."""
    try:
        result_df = args.handler(spark, args)
    except (SourceError, FileExistsError) as error:
        print(f"stintwise: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=40)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stintwise").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            return run(spark, args)
        finally:
            delete_scratch_dir(spark)
