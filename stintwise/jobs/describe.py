"""Descriptive analytics job: summary tables and the data for the study's charts."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from stintwise import rules
from stintwise.jobs.cleaning import REPORT_MEASURES, clean_for_analysis
from stintwise.jobs.strategy import STINT_LENGTH_COLUMNS
from stintwise.operators import statistics
from stintwise.operators.columns import (
    columns_of_type,
    existing_columns,
    has_columns,
    round_columns,
)
from stintwise.operators.correlation import correlation_matrix
from stintwise.operators.groups import aggregate
from stintwise.operators.reshape import melt, stack
from stintwise.session import create_empty_df, map_concurrently
from stintwise.sources.files import join_path
from stintwise.sources.scratch import checkpoint, materialize
from stintwise.sources.sinks import write_csv_tables

logger = logging.getLogger(__name__)

SUMMARY_SCHEMA = (
    "section string, subject string, statistic string, value double, text_value string"
)
CHART_SCHEMA = "chart string, label_a string, label_b string, x double, y double, statistic string, value double"

_RANKING_DIMENSIONS = ("track_type", "strategy_type", "opening_compound")
_HIGHLIGHT_SPECS = {
    "best_track_type": ("track_type", F.desc),
    "best_strategy_type": ("strategy_type", F.desc),
    "worst_opening_compound": ("opening_compound", F.asc),
}

# Summary table -> column -> statistic name in the long-format output.
_STATISTIC_NAMES = {
    "numeric": {
        "mean_value": "mean",
        "median_value": "median",
        "std_value": "std",
        "min_value": "min",
        "max_value": "max",
    },
    "categorical": {
        "n_values": "count",
        "n_distinct": "unique",
        "top_value": "top",
        "top_count": "freq",
    },
    **{
        f"points_by_{label}": {"mean": "mean", "place": "rank"}
        for label in _RANKING_DIMENSIONS
    },
}


@dataclass(frozen=True)
class Chart:
    """A chart definition: its precondition, its table builder, and that table's statistic, label and axis columns."""

    applies: Callable[[DataFrame], bool]
    build: Callable[[DataFrame], DataFrame]
    statistics: Mapping[str, str]
    labels: tuple[str, ...] = ()
    axes: tuple[str, ...] = ()


def _requires_columns(*columns: str) -> Callable[[DataFrame], bool]:
    return lambda df: has_columns(df, *columns)


def _build_median_chart(label: str, value_column: str) -> Chart:
    return Chart(
        _requires_columns(label, value_column),
        lambda df: statistics.group_median(df, [label], value_column),
        {"median_value": "median"},
        labels=(label,),
    )


def _compute_stint_length_stats(df: DataFrame) -> DataFrame:
    lengths_df = melt(
        df,
        ["track_type"],
        existing_columns(df, STINT_LENGTH_COLUMNS),
        "stint",
        "length",
    )
    return statistics.box_stats(lengths_df, "length", ["track_type", "stint"])


CHARTS = {
    "points_by_track": Chart(
        _requires_columns("track_type", "race_points"),
        lambda df: df.groupBy("track_type").agg(F.avg("race_points").alias("mean")),
        {"mean": "mean"},
        labels=("track_type",),
    ),
    "points_vs_grid": Chart(
        _requires_columns("track_type", "grid_position", "race_points"),
        lambda df: statistics.scatter_table(
            df, ["track_type", "grid_position", "race_points"]
        ),
        {"n_rows": "count"},
        labels=("track_type",),
        axes=("grid_position", "race_points"),
    ),
    "strategy_mix": Chart(
        _requires_columns("track_type", "strategy_type"),
        lambda df: statistics.category_distribution(df, "track_type", "strategy_type"),
        {"n_rows": "count"},
        labels=("track_type", "strategy_type"),
    ),
    "pit_loss": Chart(
        _requires_columns("stop_loss_seconds"),
        lambda df: statistics.histogram(df, "stop_loss_seconds"),
        {"n_values": "count"},
        axes=("bin_no",),
    ),
    "stint_profile": Chart(
        lambda df: "track_type" in df.columns
        and bool(existing_columns(df, STINT_LENGTH_COLUMNS)),
        _compute_stint_length_stats,
        {name: name for name in ("q1", "median", "q3", "whisker_low", "whisker_high")},
        labels=("track_type", "stint"),
    ),
    "track_temp": _build_median_chart("strategy_type", "track_temp_c"),
    "air_temp": _build_median_chart("opening_compound", "air_temp_c"),
    "correlation": Chart(
        lambda df: len(existing_columns(df, REPORT_MEASURES)) >= 2,
        lambda df: correlation_matrix(df, existing_columns(df, REPORT_MEASURES)),
        {"pearson": "pearson"},
        labels=("column_a", "column_b"),
    ),
}


def _to_long_format(
    table: DataFrame, id_columns: Mapping[str, str], statistic_names: Mapping[str, str]
) -> DataFrame:
    """Unpivot to one row per statistic, with numbers in ``value`` and strings in ``text_value``."""
    string_columns = columns_of_type(table, StringType)
    stack_args = [
        f"'{statistic}', "
        + (
            f"double(NULL), {column}"
            if column in string_columns
            else f"double({column}), string(NULL)"
        )
        for column, statistic in statistic_names.items()
    ]
    return table.selectExpr(
        *[f"{column} AS {name}" for name, column in id_columns.items()],
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (statistic, value, text_value)",
    )


class Report:
    """Descriptive report on an analysis table. The second cleaning pass runs once, on construction."""

    def __init__(self, analysis: DataFrame):
        self._spark = analysis.sparkSession
        self.rows = materialize(clean_for_analysis(analysis))
        self.n_rows = self.rows.count()
        self.n_columns = len(self.rows.columns)
        logger.info("Describing %d rows and %d columns", self.n_rows, self.n_columns)

    def summary_tables(self) -> dict[str, DataFrame]:
        """Return profiles of the numeric and string columns, and three rankings by mean points.

        A table whose columns are absent is skipped.
        """
        builders = {}
        if columns_of_type(self.rows, NumericType):
            builders["numeric"] = statistics.numeric_summary
        if columns_of_type(self.rows, StringType):
            builders["categorical"] = statistics.categorical_summary
        for label in _RANKING_DIMENSIONS:
            if has_columns(self.rows, label, "race_points"):
                builders[f"points_by_{label}"] = partial(
                    statistics.ranked_group_mean, label=label, value="race_points"
                )
        return self._compute(builders)

    def chart_tables(self) -> dict[str, DataFrame]:
        """Return the data table for each chart. A chart whose columns are absent is skipped."""
        return self._compute(
            {
                name: chart.build
                for name, chart in CHARTS.items()
                if chart.applies(self.rows)
            }
        )

    def key_findings(self) -> DataFrame:
        """Return the headline metrics: dataset size, team results, and the best or worst categories by mean points."""
        overall_metrics = {
            "rows": F.count("*"),
            "race_weekends": F.count_distinct(*rules.RACE_NAME_COLUMNS),
            "mean_finish": F.avg("finish_position"),
            "podium_rate": F.avg("is_podium"),
            "scoring_rate": F.avg("is_points_finish"),
        }
        highlights = {
            finding: statistics.group_means(self.rows, label, "race_points")
            .orderBy(direction("mean"), label)
            .limit(1)
            .select(F.col(label).alias("subject"), F.col("mean").alias("value"))
            for finding, (label, direction) in _HIGHLIGHT_SPECS.items()
        }
        metrics_df = aggregate(self.rows, [], overall_metrics).unpivot(
            [], list(overall_metrics), "finding", "value"
        )
        return stack(highlights, "finding").unionByName(
            metrics_df, allowMissingColumns=True
        )

    def write_summary(self, output_folder: str) -> DataFrame:
        """Write each summary table as CSV, and return all of them, unrounded, as one long-format table."""
        tables = self.summary_tables()
        decimals = dict.fromkeys(_STATISTIC_NAMES["numeric"], 3)
        rounded_tables = {
            name: round_columns(table, decimals) for name, table in tables.items()
        }
        write_csv_tables(self._spark, rounded_tables, output_folder)
        long_tables = {
            name: _to_long_format(
                table, {"subject": table.columns[0]}, _STATISTIC_NAMES[name]
            )
            for name, table in tables.items()
        }
        return self._stack(long_tables, SUMMARY_SCHEMA)

    def write_charts(self, output_folder: str) -> DataFrame:
        """Write each chart's table as CSV, and return all of them as one long-format table."""
        tables = self.chart_tables()
        write_csv_tables(self._spark, tables, output_folder)
        long_tables = {}
        for name, table in tables.items():
            chart = CHARTS[name]
            id_columns = dict(zip(("label_a", "label_b"), chart.labels)) | dict(
                zip(("x", "y"), chart.axes)
            )
            long_tables[name] = _to_long_format(table, id_columns, chart.statistics)
        return self._stack(long_tables, CHART_SCHEMA)

    def _compute(
        self, builders: Mapping[str, Callable[[DataFrame], DataFrame]]
    ) -> dict[str, DataFrame]:
        def compute_table(build: Callable[[DataFrame], DataFrame]) -> DataFrame:
            table = build(self.rows)
            return checkpoint(table) if self.n_rows else table.limit(0)

        return dict(
            zip(
                builders,
                map_concurrently(self._spark, compute_table, builders.values()),
            )
        )

    def _stack(self, tables: Mapping[str, DataFrame], schema: str) -> DataFrame:
        empty_df = create_empty_df(self._spark, schema)
        if not tables:
            return empty_df
        return empty_df.unionByName(
            stack(tables, empty_df.columns[0]), allowMissingColumns=True
        ).select(*empty_df.columns)


def run_describe(analysis: DataFrame, output_folder: str) -> DataFrame:
    """Write the summary and chart tables, and return the summary as one long-format table."""
    report = Report(analysis)
    report.write_charts(join_path(output_folder, "charts"))
    return report.write_summary(join_path(output_folder, "summary"))
