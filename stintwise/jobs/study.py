"""End-to-end study pipeline, from source tables to recommendations, in five resumable stages.

Each stage writes its output as Parquet. Spark writes the success marker only after all files are committed,
so a stage is finished if and only if that marker exists. A restart reruns only the unfinished stages.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise import rules
from stintwise.functions.numbers import Range
from stintwise.jobs.describe import run_describe
from stintwise.jobs.merge import merge_sources
from stintwise.jobs.predict import OUTCOME_FOREST, run_predict
from stintwise.jobs.prepare import LOOKUP_SOURCES, prepare_table
from stintwise.jobs.prescribe import (
    DEFAULT_PLANS,
    FRONT_ROW_SLOTS,
    PLAN_FOREST,
    run_prescribe,
)
from stintwise.models.estimators import ForestSpec
from stintwise.operators.reshape import stack
from stintwise.plans.spec import PlanSpec
from stintwise.session import map_concurrently
from stintwise.sources.files import (
    exists,
    qualify_path,
    is_write_complete,
    join_path,
    publish_text,
    read_text,
)
from stintwise.sources.scratch import scratch_scope
from stintwise.sources.sinks import write_table
from stintwise.sources.tables import SourceError, load_race_sources, load_tables

logger = logging.getLogger(__name__)

# Stages in a group depend only on the previous group, so they run concurrently.
_STAGE_GROUPS = (("merge",), ("prepare",), ("describe", "predict", "prescribe"))
STAGES = tuple(stage for group in _STAGE_GROUPS for stage in group)


@dataclass(frozen=True)
class StudySettings:
    """Scope and model configuration for a study."""

    team: str = rules.TARGET_TEAM
    years: Range = rules.STUDY_YEARS
    outcome_forest: ForestSpec = OUTCOME_FOREST
    plan_forest: ForestSpec = PLAN_FOREST
    plans: PlanSpec = DEFAULT_PLANS
    grid_slots: tuple[int, int] = FRONT_ROW_SLOTS


@dataclass(frozen=True)
class Study:
    """A single run of the study, with its state persisted in the output folder."""

    spark: SparkSession
    input_folder: str
    output_folder: str
    settings: StudySettings = StudySettings()

    def run(self, stages: Sequence[str] = STAGES) -> DataFrame:
        """Run the requested stages, skipping finished ones, and return the output row count of each."""
        if unknown := set(stages) - set(STAGES):
            raise ValueError(
                f"Unknown stage(s) {', '.join(sorted(unknown))}; choose from {', '.join(STAGES)}"
            )
        self._pin_settings()
        for group in _STAGE_GROUPS:
            map_concurrently(
                self.spark,
                self._run_stage,
                [stage for stage in group if stage in stages],
            )
        row_counts = {
            stage: self.output(stage).agg(
                F.lit(stage_no).alias("stage_no"), F.count("*").alias("output_rows")
            )
            for stage_no, stage in enumerate(STAGES, 1)
            if stage in stages
        }
        return stack(row_counts, "stage").select("stage_no", "stage", "output_rows")

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage's output has been fully written."""
        return is_write_complete(self.spark, self._path(stage))

    def output(self, stage: str) -> DataFrame:
        """Read the output of a finished stage."""
        if not self.is_finished(stage):
            raise SourceError(
                f"Stage {stage} has not finished in {self.output_folder}; run it first"
            )
        return self.spark.read.parquet(self._path(stage))

    def _path(self, stage: str) -> str:
        return join_path(self.output_folder, f"{stage}.parquet")

    def _pin_settings(self) -> None:
        """Save the input folder and settings on the first run, and raise if they change to avoid mixing study outputs."""
        path = join_path(self.output_folder, "settings.json")
        settings_json = json.dumps(
            {
                "input_folder": qualify_path(self.spark, self.input_folder),
                **asdict(self.settings),
            }
        )
        if not exists(self.spark, path):
            publish_text(self.spark, path, settings_json)
        elif read_text(self.spark, path) != settings_json:
            raise FileExistsError(
                f"{self.output_folder} holds a study with another input folder or other settings; choose a new folder"
            )

    def _run_stage(self, stage: str) -> None:
        if self.is_finished(stage):
            logger.info("Stage %s is finished already", stage)
            return
        logger.info("Running stage %s", stage)
        with scratch_scope(self.spark):
            write_table(self._compute(stage), self.output_folder, stage)

    def _compute(self, stage: str) -> DataFrame:
        settings = self.settings
        reports_folder = join_path(self.output_folder, "reports")
        if stage == "merge":
            return merge_sources(
                load_race_sources(self.spark, self.input_folder),
                settings.team,
                settings.years,
            )
        if stage == "prepare":
            return prepare_table(
                self.output("merge"),
                load_tables(self.spark, self.input_folder, *LOOKUP_SOURCES),
            )
        analysis = self.output("prepare")
        if stage == "describe":
            return run_describe(analysis, reports_folder)
        if stage == "predict":
            return run_predict(
                analysis, reports_folder, settings.outcome_forest
            ).metrics
        return run_prescribe(
            analysis,
            reports_folder,
            settings.plans,
            settings.grid_slots,
            settings.plan_forest,
        )
