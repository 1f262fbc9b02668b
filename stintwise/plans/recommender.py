"""Plan recommendation using a points model trained on historical data."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stintwise.functions.numbers import round_to_integer
from stintwise.models.estimators import Regressor
from stintwise.operators.joins import join_null_safe
from stintwise.plans.candidates import candidate_plans
from stintwise.plans.selection import (
    best_joint_plan,
    repartition_by_request,
    select_pair_candidates,
    shortlist_plans,
)
from stintwise.plans.spec import PlanSpec
from stintwise.sources.files import exists, join_path, publish_text, read_text
from stintwise.sources.scratch import materialize

_SETTINGS_FILE = "recommender.json"


@dataclass(frozen=True)
class Recommender:
    """A random forest that predicts a plan's points, plus ``ceiling``, the most points a car has ever scored."""

    points_model: Regressor
    ceiling: int

    def score(self, contexts_df: DataFrame, spec: PlanSpec) -> DataFrame:
        """Return each car's shortlist with the model's ``prediction``, its rounded ``points`` and its rank (``place``).

        Plans differ in only a few low-cardinality features, so the model scores each distinct combination once
        and the predictions are joined back to the plans.
        """
        feature_cols = list(self.points_model.space.widths)
        plans_df = candidate_plans(repartition_by_request(contexts_df), spec)
        predictions_df = materialize(
            self.points_model.predict(plans_df.select(*feature_cols).distinct())
        )
        scored_df = join_null_safe(plans_df, predictions_df, feature_cols).withColumn(
            "points", round_to_integer("prediction")
        )
        return shortlist_plans(scored_df, spec.shortlist_size)

    def recommend(self, contexts_df: DataFrame, spec: PlanSpec) -> DataFrame:
        """Return the best pair of plans for each request."""
        return best_joint_plan(
            select_pair_candidates(self.score(contexts_df, spec), self.ceiling),
            self.ceiling,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the recommender. The settings file is written last, so an interrupted save is never loaded."""
        model_dir = f"forest-{uuid.uuid4().hex}"
        self.points_model.save(spark, join_path(path, model_dir))
        publish_text(
            spark,
            join_path(path, _SETTINGS_FILE),
            json.dumps({"forest": model_dir, "ceiling": self.ceiling}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recommender | None":
        """Load the recommender saved under ``path``, or return None if there is none."""
        if not exists(spark, join_path(path, _SETTINGS_FILE)):
            return None
        settings = json.loads(read_text(spark, join_path(path, _SETTINGS_FILE)))
        return cls(
            Regressor.load(spark, join_path(path, settings["forest"])),
            settings["ceiling"],
        )
