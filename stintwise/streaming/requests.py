"""Streaming job that generates recommendations for incoming planning requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stintwise.jobs.prescribe import DEFAULT_PLANS, recommend
from stintwise.plans.recommender import Recommender
from stintwise.plans.selection import REPORT_SCHEMA
from stintwise.plans.spec import PlanSpec
from stintwise.sources.files import join_path
from stintwise.streaming.feeds import FeedJob


class PlanRecommendationJob(FeedJob):
    """Appends the best pair of plans for each request to ``answers``.

    ``train`` is called only if no saved model exists. The trained recommender is saved in the job's folder, so
    recommendations after a restart come from the same model even if the training data has grown since.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        train: Callable[[], Recommender | None],
        spec: PlanSpec = DEFAULT_PLANS,
    ):
        super().__init__(spark, folder)
        self._spec = spec
        self.answers = self._table("answers", REPORT_SCHEMA)
        model_folder = join_path(folder, "model")
        self.recommender = Recommender.load(spark, model_folder)
        if self.recommender is None:
            self.recommender = train()
            if self.recommender:
                self.recommender.save(spark, model_folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.answers.append(recommend(self.recommender, batch_df, self._spec), batch_id)

    def result(self) -> DataFrame:
        return self.answers.read()
