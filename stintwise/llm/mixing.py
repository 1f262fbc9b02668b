"""Sample a corpus to target token proportions using iterative proportional fitting (raking).

Documents are aggregated into cells, one per observed combination of source, language and topic. Each cell has a
weight. Each iteration rescales the weights to meet the targets of one margin at a time, until all margins converge.
Documents are then sampled with their cell's weight as the probability. Sampling is without replacement, so the
probability is capped at 1, and a saturated cell's shortfall is redistributed to the other cells in its level.

Implemented entirely with DataFrame operations. Cells are never collected, so any number of sources is supported.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stintwise.functions.common import ColumnOrName, nested_literal
from stintwise.functions.draws import random_uniform
from stintwise.llm.corpus import ROW_KEY, broadcast_if_small
from stintwise.llm.topics import TopicConfig, fit_topics
from stintwise.operators.columns import columns_of_type
from stintwise.operators.joins import join_null_safe
from stintwise.session import map_concurrently
from stintwise.sources.scratch import frees_scratch, materialize, release

logger = logging.getLogger(__name__)

# Without a cap, the weight of a cell that can never meet its level's target would grow with every iteration.
_MAX_WEIGHT = 1e3
# Early stopping: targets are infeasible if this many consecutive iterations leave at least this fraction of the error.
_PATIENCE, _LEAST_PROGRESS = 3, 0.98
_STANDARD_MARGINS = ("source", "lang", "topic")


class InfeasibleTargetsError(ValueError):
    """Raised when the margin targets conflict or require more tokens than are available."""


@dataclass(frozen=True)
class Margin:
    """A categorical document attribute, such as the source, and the target token share for each of its levels.

    ``shares`` are relative weights, and omitted levels get no tokens. Without ``shares``, a level's share is
    proportional to its token count raised to ``exponent``: 1 preserves the corpus distribution, and 0 makes it as
    uniform as the available tokens allow. Null is treated as its own level.

    A margin that depends on another, as topics do on languages, cannot be balanced independently. Set ``within`` to
    the parent margin's name. Tokens are then allocated and raked within each parent level, so the two never conflict.
    """

    name: str
    level: Column
    shares: Mapping[str, float] | None = None
    exponent: float = 0.7
    within: str | None = None

    def relative_share(self, level: Column, tokens: Column) -> Column:
        if self.shares is None:
            return F.pow(tokens, self.exponent)
        shares = nested_literal(
            {name: float(share) for name, share in self.shares.items()},
            "map<string,double>",
        )
        return F.zeroifnull(F.try_element_at(shares, level))


def word_count(text: ColumnOrName = "text") -> Column:
    """Count whitespace-separated words, as a proxy for tokens when the documents have no token count."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+")))


def _level_columns(margins: Sequence[Margin]) -> dict[str, Column]:
    return {
        f"level_{i}": margin.level.cast("string") for i, margin in enumerate(margins)
    }


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


def _expected_tokens() -> Column:
    """Return an aggregate expression for the expected number of tokens sampled from a group of cells."""
    return F.sum(F.col("tokens") * _sampling_probability())


def _target_tokens(level: str) -> Column:
    """Return an aggregate expression for one margin's target token count over a group of cells."""
    return F.sum(F.col("tokens") * F.col(f"rate_{level}"))


@dataclass(frozen=True)
class Mixture:
    """Calibrated per-cell sampling weights, as returned by ``fit_mixture``."""

    margins: Sequence[Margin]
    cells: DataFrame

    def draw(
        self, docs: DataFrame, key: Sequence[ColumnOrName], seed: int = 0
    ) -> DataFrame:
        """Return each row as a ``document`` struct with its sampling ``probability`` and a ``selected`` flag.

        Selection is based on a hash of the seed and the ``key`` columns, so it is deterministic across retries and
        duplicate rows get the same result. Rows whose cell was not fitted or has no tokens have probability 0.
        """
        levels = _level_columns(self.margins)
        rows = docs.select(
            F.struct("*").alias("document"),
            random_uniform(seed, *key).alias("draw"),
            *_alias_columns(levels),
        )
        cells = broadcast_if_small(
            self.cells.select(*levels, _sampling_probability().alias("probability"))
        )
        probability = F.zeroifnull("probability")
        return join_null_safe(rows, cells, list(levels)).select(
            "document",
            probability.alias("probability"),
            (F.col("draw") < probability).alias("selected"),
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the rows selected by ``draw``, keyed on id and text, with all their columns."""
        return (
            self.draw(docs, ["doc_id", F.xxhash64("text")], seed)
            .filter("selected")
            .select("document.*")
        )

    def report(self) -> DataFrame:
        """Return the available, target and expected token counts for each ``margin`` and ``level``."""
        margin_reports = [
            self.cells.groupBy(
                F.lit(margin.name).alias("margin"), F.col(level).alias("level")
            ).agg(
                F.sum("tokens").alias("available_tokens"),
                _target_tokens(level).alias("target_tokens"),
                _expected_tokens().alias("expected_tokens"),
            )
            for margin, level in zip(self.margins, _level_columns(self.margins))
        ]
        return reduce(DataFrame.union, margin_reports)


def _cap_and_redistribute(
    allocations: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Cap ``wanted`` at ``tokens`` and redistribute the excess within each group, in proportion to spare capacity."""
    capped = F.least("wanted", "tokens")
    headroom = F.col("tokens") - capped
    top_ups = allocations.groupBy(*group_keys).agg(
        F.try_divide(F.sum(F.col("wanted") - capped), F.sum(headroom)).alias("top_up")
    )
    return join_null_safe(allocations, top_ups, group_keys).withColumn(
        "wanted", capped + F.zeroifnull("top_up") * headroom
    )


def _compute_sampling_rates(
    cells: DataFrame, margin: Margin, keys: Sequence[str], token_share: float
) -> DataFrame:
    """Compute the fraction of tokens to sample from each level. The margin's own column must be last in ``keys``."""
    *parent_keys, level = keys
    tokens = F.sum("tokens")
    relative_rate = (margin.relative_share(F.col(level), tokens) / tokens).alias("tilt")
    allocations = cells.groupBy(level).agg(tokens.alias("tokens"), relative_rate)
    allocations = materialize(
        join_null_safe(cells, allocations.drop("tokens"), [level])
        if parent_keys
        else allocations
    )
    mass = F.col("tokens") * F.col("tilt")
    budget = _target_tokens(*parent_keys) if parent_keys else tokens * token_share
    scales = allocations.groupBy(*parent_keys).agg(
        F.try_divide(budget, F.sum(mass)).alias("scale")
    )
    allocations = join_null_safe(allocations, scales, parent_keys).withColumn(
        "wanted", mass * F.zeroifnull("scale")
    )
    if margin.shares is None:
        allocations = _cap_and_redistribute(allocations, parent_keys)
    return allocations.groupBy(*keys).agg(
        (F.sum("wanted") / tokens).alias(f"rate_{level}")
    )


def _get_margin_keys(margins: Sequence[Margin]) -> dict[str, list[str]]:
    """Map each margin name to the grouping columns used to rake it."""
    level_by_name = {
        margin.name: level for margin, level in zip(margins, _level_columns(margins))
    }
    return {
        margin.name: [
            level_by_name[name] for name in (margin.within, margin.name) if name
        ]
        for margin in margins
    }


def _build_cells_with_rates(
    docs: DataFrame, margins: Sequence[Margin], tokens: Column, token_share: float
) -> DataFrame:
    levels = _level_columns(margins)
    keys = _get_margin_keys(margins)
    token_counts = docs.select(
        *_alias_columns(levels),
        F.greatest(tokens, F.lit(0)).cast("long").alias("tokens"),
    )
    cells = materialize(
        token_counts.groupBy(*levels)
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )

    def compute_rates(margin: Margin) -> DataFrame:
        return _compute_sampling_rates(cells, margin, keys[margin.name], token_share)

    independent, nested = (
        [margin for margin in margins if bool(margin.within) == is_nested]
        for is_nested in (False, True)
    )
    for margin_group in filter(None, (independent, nested)):
        for rates in map_concurrently(docs.sparkSession, compute_rates, margin_group):
            cells = join_null_safe(cells, rates, rates.columns[:-1])
        cells = materialize(cells)
    return cells


def _compute_target_errors(
    cells: DataFrame, levels: Sequence[str]
) -> tuple[float, float]:
    """Return the maximum relative error and the total absolute error in tokens, across all margins and levels."""
    stack_args = ", ".join(f"'{level}', {level}, rate_{level}" for level in levels)
    stacked = cells.selectExpr(
        f"stack({len(levels)}, {stack_args}) AS (margin, level, rate_level)",
        "tokens",
        "weight",
    )
    gap = F.abs(_expected_tokens() - _target_tokens("level")).alias("gap")
    target = _target_tokens("level").alias("target")
    level_errors = stacked.groupBy("margin", "level").agg(gap, target)
    return tuple(
        level_errors.agg(
            F.zeroifnull(F.max(F.try_divide("gap", "target"))), F.sum("gap")
        ).first()
    )


def _rake(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rescale the weights so that the expected token count of each level of one margin matches its target.

    Saturated cells cannot contribute more, so any shortfall is spread over the unsaturated cells only. If a level's
    target covers all its tokens, its non-zero weights are raised to at least 1.
    """
    target = _target_tokens(keys[-1])
    expected = _expected_tokens()
    unsaturated_tokens = F.sum(
        F.when(F.col("weight") < 1, F.col("tokens") * F.col("weight"))
    )
    growth_factor = F.when(
        target > expected, 1 + F.try_divide(target - expected, unsaturated_tokens)
    )
    factors = cells.groupBy(*keys).agg(
        F.coalesce(growth_factor, F.try_divide(target, expected), F.lit(0)).alias(
            "factor"
        ),
        (target >= F.sum("tokens")).alias("is_whole"),
    )
    min_weight = F.when(F.col("is_whole"), F.signum("weight"))
    weight = F.least(
        F.greatest(F.col("weight") * F.col("factor"), min_weight), F.lit(_MAX_WEIGHT)
    )
    return (
        join_null_safe(cells, factors, keys)
        .withColumn("weight", weight)
        .drop("factor", "is_whole")
    )


def fit_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    tokens: Column,
    token_share: float = 0.5,
    tolerance: float = 1e-3,
    allow_gaps: bool = False,
) -> Mixture:
    """Fit weights that sample ``token_share`` of the tokens and meet all margin targets, in one pass over ``docs``.

    Iterates until every level is within ``tolerance`` of its target or the error stops improving. Failure to converge
    raises ``InfeasibleTargetsError`` unless ``allow_gaps`` is set. In that case, levels with too few tokens are taken
    in full, the first margin takes precedence in a conflict, and ``Mixture.report`` shows the remaining gaps.

    Null or negative token counts are treated as 0, duplicate rows are counted each time, other columns are ignored,
    and empty input gives a mixture that selects nothing.
    """
    cells = _build_cells_with_rates(docs, margins, tokens, token_share).withColumn(
        "weight", F.lit(float(token_share))
    )
    error_history: list[float] = []
    while (
        len(error_history) <= _PATIENCE
        or error_history[-1] < _LEAST_PROGRESS * error_history[-1 - _PATIENCE]
    ):
        previous_cells = cells
        cells = materialize(
            reduce(_rake, reversed(_get_margin_keys(margins).values()), cells)
        )
        release(previous_cells)
        max_relative_error, total_error = _compute_target_errors(
            cells, list(_level_columns(margins))
        )
        if max_relative_error <= tolerance:
            return Mixture(margins, cells)
        error_history.append(total_error)

    mixture = Mixture(margins, cells)
    worst_level = (
        mixture.report()
        .orderBy(F.expr("-abs(expected_tokens - target_tokens)"), "margin", "level")
        .first()
    )
    message = (
        "{} {} has {} tokens and should get {:.0f}, but can only get {:.0f}".format(
            *worst_level
        )
    )
    if not allow_gaps:
        raise InfeasibleTargetsError(message)
    logger.warning("The mixture misses targets: %s", message)
    return mixture


@dataclass(frozen=True)
class MixTargets:
    """Relative target weights by source, language and topic, for a sample of ``token_share`` of the tokens.

    Margins without explicit weights are smoothed using ``exponent``. Topics are smoothed within each language.
    """

    source: Mapping[str, float] | None = None
    lang: Mapping[str, float] | None = None
    topic: Mapping[str, float] | None = None
    token_share: float = 0.5
    exponent: float = Margin.exponent
    allow_gaps: bool = False

    def margins(self, topic: Column) -> list[Margin]:
        return [
            Margin("source", F.col("source"), self.source, self.exponent),
            Margin("lang", F.col("lang"), self.lang, self.exponent),
            Margin(
                "topic",
                topic,
                self.topic,
                self.exponent,
                within=None if self.topic else "lang",
            ),
        ]


def _calibrate(
    docs: DataFrame, targets: MixTargets, search: TopicConfig
) -> tuple[DataFrame, Mixture, Column]:
    """Return materialized document profiles (key, levels, tokens), their mixture, and a topic column for ``docs``."""
    has_topics = "topic" in docs.columns
    tokens = (
        F.col("n_tokens")
        if "n_tokens" in columns_of_type(docs, NumericType)
        else word_count()
    )
    topic_or_terms = F.col("topic") if has_topics else search.terms().alias("terms")
    key = ["doc_id", F.xxhash64("text").alias("text_hash")]
    profiles = materialize(
        docs.select(
            *key,
            "source",
            "lang",
            topic_or_terms,
            tokens.try_cast("long").alias("n_tokens"),
        )
    )
    topic = F.col("topic")
    if not has_topics:
        model = fit_topics(profiles, search)
        with_terms = profiles
        profiles = materialize(
            with_terms.withColumn("terms", model.topic("terms")).withColumnRenamed(
                "terms", "topic"
            )
        )
        release(with_terms)
        topic = model.topic(search.terms())
    margins = targets.margins(F.col("topic"))
    mixture = fit_mixture(
        profiles,
        margins,
        F.col("n_tokens"),
        targets.token_share,
        allow_gaps=targets.allow_gaps,
    )
    return profiles, mixture, topic


@frees_scratch
def plan_mixture(
    docs: DataFrame, targets: MixTargets, search: TopicConfig = TopicConfig()
) -> DataFrame:
    """Return each row's id, source, language, topic, token count, sampling ``probability`` and ``selected`` flag.

    ``source_gap``, ``lang_gap`` and ``topic_gap`` are the signed relative deviations of the row's levels from their
    targets. If there is no ``topic`` column, topics are inferred with ``fit_topics``, and a text without terms gets no
    topic. If there is no numeric ``n_tokens`` column, word counts are used. Edge cases follow ``fit_mixture``.
    """
    profiles, mixture, _ = _calibrate(docs, targets, search)
    plan = (
        mixture.draw(profiles, ROW_KEY)
        .select("document.*", "probability", "selected")
        .drop("text_hash")
    )
    report = materialize(
        mixture.report().withColumn(
            "gap", F.try_divide("expected_tokens", "target_tokens") - 1
        )
    )
    for name in _STANDARD_MARGINS:
        gaps = report.filter(F.col("margin") == name).select(
            "level", F.zeroifnull("gap").alias(f"{name}_gap")
        )
        plan = join_null_safe(
            plan.withColumn("level", F.col(name).cast("string")), gaps, ["level"]
        ).drop("level")
    return plan


@frees_scratch
def mix_documents(
    docs: DataFrame, targets: MixTargets, search: TopicConfig = TopicConfig()
) -> DataFrame:
    """Return the rows selected by ``plan_mixture``, with all their columns. Document text is never shuffled."""
    _, mixture, topic = _calibrate(docs, targets, search)
    return replace(mixture, margins=targets.margins(topic)).sample(docs)
