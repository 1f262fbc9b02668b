"""An interpretable quality classifier: a sparse rule ensemble over text statistics.

Implements RuleFit from Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Every path in a forest of
shallow trees becomes a conjunctive rule, a lasso logistic regression selects and weights the rules, and the selected
rules compile into a single column expression.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.llm.text_statistics import STATISTICS, text_statistics
from stintwise.llm.training import probability, sample_examples
from stintwise.sources.scratch import materialize, release

_TRAINING_PARTITIONS = 4
_MAX_LASSO_ITERATIONS = 5_000
_LASSO_TOLERANCE = 1e-6


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate: ``statistic > threshold`` if ``above``, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"statistics.{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions, in canonical order so that identical paths from different trees are deduplicated."""

    conditions: tuple[Condition, ...] = ()

    def narrowed(self, new: Condition) -> "Rule":
        """Return a copy with ``new`` added, replacing any looser condition with the same statistic and direction."""
        others = (
            old
            for old in self.conditions
            if (old.statistic, old.above) != (new.statistic, new.above)
        )
        return Rule(tuple(sorted([*others, new])))

    def sql(self) -> str:
        return " AND ".join(condition.sql() for condition in self.conditions)


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model where the log-odds of good quality are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Return the probability of good quality. Requires a ``statistics`` column from ``text_statistics``."""
        terms = [
            f"if({rule.sql()}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return probability(F.expr(" + ".join([f"{self.intercept!r}D", *terms])))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights, key=lambda rule: -abs(self.weights[rule]))
        lines = [f"{self.weights[rule]:+.3f} if {rule.sql()}" for rule in sorted_rules]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def _extract_path_rules(node: JavaObject, rule: Rule) -> Iterator[Rule]:
    """Yield a rule for each descendant of ``node``, extending ``rule`` with the splits along its path."""
    if node.numDescendants():
        split = node.split()
        for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
            child_rule = rule.narrowed(
                Condition(STATISTICS[split.featureIndex()], above, split.threshold())
            )
            yield child_rule
            yield from _extract_path_rules(child, child_rule)


def _generate_candidate_rules(
    examples: DataFrame, n_trees: int, depth: int, seed: int
) -> list[Rule]:
    features = array_to_vector(F.array(*[f"statistics.{name}" for name in STATISTICS]))
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, maxBins=128, minInstancesPerNode=2, seed=seed
    )
    trees = forest.fit(examples.withColumn("features", features)).trees
    return sorted(
        {
            rule
            for tree in trees
            for rule in _extract_path_rules(tree._java_obj.rootNode(), Rule())
        }
    )


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean log loss plus ``penalty`` times the L1 norm of the weights.

    Row ``i`` represents ``counts[i]`` examples. The solver is accelerated proximal gradient descent.
    """
    sample_weights = counts / counts.sum()
    means = sample_weights @ design
    centred = np.column_stack([np.ones(len(design)), design - means])
    step = 4 / np.linalg.eigvalsh(centred.T * sample_weights @ centred)[-1]
    shrinkage = np.append(0, np.full(len(means), step * penalty))
    solution = lookahead = np.zeros(len(shrinkage))
    for iteration in range(_MAX_LASSO_ITERATIONS):
        errors = 0.5 + 0.5 * np.tanh(centred @ lookahead / 2) - labels
        updated = lookahead - step * (errors * sample_weights) @ centred
        previous = solution
        solution = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        if np.abs(solution - lookahead).max() < step * _LASSO_TOLERANCE:
            break
        lookahead = solution + iteration / (iteration + 3) * (solution - previous)
    return float(solution[0] - means @ solution[1:]), solution[1:]


def _fit_rule_weights(
    examples: DataFrame, rules: list[Rule], penalty: float
) -> RuleEnsemble:
    """Fit rule weights on the driver.

    Examples are first aggregated by matching rules and label, so the collected data is small and bounded by the sample.
    """
    rule_matches = F.expr(f"array({', '.join(rule.sql() for rule in rules)})").alias(
        "met"
    )
    patterns = (
        examples.groupBy(rule_matches, "label")
        .count()
        .orderBy("met", "label")
        .toArrow()
    )
    design = np.stack(patterns["met"].to_numpy()).astype(np.float64)
    intercept, weights = fit_lasso_logistic(
        design, patterns["label"].to_numpy(), patterns["count"].to_numpy(), penalty
    )
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights.tolist()) if weight},
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_per_class: int = 6_000,
    n_trees: int = 16,
    depth: int = 4,
    penalty: float = 1e-3,
    seed: int = 42,
) -> RuleEnsemble:
    """Train a rule ensemble on the full text of up to ``max_per_class`` labelled documents per class.

    Each rule has up to ``depth`` conditions, and a larger ``penalty`` selects fewer rules. See ``sample_examples`` for
    how invalid labels and duplicate rows are handled. If a class is missing or no statistic separates the classes, the
    model predicts the smoothed positive rate for every text (0.5 if there are no labels).
    """
    examples = sample_examples(docs, labels, label, max_per_class, seed)
    prior_model = RuleEnsemble(examples.prior_log_odds, {})
    if not examples.has_both_classes:
        return prior_model
    features = examples.rows.select(
        "draw", "label", text_statistics(F.col("text")).alias("statistics")
    )
    materialized = materialize(
        features.repartition(_TRAINING_PARTITIONS, "draw").sortWithinPartitions("draw")
    )
    train_df = materialized.coalesce(_TRAINING_PARTITIONS)
    try:
        rules = _generate_candidate_rules(train_df, n_trees, depth, seed)
        if not rules:
            return prior_model
        fitted = _fit_rule_weights(train_df, rules, penalty)
        return RuleEnsemble(fitted.intercept + examples.sampling_offset, fitted.weights)
    finally:
        release(materialized)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id``, full-text ``statistics`` and a quality ``score`` from 0 to 1 for each row.

    Null text is treated as empty. Null and duplicate ids pass through, and other columns are ignored.
    """
    return docs.select(
        "doc_id", text_statistics(F.col("text")).alias("statistics")
    ).withColumn("score", model.score())
