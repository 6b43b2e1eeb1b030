"""Sparse rule ensembles (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Each path from a root in a shallow random forest defines a rule: a conjunction of threshold conditions. A lasso
logistic regression selects and weights a few of them, giving an interpretable model that Spark can evaluate as a
single expression.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

# Matches one branch in a tree's ``toDebugString`` output, where indentation gives the depth.
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    feature: str
    comparison: str
    threshold: float

    def holds(self, features: Column) -> Column:
        value = features[self.feature]
        return (
            value > self.threshold
            if self.comparison == ">"
            else value <= self.threshold
        )


Rule = tuple[Condition, ...]


def _rule_indicator(rule: Rule, features: Column) -> Column:
    return reduce(
        operator.and_, (condition.holds(features) for condition in rule)
    ).cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are the ``intercept`` plus the ``weights`` of the matching rules."""

    intercept: float
    weights: dict[Rule, float] = field(default_factory=dict)

    def probability(self, features: Column) -> Column:
        """Compile the rules into a probability expression over a struct of features."""
        terms = [
            lit(self.intercept),
            *(
                weight * _rule_indicator(rule, features)
                for rule, weight in self.weights.items()
            ),
        ]
        return 1 / (1 + exp(-_balanced_sum(terms)))

    def __str__(self) -> str:
        lines = [f"{self.intercept:+.2f} always"]
        for rule, weight in sorted(
            self.weights.items(), key=lambda item: -abs(item[1])
        ):
            lines.append(
                f"{weight:+.2f} if "
                + " and ".join("{} {} {:.4g}".format(*condition) for condition in rule)
            )
        return "\n".join(lines)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum ``terms`` pairwise to keep the expression tree shallow, since the optimizer traverses it recursively."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def fit_rule_ensemble(
    examples: DataFrame,
    n_trees: int = 16,
    max_depth: int = 4,
    l1_penalty: float = 5e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit to a bounded number of ``examples`` with a struct of numeric ``features`` and a ``label`` of 0 or 1.

    A higher ``l1_penalty`` keeps fewer rules. If either class is missing, the ensemble has no rules and predicts
    the positive rate with add-one smoothing.
    """
    feature_names = examples.schema["features"].dataType.names
    features = col("features")
    # A single sorted partition makes the forest's random sampling reproducible on any cluster.
    examples = (
        examples.select("features", "label")
        .repartition(1)
        .sortWithinPartitions("features", "label")
        .cache()
    )

    def build_training_df(columns: Sequence[Column]) -> DataFrame:
        return examples.select(
            array_to_vector(array(*columns)).alias("features"), "label"
        )

    try:
        n_positive, n_negative = examples.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        rules: list[Rule] = []
        if n_positive and n_negative:
            forest = RandomForestClassifier(
                numTrees=n_trees, maxDepth=max_depth, maxBins=256, seed=seed
            )
            forest_model = forest.fit(
                build_training_df(
                    [features[name].cast("double") for name in feature_names]
                )
            )
            rules = sorted(
                set(parse_tree_paths(forest_model.toDebugString, feature_names))
            )
        if not rules:
            return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)))
        # Disable standardization so that rules with low support are effectively penalized more heavily.
        lasso = LogisticRegression(
            regParam=l1_penalty, elasticNetParam=1.0, standardization=False, tol=1e-5
        )
        lasso_model = lasso.fit(
            build_training_df([_rule_indicator(rule, features) for rule in rules])
        )
    finally:
        examples.unpersist()
    weights = zip(rules, lasso_model.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso_model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def parse_tree_paths(debug_string: str, feature_names: Sequence[str]) -> Iterator[Rule]:
    """Yield the conditions on the path to each non-root node.

    When conditions share a feature and comparison, only the deepest, and therefore tightest, is kept.
    """
    path: dict[int, Condition] = {}
    for indent, feature_index, comparison, threshold in _BRANCH_PATTERN.findall(
        debug_string
    ):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            feature_names[int(feature_index)], comparison, float(threshold)
        )
        yield tuple(
            sorted({condition[:2]: condition for condition in path.values()}.values())
        )
