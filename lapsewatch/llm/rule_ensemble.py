"""Sparse rule ensembles (RuleFit): interpretable classifiers that run as column expressions.

Every path from the root of a shallow decision tree to one of its nodes is a conjunctive rule. A
lasso logistic regression over these rules selects a sparse subset (Friedman and Popescu,
"Predictive Learning via Rule Ensembles", 2008).
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp

from lapsewatch.sources.scratch import checkpoint

# Matches a branch in a tree model's toDebugString output. Indentation encodes the depth.
BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    statistic: str
    comparison: str
    threshold: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log-odds are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, struct_column: str) -> Column:
        """Return the probability of label 1 given the statistics in ``struct_column``."""
        terms = [
            f"if({rule_to_sql(rule, struct_column)}, {w!r}D, 0D)"
            for rule, w in self.weights.items()
        ]
        return 1 / (1 + exp(-F.expr(" + ".join([f"{self.intercept!r}D", *terms]))))

    def describe(self) -> list[str]:
        """Return one line per rule, sorted by descending absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda term: -abs(term[1]))
        return [f"{weight:+.2f} if {rule_to_sql(rule)}" for rule, weight in ranked]


def rule_to_sql(rule: Rule, struct_column: str | None = None) -> str:
    prefix = f"`{struct_column}`." if struct_column else ""
    return " AND ".join(
        f"{prefix}{name} {op} {threshold!r}D" for name, op, threshold in rule
    )


def fit_rule_ensemble(
    examples: DataFrame,
    n_trees: int = 30,
    max_depth: int = 4,
    penalty: float = 3e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on a 0/1 ``label`` and a ``statistics`` struct of non-null numbers.

    A higher lasso ``penalty`` selects fewer rules. If either class is missing, or no feature
    separates the classes, the model has no rules and its intercept gives the smoothed prior of
    label 1.
    """
    examples = checkpoint(examples.select(col("label").cast("double"), "statistics"))
    n_pos, n_neg = examples.agg(*(count_if(col("label") == n) for n in (1, 0))).first()
    baseline = RuleEnsemble(math.log((n_pos + 1) / (n_neg + 1)), {})
    if not n_pos or not n_neg:
        return baseline

    feature_names = examples.schema["statistics"].dataType.names
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, maxBins=128, seed=seed
    )
    forest_model = forest.fit(
        _with_features(examples, [f"statistics.{name}" for name in feature_names])
    )
    rules = sorted(set(parse_tree_rules(forest_model.toDebugString, feature_names)))
    if not rules:
        return baseline

    # Without standardisation, rules with low support are penalised the most.
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1, standardization=False, tol=1e-5
    )
    predicates = [f"({rule_to_sql(rule, 'statistics')})" for rule in rules]
    lasso_model = lasso.fit(checkpoint(_with_features(examples, predicates)))
    weights = zip(rules, lasso_model.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso_model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def parse_tree_rules(debug_string: str, feature_names: Sequence[str]) -> Iterator[Rule]:
    """Yield a rule for each non-root node, keeping only the tightest bounds on each feature."""
    path: dict[int, Condition] = {}
    for indent, feature_idx, comparison, threshold in BRANCH_PATTERN.findall(
        debug_string
    ):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = Condition(
            feature_names[int(feature_idx)], comparison, float(threshold)
        )
        yield tuple(
            sorted({condition[:2]: condition for condition in path.values()}.values())
        )


def _with_features(examples: DataFrame, expressions: Sequence[str]) -> DataFrame:
    features = F.expr(f"array({', '.join(f'double({expr})' for expr in expressions)})")
    return examples.select("label", array_to_vector(features).alias("features"))
