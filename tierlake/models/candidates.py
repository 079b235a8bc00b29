"""Candidate classifiers for model selection, and their hyperparameter grids."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier

Hyperparameters = dict[str, Any]


@dataclass(frozen=True)
class Candidate:
    """A Spark ML classifier and its hyperparameter grid, keyed by parameter name."""

    name: str
    classifier: Estimator
    grid: Mapping[str, Sequence[Any]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for parameter, values in self.grid.items():
            if not self.classifier.hasParam(parameter):
                raise ValueError(f"{self.name} has no parameter {parameter!r}")
            if not values:
                raise ValueError(f"{self.name} lists no values for {parameter!r}")

    @property
    def settings(self) -> list[Hyperparameters]:
        """Every combination in the grid, with the last parameter varying fastest."""
        return [
            dict(zip(self.grid, values))
            for values in itertools.product(*self.grid.values())
        ]

    @property
    def has_choice(self) -> bool:
        return len(self.settings) > 1

    def configured(self, params: Hyperparameters) -> Estimator:
        """Return a copy of the classifier with the given hyperparameters applied."""
        classifier = self.classifier.copy()
        for parameter, value in params.items():
            classifier.set(classifier.getParam(parameter), value)
        return classifier


def make_logistic_regression(reg_param: float = 0.01) -> LogisticRegression:
    return LogisticRegression(family="multinomial", maxIter=50, regParam=reg_param)


def make_random_forest(
    seed: int, trees: int = 50, depth: int = 10
) -> RandomForestClassifier:
    # Caching node ids avoids sending the trees to executors and traversing them from the root at every level.
    # The cache's lineage is bounded by the tree depth, so checkpointing is unnecessary.
    return RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=-1,
    )


def default_candidates(seed: int) -> list[Candidate]:
    """Return a linear and a non-linear candidate with their default grids. Ties are broken by list order."""
    return [
        Candidate(
            "logistic_regression",
            make_logistic_regression(),
            {"regParam": (0.01, 0.1, 0.5), "elasticNetParam": (0.0, 0.5)},
        ),
        Candidate(
            "random_forest",
            make_random_forest(seed),
            {"numTrees": (50, 100), "maxDepth": (5, 10)},
        ),
    ]
