"""Configuration for the analysis (tiering and ranking) and for model training."""

import re
from dataclasses import dataclass

from pyspark.sql.types import StructType

from tierlake import schemas
from tierlake.operators.metrics import METRICS
from tierlake.schemas import PANEL_KEY

INCOME_FEATURES = ("rfd_index",)
DENSITY_FEATURES = ("population", "density_gross", "density_net", "surface")
MEASURES = (*INCOME_FEATURES, *DENSITY_FEATURES, "per_meter")


@dataclass(frozen=True)
class AnalysisConfig:
    """Settings for building the feature table from the sources.

    Attributes:
        first_year, last_year: the inclusive range of years to analyse.
        tiers: the tier labels, in ascending order.
        unknown_area_code: the sentinel code the income source uses for residents with no known area.
        keys: the join keys for the sources, which also form the unique key of the published table.
        tier_measure, tier_column: the measure binned into tiers per year, and the output column. The
            measure is not published, to prevent target leakage.
        rank_measure, rank_column: the measure ranked per year, and the output column for its rank (0 to 1).
        table_name: the name of the published table. Analyses with different names can share a lake.
    """

    first_year: int = 2013
    last_year: int = 2017
    tiers: tuple[str, ...] = ("low", "mid", "high")
    unknown_area_code: int = 99
    keys: tuple[str, ...] = PANEL_KEY
    tier_measure: str = "per_meter"
    tier_column: str = "price_tier"
    rank_measure: str = "rfd_index"
    rank_column: str = "income_rank"
    table_name: str = "features"

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"first_year {self.first_year} is after last_year {self.last_year}"
            )
        if len(self.tiers) < 2 or len(set(self.tiers)) < len(self.tiers):
            raise ValueError(
                f"tiers must be two or more different names, not {self.tiers}"
            )
        if not self.keys or len(set(self.keys) & set(PANEL_KEY)) < len(self.keys):
            raise ValueError(
                f"keys must be among the columns {PANEL_KEY} that all sources have, not {self.keys}"
            )
        if len({self.tier_measure, self.rank_measure} & set(MEASURES)) < 2:
            raise ValueError(
                f"tier_measure and rank_measure must be two different ones of {MEASURES}"
            )
        if len({self.tier_column, self.rank_column} - set(schemas.PANEL.names)) < 2:
            raise ValueError("tier_column and rank_column must be two new column names")
        if not re.fullmatch(r"[^\W_]\w*", self.table_name):
            raise ValueError(
                f"table_name must be a plain name, not {self.table_name!r}"
            )

    @property
    def schema(self) -> StructType:
        """The schema of the published table."""
        base_schema = StructType(
            [column for column in schemas.PANEL if column.name != self.tier_measure]
        )
        return schemas.columns(
            base_schema,
            **{self.rank_column: schemas.DOUBLE, self.tier_column: schemas.TEXT},
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training, evaluating and registering a classifier.

    Attributes:
        target: the column to predict.
        numeric, categorical: the feature columns, in feature vector order.
        keys: the columns that identify a row. Split and fold assignment use only these columns.
        train_fraction: the fraction of rows not held out for validation. If 1, a single
            candidate is trained on all rows and logged without metrics.
        folds: the number of cross-validation folds.
        metric: the metric to maximise in tuning and promotion: accuracy, weighted_recall,
            weighted_precision or f1.
        parallel_fits: the maximum number of concurrent fits per candidate. Reduced for large tables.
        partitions_per_linear_task: the partitions per task for non-tree models. Data is partitioned for
            tree models; the others run many cheap iterations, which are faster with fewer, larger tasks.
        experiment, model_name: the names used in the run log and in the registry.
    """

    target: str = "price_tier"
    numeric: tuple[str, ...] = INCOME_FEATURES + DENSITY_FEATURES
    categorical: tuple[str, ...] = ()
    keys: tuple[str, ...] = PANEL_KEY
    train_fraction: float = 0.8
    folds: int = 3
    seed: int = 42
    metric: str = "accuracy"
    parallel_fits: int = 8
    partitions_per_linear_task: int = 4
    experiment: str = "price_tier"
    model_name: str = "price_tier"

    def __post_init__(self) -> None:
        if not self.features:
            raise ValueError("at least one feature is needed")
        if self.target in self.features:
            raise ValueError(f"the target {self.target!r} cannot also be a feature")
        if not 0 < self.train_fraction <= 1:
            raise ValueError(
                f"train_fraction must lie between 0 and 1, not {self.train_fraction}"
            )
        if self.folds < 2:
            raise ValueError(
                f"cross-validation needs two folds or more, not {self.folds}"
            )
        if min(self.parallel_fits, self.partitions_per_linear_task) < 1:
            raise ValueError(
                "parallel_fits and partitions_per_linear_task must be positive"
            )
        if self.metric not in METRICS:
            raise ValueError(f"metric {self.metric!r} is not one of {METRICS}")

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)
