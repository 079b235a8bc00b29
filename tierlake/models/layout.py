"""Partitioning of training data and limits on concurrent fits."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tierlake.runtime.frames import cached
from tierlake.settings import TrainingConfig

ROWS_PER_TASK = 50_000
# Even a tiny task emits statistics for every tree node, so small tables use few partitions. Tuning
# saturates the cores with concurrent fits and needs even fewer.
MIN_ROWS_PER_TASK = 3_000
MIN_ROWS_PER_TUNING_TASK = 8_000
# Round task counts up to a multiple of common core counts, so that the last wave of tasks uses every core.
TASK_STEP = 8
TASKS_PER_CORE = 4


@contextmanager
def cache_training_rows(
    rows: DataFrame,
    training: TrainingConfig,
    n_rows: int | None = None,
    min_rows_per_task: int = MIN_ROWS_PER_TASK,
) -> Iterator[DataFrame]:
    """Cache the training columns of `rows`, partitioned independently of input files, cluster and other fits.

    A random forest draws its bootstrap samples per partition, in row order. Making both deterministic keeps
    a seeded fit reproducible. Pass `n_rows`, if known, to avoid a count.
    """
    columns = list(dict.fromkeys([*training.keys, *training.features, training.target]))
    n_tasks = _tasks_per_fit(
        rows.count() if n_rows is None else n_rows, min_rows_per_task
    )
    partitioned_df = rows.select(columns).repartition(n_tasks, *columns)
    with cached(partitioned_df.sortWithinPartitions(columns)) as cached_df:
        yield cached_df


def fits_at_a_time(df: DataFrame, training: TrainingConfig) -> int:
    """Return the number of concurrent fits. Each caches a copy of the data, so use only enough to keep cores busy."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        training.parallel_fits,
        math.ceil(TASKS_PER_CORE * cores / max(df.rdd.getNumPartitions(), 1)),
    )


def _tasks_per_fit(n_rows: int, min_rows_per_task: int) -> int:
    target_tasks = TASK_STEP * math.ceil(n_rows / (TASK_STEP * ROWS_PER_TASK))
    return max(1, min(math.ceil(n_rows / min_rows_per_task), target_tasks))
