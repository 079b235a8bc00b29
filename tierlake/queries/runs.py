"""Queries that compare and look up logged training runs."""

from pyspark.sql import DataFrame, SparkSession

from tierlake.operators.metrics import METRICS
from tierlake.queries.inputs import read_table
from tierlake.tracking import runs

ELIGIBLE_RUNS_SQL = (
    "SELECT * FROM training_runs WHERE run_status = 'FINISHED' AND NOT isnan(accuracy)"
)


def find_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest finished run per experiment and data fingerprint, with a null run ID if there is none."""
    return runs.summarize_runs_by_fingerprint(
        read_table(spark, data_dir, "training_runs")
    )


TRAINED_VERSIONS_SQL = """
SELECT experiment, data_fingerprint, count(*) FILTER (run_status = 'FINISHED') AS n_finished,
       first(run_id ORDER BY started_at DESC, run_id) FILTER (run_status = 'FINISHED') AS run_id,
       max(started_at) FILTER (run_status = 'FINISHED') AS started_at
FROM training_runs WHERE data_fingerprint IS NOT NULL GROUP BY experiment, data_fingerprint"""


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot metrics to one row per finished run and metric, ready for a grouped bar chart."""
    scores_df = runs.unpivot_metrics(read_table(spark, data_dir, "training_runs"))
    return scores_df.select("run_id", "metric_name", "batch_id", "algorithm", "score")


LONG_METRICS_SQL = """
SELECT run_id, unnest(['accuracy', 'weighted_recall', 'weighted_precision', 'f1']) AS metric_name,
       batch_id, algorithm, unnest([accuracy, weighted_recall, weighted_precision, f1]) AS score
FROM training_runs WHERE run_status = 'FINISHED'"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank finished runs by validation accuracy within each experiment."""
    ranked_df = runs.build_leaderboard(read_table(spark, data_dir, "training_runs"))
    return ranked_df.select("experiment", "place", "run_id", "algorithm", *METRICS)


LEADERBOARD_SQL = f"""
SELECT experiment,
       row_number() OVER (PARTITION BY experiment ORDER BY accuracy DESC, started_at, run_id) AS place,
       run_id, algorithm, accuracy, weighted_recall, weighted_precision, f1
FROM ({ELIGIBLE_RUNS_SQL})"""


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most accurate run of each training batch, with the runner-up's accuracy."""
    best_runs_df = runs.get_best_run_per_batch(
        read_table(spark, data_dir, "training_runs")
    )
    return best_runs_df.withColumnRenamed("runner_up", "runner_up_accuracy")


BEST_RUN_PER_BATCH_SQL = f"""
SELECT batch_id, run_id, algorithm, accuracy, lead(accuracy) OVER best_first AS runner_up_accuracy,
       count(*) OVER (PARTITION BY batch_id) AS n_candidates
FROM ({ELIGIBLE_RUNS_SQL})
WINDOW best_first AS (PARTITION BY batch_id ORDER BY accuracy DESC, started_at, run_id)
QUALIFY row_number() OVER best_first = 1"""
