"""Queries over the run log, which has one row per tuned algorithm in each training batch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.labels import split_labels
from tierlake.operators.metrics import METRICS
from tierlake.operators.ranking import with_row_number

FINISHED, FAILED = "FINISHED", "FAILED"
TAGS = ("algorithm", "run_status", "data_fingerprint", "label_order")
# Name of the run param that records the expected number of candidates in the batch.
BATCH_SIZE = "batch_size"


def _is_finished() -> Column:
    return F.col("run_status") == FINISHED


def _filter_eligible_runs(runs_df: DataFrame, metric: str) -> DataFrame:
    return runs_df.filter(_is_finished() & F.col(metric).isNotNull() & ~F.isnan(metric))


def _ranking_order(metric: str) -> tuple[Column | str, ...]:
    return -F.col(metric), "started_at", "run_id"


def build_leaderboard(runs_df: DataFrame, metric: str = "accuracy") -> DataFrame:
    """Return finished runs with a valid metric, ranked per experiment in `place`. Ties go to the earlier run."""
    return with_row_number(
        _filter_eligible_runs(runs_df, metric),
        ["experiment"],
        _ranking_order(metric),
        "place",
    )


def get_top_runs_per_batch(
    runs_df: DataFrame, top_n: int, metric: str = "accuracy"
) -> DataFrame:
    """Return the best `top_n` runs in each batch, with their rank in `place`.

    Spark also applies the limit before the shuffle, so even a large batch shuffles at most `top_n` runs per task.
    """
    window = Window.partitionBy("batch_id").orderBy(*_ranking_order(metric))
    return (
        _filter_eligible_runs(runs_df, metric)
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= top_n)
    )


def get_best_run_per_batch(runs_df: DataFrame, metric: str = "accuracy") -> DataFrame:
    """Return the best run in each batch, with the second-best score (`runner_up`) and `n_candidates`."""
    best_run = F.min_by(F.struct("run_id", "algorithm", metric), "place")
    runner_up = F.max(F.when(F.col("place") == 2, F.col(metric)))
    best_df = (
        get_top_runs_per_batch(runs_df, 2, metric)
        .groupBy("batch_id")
        .agg(best_run.alias("winner"), runner_up.alias("runner_up"))
    )
    counts_df = (
        _filter_eligible_runs(runs_df, metric)
        .groupBy("batch_id")
        .agg(F.count("*").alias("n_candidates"))
    )
    return best_df.join(counts_df, "batch_id").select(
        "batch_id", "winner.*", "runner_up", "n_candidates"
    )


def summarize_runs_by_fingerprint(runs_df: DataFrame) -> DataFrame:
    """Return `n_finished` and the latest finished run, if any, per experiment and data fingerprint."""
    # Bitwise NOT reverses the ID order without risk of overflow, so ties go to the smaller ID.
    recency_key = F.struct(
        "started_at", F.bitwise_not("run_id").alias("flipped_id"), "run_id"
    )
    return (
        runs_df.filter(F.col("data_fingerprint").isNotNull())
        .groupBy("experiment", "data_fingerprint")
        .agg(
            F.count_if(_is_finished()).alias("n_finished"),
            F.max(F.when(_is_finished(), recency_key)).alias("latest"),
        )
        .select(
            "experiment",
            "data_fingerprint",
            "n_finished",
            "latest.run_id",
            "latest.started_at",
        )
    )


def get_best_run_per_completed_batch(
    runs_df: DataFrame, metric: str = "accuracy"
) -> DataFrame:
    """Return the best `run_id` and earliest `started_at` for each batch whose candidates have all finished.

    A batch interrupted between candidates has fewer logged runs than its `BATCH_SIZE` and is excluded.
    """
    expected_runs = F.get(
        F.filter("params", lambda param: param.param_name == BATCH_SIZE), 0
    ).param_value.try_cast("int")
    is_complete = F.bool_and(_is_finished()) & (
        F.count("*") >= F.coalesce(F.max(expected_runs), F.lit(0))
    )
    best_run_id = F.min(F.struct(F.isnull(metric), *_ranking_order(metric))).run_id
    return (
        runs_df.groupBy("batch_id")
        .agg(
            best_run_id.alias("run_id"),
            F.min("started_at").alias("started_at"),
            is_complete.alias("is_whole"),
        )
        .filter("is_whole")
        .drop("is_whole")
    )


def unpivot_metrics(runs_df: DataFrame) -> DataFrame:
    """Unpivot the overall metrics to one row per finished run and metric, keeping null scores."""
    return runs_df.filter(_is_finished()).unpivot(
        ["run_id", "batch_id", "algorithm"], list(METRICS), "metric_name", "score"
    )


def flatten_run_data(runs_df: DataFrame) -> DataFrame:
    """Flatten each run to one row per tag, param and metric, dropping entries with a null name or value."""

    def build_entry(
        kind: str,
        name: Column,
        text: Column | None = None,
        number: Column | None = None,
    ) -> Column:
        return F.struct(
            F.lit(kind).alias("entry_kind"),
            name.alias("entry_name"),
            F.lit(text).cast("string").alias("text_value"),
            F.lit(number).cast("double").alias("number_value"),
        )

    entry_arrays = [
        F.array(*(build_entry("tag", F.lit(tag), text=F.col(tag)) for tag in TAGS)),
        F.transform(
            "params",
            lambda param: build_entry(
                "param", param.param_name, text=param.param_value
            ),
        ),
        F.array(
            *(
                build_entry("metric", F.lit(metric), number=F.col(metric))
                for metric in METRICS
            )
        ),
        F.transform(
            "class_metrics",
            lambda metric: build_entry(
                "metric", metric.metric_name, number=metric.score
            ),
        ),
    ]
    all_entries = F.concat(
        *(F.coalesce(entries, F.array()) for entries in entry_arrays)
    )
    has_value = F.col("text_value").isNotNull() | F.col("number_value").isNotNull()
    return runs_df.select("run_id", "experiment", F.inline(all_entries)).filter(
        F.col("entry_name").isNotNull() & has_value
    )


def get_label_orders(runs_df: DataFrame) -> DataFrame:
    """Return the ordered class names as a `labels` array for each run that logged them."""
    return runs_df.filter(F.col("label_order").isNotNull()).select(
        "run_id", split_labels("label_order").alias("labels")
    )


def decode(predictions_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Map actual and predicted indices to class names using each run's label order, and add `confidence`."""
    return predictions_df.join(get_label_orders(runs_df), "run_id", "left").select(
        *predictions_df.columns,
        F.get("labels", "label_index").alias("actual_tier"),
        F.get("labels", "predicted_index").alias("predicted_tier"),
        F.get("probability", "predicted_index").alias("confidence"),
    )
