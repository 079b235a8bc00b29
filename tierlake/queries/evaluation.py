"""Evaluation metrics for multiple training runs, computed from their stored predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators import calibration, metrics
from tierlake.queries.inputs import ANALYSIS, read_table
from tierlake.schemas import PANEL_KEY
from tierlake.tracking.runs import decode, get_label_orders


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    scored_df = read_table(spark, data_dir, "scored_rows")
    return metrics.confusion_counts(
        scored_df, "label_index", "predicted_index", by=["run_id"]
    )


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode stored class indices to tier names. Each run has its own label order."""
    decoded_df = decode(
        read_table(spark, data_dir, "scored_rows"),
        read_table(spark, data_dir, "training_runs"),
    )
    return decoded_df.select(
        "run_id", *PANEL_KEY, "actual_tier", "predicted_tier", "confidence"
    )


DECODED_PREDICTIONS_SQL = """
SELECT run_id, neigh_code, data_year,
       if(label_index >= 0, string_split(label_order, ',')[label_index + 1], NULL) AS actual_tier,
       if(predicted_index >= 0, string_split(label_order, ',')[predicted_index + 1], NULL) AS predicted_tier,
       if(predicted_index >= 0, probability[predicted_index + 1], NULL) AS confidence
FROM scored_rows LEFT JOIN training_runs USING (run_id)"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted recall, precision and F1 for each run."""
    return metrics.overall_metrics(
        _load_confusion_counts(spark, data_dir), by=["run_id"]
    )


OVERALL_METRICS_SQL = """
WITH labelled AS (SELECT * FROM scored_rows WHERE label_index IS NOT NULL), classes AS (
    SELECT run_id, support, hits, hits / support AS r, coalesce(hits / predicted, 0) AS p
    FROM (
        SELECT run_id, label_index AS class, count(*) AS support,
               count(*) FILTER (predicted_index = label_index) AS hits
        FROM labelled GROUP BY ALL
    )
    LEFT JOIN (SELECT run_id, predicted_index AS class, count(*) AS predicted FROM labelled GROUP BY ALL)
        USING (run_id, class)
)
SELECT run_id, sum(support)::BIGINT AS n_rows, sum(hits) / n_rows AS accuracy,
       sum(support * r) / n_rows AS weighted_recall, sum(support * p) / n_rows AS weighted_precision,
       sum(support * if(p + r = 0, 0, 2 * p * r / (p + r))) / n_rows AS f1
FROM classes GROUP BY run_id"""


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and precision for every tier name in each run's label order."""
    label_orders_df = get_label_orders(read_table(spark, data_dir, "training_runs"))
    return metrics.named_class_metrics(
        _load_confusion_counts(spark, data_dir), label_orders_df, "run_id"
    )


_RUN_CLASSES_SQL = """
labelled AS (SELECT * FROM scored_rows WHERE label_index IS NOT NULL), classes AS (
    SELECT run_id, generate_subscripts(labels, 1)::INT - 1 AS class_index, unnest(labels) AS class_name
    FROM (SELECT run_id, string_split(label_order, ',') AS labels FROM training_runs)
)"""

CLASS_METRICS_SQL = f"""
WITH {_RUN_CLASSES_SQL}
SELECT * EXCLUDE (hits), if(support = 0, 0, hits / support) AS class_recall,
       if(n_predicted = 0, 0, hits / n_predicted) AS class_precision
FROM (
    SELECT run_id, class_index, class_name, count(*) FILTER (label_index = class_index) AS support,
           count(*) FILTER (predicted_index = class_index) AS n_predicted,
           count(*) FILTER (label_index = class_index AND predicted_index = class_index) AS hits
    FROM classes JOIN labelled USING (run_id) GROUP BY ALL
)"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's rows by actual and predicted tier, filling empty cells with zero."""
    label_orders_df = get_label_orders(read_table(spark, data_dir, "training_runs"))
    return metrics.confusion_matrix(
        _load_confusion_counts(spark, data_dir), label_orders_df, "run_id"
    ).select(
        "run_id",
        F.col("actual").alias("actual_index"),
        F.col("predicted").alias("predicted_index"),
        F.col("actual_name").alias("actual_tier"),
        F.col("predicted_name").alias("predicted_tier"),
        "n_rows",
    )


CONFUSION_MATRIX_SQL = f"""
WITH {_RUN_CLASSES_SQL}
SELECT run_id, a.class_index AS actual_index, p.class_index AS predicted_index,
       a.class_name AS actual_tier, p.class_name AS predicted_tier,
       count(*) FILTER (s.label_index = a.class_index AND s.predicted_index = p.class_index) AS n_rows
FROM classes a JOIN classes p USING (run_id) JOIN labelled s USING (run_id) GROUP BY 1, 2, 3, 4, 5"""


def confusion_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each run's confusion matrix to one row per actual tier and one column per predicted tier."""
    label_orders_df = get_label_orders(read_table(spark, data_dir, "training_runs"))
    pivoted_df = metrics.pivot_confusion_matrix(
        _load_confusion_counts(spark, data_dir),
        label_orders_df,
        "run_id",
        ANALYSIS.tiers,
    )
    return pivoted_df.withColumnsRenamed(
        {"actual": "actual_index", "actual_name": "actual_tier"}
    )


CONFUSION_GRID_SQL = f"""
WITH {_RUN_CLASSES_SQL}
SELECT run_id, actual_index, actual_tier, count(*) FILTER (named = 'low') AS as_low,
       count(*) FILTER (named = 'mid') AS as_mid, count(*) FILTER (named = 'high') AS as_high,
       count(named) - as_low - as_mid - as_high AS as_other
FROM (
    SELECT a.run_id, a.class_index AS actual_index, a.class_name AS actual_tier,
           if(s.label_index = a.class_index, p.class_name, NULL) AS named
    FROM classes a JOIN labelled s USING (run_id)
    LEFT JOIN classes p ON p.run_id = s.run_id AND p.class_index = s.predicted_index
)
GROUP BY run_id, actual_index, actual_tier"""


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute probability calibration metrics and log loss for each run."""
    scored_df = read_table(spark, data_dir, "scored_rows")
    bins_df = calibration.confidence_bins(
        scored_df, "label_index", "predicted_index", "probability", by=["run_id"]
    )
    return calibration.calibration_metrics(bins_df, by=["run_id"])


CALIBRATION_SQL = """
WITH labelled AS (
    SELECT run_id, label_index = predicted_index AS correct,
           if(predicted_index >= 0, probability[predicted_index + 1], NULL) AS confidence,
           if(label_index >= 0, probability[label_index + 1], NULL) AS chance
    FROM scored_rows WHERE label_index IS NOT NULL
), bins AS (
    SELECT run_id, count(*) AS n, count(*) FILTER (correct) AS hits, sum(confidence) AS claimed,
           sum(-ln(if(chance BETWEEN 1e-15 AND 1, chance, 1e-15))) AS loss
    FROM labelled WHERE confidence BETWEEN 0 AND 1 GROUP BY run_id, least(floor(confidence * 10), 9)
)
SELECT run_id, sum(n)::BIGINT AS n_rows, sum(hits) / n_rows AS accuracy, sum(claimed) / n_rows AS mean_confidence,
       sum(abs(hits - claimed)) / n_rows AS calibration_error, sum(loss) / n_rows AS log_loss
FROM bins GROUP BY run_id"""
