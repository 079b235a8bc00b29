"""Model registry state, derived from the event log.

A 'register' event creates a model version from a run. A 'promote' event moves its target version to a
stage and archives the version previously in that stage. Events are ordered by timestamp, then by ID,
and may arrive late or be duplicated.

The log is never replayed sequentially. A version is in a stage if and only if its latest promotion is
also the latest promotion to that stage. Both are max aggregations, which can be combined map-side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.values import all_not_null
from tierlake.operators.joins import join_lookup
from tierlake.operators.ranking import with_row_number
from tierlake.runtime.frames import materialise

REGISTER, PROMOTE = "register", "promote"
PRODUCTION = "Production"
ARCHIVED = "Archived"
NO_STAGE = "None"
EVENT_ORDER = ("event_at", "event_id")


def get_registrations(events_df: DataFrame) -> DataFrame:
    """Return deduplicated register events."""
    return (
        events_df.filter(F.col("event_type") == REGISTER)
        .select("model_name", "run_id", *EVENT_ORDER)
        .distinct()
    )


def get_promotions(events_df: DataFrame) -> DataFrame:
    """Return promote events with a non-null stage and target, including duplicates."""
    return events_df.filter(
        (F.col("event_type") == PROMOTE)
        & all_not_null(["stage_name", "target_event_id"])
    )


def get_model_versions(events_df: DataFrame) -> DataFrame:
    """Return registrations with a `model_version` numbered from 1 within each model."""
    versions_df = with_row_number(
        materialise(get_registrations(events_df)),
        ["model_name"],
        EVENT_ORDER,
        "model_version",
    )
    return versions_df.withColumn("model_version", F.col("model_version").cast("int"))


def get_promoted_versions(events_df: DataFrame) -> DataFrame:
    """Return every registration that has ever been promoted, with its current `stage_name`.

    Promotions whose target is not a version of the same model are ignored.
    """
    version_cols = ["model_name", "run_id", *EVENT_ORDER]
    promotions_df = (
        get_promotions(events_df)
        .groupBy("model_name", "target_event_id", "stage_name")
        .agg(F.max(F.struct(*EVENT_ORDER, "stage_name")).alias("move"))
        .withColumnRenamed("target_event_id", "event_id")
        .join(get_registrations(events_df), ["model_name", "event_id"])
    )
    latest_by_version_df = promotions_df.groupBy(*version_cols).agg(
        F.max("move").alias("move")
    )
    latest_by_stage_df = promotions_df.groupBy("model_name", "stage_name").agg(
        F.max("move").alias("move")
    )
    return latest_by_version_df.join(
        latest_by_stage_df, ["model_name", "move"], "left"
    ).select(
        *version_cols, F.coalesce("stage_name", F.lit(ARCHIVED)).alias("stage_name")
    )


def get_versions_in_stage(events_df: DataFrame, stage: str = PRODUCTION) -> DataFrame:
    """Return the registration currently in `stage` for each model that has one."""
    return get_promoted_versions(events_df).filter(F.col("stage_name") == stage)


def get_version_stages(events_df: DataFrame) -> DataFrame:
    """Return all versions with their `stage_name`: the current stage, 'Archived', or 'None' if never promoted."""
    stages_df = get_promoted_versions(events_df).select("event_id", "stage_name")
    return (
        get_model_versions(events_df)
        .join(stages_df, "event_id", "left")
        .fillna({"stage_name": NO_STAGE})
    )


def compare_deployed_accuracy(
    versions_df: DataFrame, runs_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Compare each deployed model's `logged_accuracy` with the `observed_accuracy` of its labelled predictions."""
    observed_df = (
        predictions_df.filter(F.col("label_index").isNotNull())
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_labelled"),
            (
                F.count_if(F.col("predicted_index") == F.col("label_index"))
                / F.count("*")
            ).alias("observed_accuracy"),
        )
    )
    logged_df = runs_df.select("run_id", F.col("accuracy").alias("logged_accuracy"))
    deployed_df = versions_df.select("model_name", "run_id").join(
        logged_df, "run_id", "left"
    )
    return join_lookup(deployed_df, observed_df, ["run_id"]).fillna({"n_labelled": 0})
