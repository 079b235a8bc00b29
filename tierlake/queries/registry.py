"""Model versions and their stages, derived from the model registry's event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.queries.inputs import read_table
from tierlake.queries.runs import BEST_RUN_PER_BATCH_SQL
from tierlake.sources.lake import Lake
from tierlake.tracking import registry
from tierlake.tracking.store import ModelStore

STAGE_COLUMNS = ("model_name", "model_version", "run_id", "stage_name")

_REGISTRY_SQL = """
events AS (SELECT DISTINCT * FROM registry_events), versions AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY event_at, event_id)::INT AS model_version
    FROM events WHERE event_type = 'register'
), moves AS (
    SELECT e.model_name, v.model_version, v.run_id, e.stage_name,
           row_number() OVER (ORDER BY e.event_at, e.event_id) AS turn
    FROM events e JOIN versions v ON v.model_name = e.model_name AND v.event_id = e.target_event_id
    WHERE e.event_type = 'promote' AND e.stage_name IS NOT NULL
)"""


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's versions, numbered in registration order, with their algorithm and data fingerprint."""
    runs_df = read_table(spark, data_dir, "training_runs")
    versions_df = registry.get_model_versions(
        read_table(spark, data_dir, "registry_events")
    )
    return versions_df.join(runs_df, "run_id", "left").select(
        "model_name",
        "model_version",
        "run_id",
        F.col("event_at").alias("registered_at"),
        "algorithm",
        "data_fingerprint",
    )


MODEL_VERSIONS_SQL = f"""
WITH {_REGISTRY_SQL}
SELECT model_name, model_version, run_id, event_at AS registered_at, algorithm, data_fingerprint
FROM versions LEFT JOIN training_runs USING (run_id)"""


def model_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stage of each model version after all promotions and rollbacks."""
    return registry.get_version_stages(
        read_table(spark, data_dir, "registry_events")
    ).select(*STAGE_COLUMNS)


MODEL_STAGES_SQL = f"""
WITH {_REGISTRY_SQL}, last_moves AS (
    SELECT model_name, model_version, max(turn) AS turn, arg_max(stage_name, turn) AS stage_name
    FROM moves GROUP BY model_name, model_version
)
SELECT model_name, model_version, run_id,
       CASE WHEN own.turn IS NULL THEN 'None'
            WHEN EXISTS (
                FROM moves later
                WHERE later.model_name = own.model_name AND later.stage_name = own.stage_name
                      AND later.turn > own.turn
            ) THEN 'Archived'
            ELSE own.stage_name END AS stage_name
FROM versions LEFT JOIN last_moves own USING (model_name, model_version)"""


def register_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each batch's best run if it is not already registered, and return the added versions.

    The merge runs twice to simulate a scheduler retry. It is idempotent, so the second call adds nothing.
    """
    store = ModelStore(Lake.temporary(spark))
    runs_df = read_table(spark, data_dir, "training_runs")
    existing_df = read_table(spark, data_dir, "registry_events")
    store.registry.append(existing_df)
    store.register_winners(runs_df)
    store.register_winners(runs_df)
    stages_df = registry.get_version_stages(store.registry.read())
    return stages_df.join(
        existing_df.select("event_id").distinct(), "event_id", "left_anti"
    ).select(*STAGE_COLUMNS)


ADDED_VERSIONS_SQL = f"""
WITH {_REGISTRY_SQL}
SELECT experiment AS model_name,
       (row_number() OVER in_turn + (SELECT count(*) FROM versions WHERE model_name = experiment))::INT
           AS model_version,
       run_id, if(lead(run_id) OVER in_turn IS NULL, 'Production', 'Archived') AS stage_name
FROM training_runs SEMI JOIN ({BEST_RUN_PER_BATCH_SQL}) USING (run_id) ANTI JOIN versions USING (run_id)
WINDOW in_turn AS (PARTITION BY experiment ORDER BY started_at, run_id)"""


def production_model_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each production model's observed accuracy with the accuracy logged at training time."""
    comparison_df = registry.compare_deployed_accuracy(
        registry.get_versions_in_stage(read_table(spark, data_dir, "registry_events")),
        read_table(spark, data_dir, "training_runs"),
        read_table(spark, data_dir, "scored_rows"),
    )
    return comparison_df.select(
        "model_name", "run_id", "logged_accuracy", "n_labelled", "observed_accuracy"
    )


PRODUCTION_ACCURACY_SQL = f"""
WITH {_REGISTRY_SQL}, live AS (
    SELECT * FROM (
        SELECT * FROM moves WHERE stage_name = 'Production'
        QUALIFY turn = max(turn) OVER (PARTITION BY model_name)
    ) own
    WHERE NOT EXISTS (
        FROM moves later
        WHERE later.model_name = own.model_name AND later.model_version = own.model_version
              AND later.turn > own.turn
    )
)
SELECT model_name, run_id, accuracy AS logged_accuracy, count(label_index) AS n_labelled,
       avg((predicted_index = label_index)::INT) AS observed_accuracy
FROM live LEFT JOIN training_runs USING (run_id) LEFT JOIN scored_rows USING (run_id) GROUP BY ALL"""
