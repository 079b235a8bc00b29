"""Run a streaming job until it has processed all available input, and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.queries.inputs import CLEANED_SOURCES_SQL, income, stream_table
from tierlake.schemas import BATCH, BATCH_GROUP
from tierlake.sources.lake import LIVE, Lake
from tierlake.streaming import gates, ingest, monitoring


def stream_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of JSON price lines and flatten them into the yearly price table."""
    lake = Lake.temporary(spark)
    lines = stream_table(spark, data_dir, "price_json_lines").select(
        F.col("line_text").alias("value")
    )
    ingest.land_prices(lake, lines).awaitTermination()
    ingest.format_prices(lake).awaitTermination()
    return lake.read(LIVE, "price")


PRICES_FROM_LINES_SQL = """
SELECT record ->> '$."neigh_name "' AS neigh_name, TRY_CAST(item -> 'year' AS INT) AS data_year,
       TRY_CAST(item -> 'PerMeter' AS DOUBLE) AS per_meter
FROM (
    SELECT record, unnest(record -> '$.info[*]') AS item
    FROM (SELECT TRY_CAST(line_text AS JSON) AS record FROM price_json_lines)
)
WHERE json_type(item, 'year') IN ('BIGINT', 'UBIGINT') AND data_year IS NOT NULL
      AND json_type(item, 'PerMeter') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"""


def stream_income_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest income per neighbourhood and year, handling late rows and corrections."""
    lake = Lake.temporary(spark)
    ingest.upsert_income(
        lake, stream_table(spark, data_dir, "income_rows")
    ).awaitTermination()
    return lake.read(LIVE, "income").drop(BATCH)


CURRENT_INCOME_SQL = f"""
WITH {CLEANED_SOURCES_SQL}
SELECT neigh_code, data_year, rfd_index, ingested_at,
       count(*) OVER (PARTITION BY neigh_code, data_year) AS n_received
FROM income WHERE data_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY neigh_code, data_year ORDER BY ingested_at DESC, rfd_index DESC) = 1"""


def stream_panel_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the income and density streams into feature rows, stamped with the later ingestion time."""
    lake = Lake.temporary(spark)
    streams = (
        stream_table(spark, data_dir, table)
        for table in ("income_rows", "density_rows")
    )
    ingest.join_features(lake, *streams).awaitTermination()
    return lake.read(LIVE, "ready_features").drop(BATCH, BATCH_GROUP)


READY_FEATURES_SQL = f"""
WITH {CLEANED_SOURCES_SQL}
SELECT neigh_code, data_year, rfd_index, population, density_gross, density_net, surface,
       greatest(income.ingested_at, density_rows.ingested_at) AS ready_at
FROM income JOIN density_rows USING (neigh_code, data_year) WHERE data_year BETWEEN 2013 AND 2017"""


def stream_name_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve price records to neighbourhood codes, quarantine unmatched rows, and report pass/fail per load."""
    lake = Lake.temporary(spark)
    gates.store_name_map(lake, income(spark, data_dir))
    gates.resolve_price_names(
        lake, stream_table(spark, data_dir, "price_records")
    ).awaitTermination()
    return gates.summarize_name_resolution(lake)


NAME_FINDINGS_SQL = f"""
WITH {CLEANED_SOURCES_SQL}
SELECT ingested_at, count(*) AS n_prices, count(*) - count(known) AS n_unresolved, n_unresolved = 0 AS passed
FROM prices LEFT JOIN (SELECT DISTINCT name_key, true AS known FROM name_map) USING (name_key)
GROUP BY ingested_at"""


def stream_load_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each incoming density load for incomplete rows and duplicate keys."""
    lake = Lake.temporary(spark)
    gates.validate_loads(
        lake, stream_table(spark, data_dir, "density_rows")
    ).awaitTermination()
    return lake.read(LIVE, "load_findings").drop("load_year")


LOAD_FINDINGS_SQL = """
SELECT ingested_at, count(*) AS n_rows,
       count(*) FILTER (neigh_code IS NULL OR data_year IS NULL OR population IS NULL
                        OR density_gross IS NULL OR density_net IS NULL OR surface IS NULL) AS n_incomplete,
       count(*) FILTER (copy_no = 2 AND neigh_code IS NOT NULL AND data_year IS NOT NULL) AS n_repeated_keys,
       n_incomplete + n_repeated_keys = 0 AS passed
FROM (
    SELECT *, row_number() OVER (PARTITION BY ingested_at, neigh_code, data_year) AS copy_no FROM density_rows
)
GROUP BY ingested_at"""


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy per run, counting late predictions under their event date."""
    lake = Lake.temporary(spark)
    monitoring.track_daily_accuracy(
        lake, stream_table(spark, data_dir, "scored_rows")
    ).awaitTermination()
    return lake.read(LIVE, "daily_accuracy").drop("score_month", BATCH)


DAILY_ACCURACY_SQL = """
SELECT run_id, make_timestamp(epoch_us(scored_at))::DATE AS score_date, count(*) AS n_scored,
       count(label_index) AS n_labelled, count(*) FILTER (predicted_index = label_index) AS n_correct,
       n_correct / nullif(n_labelled, 0) AS accuracy
FROM scored_rows GROUP BY 1, 2"""


def stream_latest_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest promotion per model and stage, handling late and duplicate events."""
    lake = Lake.temporary(spark)
    monitoring.track_promotions(
        lake, stream_table(spark, data_dir, "registry_events")
    ).awaitTermination()
    return lake.read(LIVE, "latest_promotions").drop(BATCH)


LATEST_PROMOTIONS_SQL = """
SELECT model_name, stage_name, event_id, target_event_id, event_at AS promoted_at,
       count(*) OVER (PARTITION BY model_name, stage_name) AS n_promotions
FROM (SELECT DISTINCT * FROM registry_events)
WHERE event_type = 'promote' AND stage_name IS NOT NULL AND target_event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name, stage_name ORDER BY event_at DESC, event_id DESC) = 1"""
