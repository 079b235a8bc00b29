"""Streaming model monitoring: prediction accuracy and the latest stage promotions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlake.functions.values import utc_date
from tierlake.operators.cleaning import with_load_timestamp
from tierlake.runtime.session import session_defaults
from tierlake.sources.lake import LIVE, Lake
from tierlake.streaming.sinks import ROCKSDB_STATE_CONFIG, write_running_totals
from tierlake.tracking.registry import get_promotions


def track_daily_accuracy(
    lake: Lake, predictions_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain prediction counts and accuracy per run and UTC date in `live/daily_accuracy`.

    Late rows update the date they were scored on. Unlabelled rows count only towards `n_scored`.
    """
    keys = ["run_id", "score_date"]
    label = F.col("label_index")
    count_conditions = {
        "n_scored": F.lit(True),
        "n_labelled": label.isNotNull(),
        "n_correct": label == F.col("predicted_index"),
    }

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in count_conditions))
            .withColumn("accuracy", F.try_divide("n_correct", "n_labelled"))
            .withColumn("score_month", F.trunc("score_date", "month"))
        )

    indicators_df = predictions_df.select(
        "run_id",
        utc_date("scored_at").alias("score_date"),
        *(
            F.when(condition, 1).otherwise(0).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    return write_running_totals(
        lake.table(LIVE, "daily_accuracy"),
        indicators_df,
        keys,
        aggregate_daily,
        interval,
    )


def track_promotions(
    lake: Lake, events_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest promotion per model and stage in `live/latest_promotions`.

    Promotions are ordered by event time. Events are deduplicated using streaming state, so each is
    counted once no matter how late a duplicate arrives.
    """
    keys = ["model_name", "stage_name"]
    promotion_cols = ["promoted_at", "event_id", "target_event_id"]

    def get_latest_promotions(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(
                F.max(F.struct(*promotion_cols)).alias("latest"),
                F.sum("n_promotions").alias("n_promotions"),
            )
            .select(*keys, "latest.*", "n_promotions")
        )

    promotions_df = (
        get_promotions(events_df)
        .withColumnRenamed("event_at", "promoted_at")
        .select(*keys, *promotion_cols)
    )
    deduped_df = _deduplicate_stream(promotions_df).withColumn("n_promotions", F.lit(1))
    with session_defaults(lake.spark, ROCKSDB_STATE_CONFIG):
        return write_running_totals(
            lake.table(LIVE, "latest_promotions"),
            deduped_df,
            keys,
            get_latest_promotions,
            interval,
        )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the first batch that contains it.

    Unlike `dropDuplicates`, an aggregation combines duplicates map-side, before the shuffle.
    """
    return (
        with_load_timestamp(df, "batch_time")
        .groupBy(*df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
