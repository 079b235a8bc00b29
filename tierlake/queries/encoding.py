"""Model inputs: the train/validation split, label indices and feature vectors.

Encoders are fitted on the years before the last analysis year and applied to all rows, as they
would be when scoring a new year of data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.labels import LABEL_SEPARATOR
from tierlake.models import encoding
from tierlake.models.splits import fold_no, held_out
from tierlake.queries.inputs import (
    ANALYSIS,
    TRAINING,
    read_table,
    read_usable_training_rows,
)
from tierlake.schemas import PANEL_KEY, YEAR
from tierlake.settings import TrainingConfig

DISTRICT = "district_code"
DISTRICT_TRAINING = TrainingConfig(categorical=(DISTRICT,))


def exclude_last_year(df: DataFrame) -> DataFrame:
    return df.filter(F.col(YEAR) < ANALYSIS.last_year)


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's 80/20 split assignment and, for training rows, its cross-validation fold."""
    is_held_out = held_out(TRAINING)
    return read_table(spark, data_dir, "training_rows").select(
        *PANEL_KEY,
        TRAINING.target,
        F.when(is_held_out, "validation").otherwise("train").alias("split_name"),
        F.when(~is_held_out, fold_no(TRAINING)).alias("fold_no"),
    )


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's label index and the label order needed to decode it."""
    df = read_table(spark, data_dir, "training_rows")
    indexer = encoding.label_indexer(TRAINING.target).fit(exclude_last_year(df))
    return indexer.transform(df).select(
        *PANEL_KEY,
        TRAINING.target,
        F.col(encoding.LABEL).cast("int").alias("label_index"),
        F.lit(LABEL_SEPARATOR.join(indexer.labels)).alias("label_order"),
    )


LABEL_INDICES_SQL = """
WITH learned AS (
    SELECT coalesce(list(price_tier ORDER BY n DESC, price_tier), []) AS tiers
    FROM (SELECT price_tier, count(*) AS n FROM training_rows WHERE data_year < 2017 GROUP BY ALL)
)
SELECT neigh_code, data_year, price_tier,
       coalesce(list_position(tiers, price_tier) - 1, len(tiers))::INT AS label_index,
       array_to_string(tiers, ',') AS label_order
FROM (SELECT *, (FROM learned) AS tiers FROM training_rows)"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's district index and active one-hot position, which is null for an unseen district."""
    df = read_table(spark, data_dir, "training_rows")
    encoder = encoding.fit_feature_encoder(
        exclude_last_year(df), TrainingConfig(numeric=(), categorical=(DISTRICT,))
    )
    return encoder.transform(df).select(
        *PANEL_KEY,
        DISTRICT,
        F.col(encoding.index_column(DISTRICT)).cast("int").alias("category_index"),
        encoding.vector_size(encoding.FEATURES).alias("block_size"),
        F.get(encoding.nonzero_entries(encoding.FEATURES), 0)["slot_no"].alias(
            "hot_slot"
        ),
    )


DISTRICT_BLOCKS_SQL = """
WITH learned AS (
    SELECT district_code, row_number() OVER (ORDER BY count(*) DESC, district_code::VARCHAR)::INT - 1 AS slot
    FROM training_rows WHERE data_year < 2017 GROUP BY district_code
)
SELECT neigh_code, data_year, district_code, coalesce(slot, block_size) AS category_index, block_size,
       slot AS hot_slot
FROM (SELECT *, (SELECT count(*)::INT FROM learned) AS block_size FROM training_rows)
LEFT JOIN learned USING (district_code)"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of each usable row's feature vector: numeric features, then the one-hot district."""
    df = read_usable_training_rows(spark, data_dir)
    encoded_df = encoding.fit_feature_encoder(
        exclude_last_year(df), DISTRICT_TRAINING
    ).transform(df)
    entries = encoding.nonzero_entries(encoding.FEATURES)
    size = encoding.vector_size(encoding.FEATURES)
    return encoded_df.select(*PANEL_KEY, F.inline(entries), size.alias("vector_size"))


FEATURE_SLOTS_SQL = """
WITH usable AS (
    SELECT *, [rfd_index, population, density_gross, density_net, surface] AS numbers
    FROM training_rows
    WHERE isfinite(rfd_index) AND isfinite(density_gross) AND isfinite(density_net) AND isfinite(surface)
), learned AS (
    SELECT district_code, 4 + row_number() OVER (ORDER BY count(*) DESC, district_code::VARCHAR) AS slot
    FROM usable WHERE data_year < 2017 GROUP BY district_code
), slots AS (
    SELECT neigh_code, data_year, unnest(range(5)) AS slot, unnest(numbers) AS feature_value FROM usable
    UNION ALL SELECT neigh_code, data_year, slot, 1 FROM usable JOIN learned USING (district_code)
)
SELECT neigh_code, data_year, slot::INT AS slot_no, feature_value,
       (SELECT 5 + count(*)::INT FROM learned) AS vector_size
FROM slots WHERE feature_value <> 0"""
