"""Encode table columns as a label index and a feature vector."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.settings import TrainingConfig

# Spark ML's default column names, so any classifier works without extra configuration.
LABEL, FEATURES = "label", "features"


def index_column(category: str) -> str:
    return f"{category}_index"


def one_hot_column(category: str) -> str:
    return f"{category}_block"


def label_indexer(target: str) -> StringIndexer:
    """Build a zero-based label indexer: most frequent first, ties in alphabetical order, unseen labels last."""
    return StringIndexer(inputCol=target, outputCol=LABEL, handleInvalid="keep")


def fit_feature_encoder(df: DataFrame, config: TrainingConfig) -> PipelineModel:
    """Fit a pipeline that assembles the unscaled numeric features, then the one-hot encoded categorical features.

    Values not seen in `df` are encoded as all zeros. Categorical columns with no observed values are omitted.
    """
    stages, one_hot_cols = [], []
    if config.categorical:
        index_cols = [index_column(category) for category in config.categorical]
        indexer = StringIndexer(
            inputCols=list(config.categorical),
            outputCols=index_cols,
            handleInvalid="keep",
        )
        stages.append(indexer.fit(df))
        nonempty_cols = [
            category
            for category, values in zip(config.categorical, stages[0].labelsArray)
            if values
        ]
        one_hot_cols = [one_hot_column(category) for category in nonempty_cols]
        if nonempty_cols:
            encoder = OneHotEncoder(
                inputCols=[index_column(category) for category in nonempty_cols],
                outputCols=one_hot_cols,
            )
            stages.append(encoder.fit(stages[0].transform(df)))
    return PipelineModel(
        [
            *stages,
            VectorAssembler(
                inputCols=[*config.numeric, *one_hot_cols], outputCol=FEATURES
            ),
        ]
    )


def fit_encoder(df: DataFrame, config: TrainingConfig) -> PipelineModel:
    """Fit the label indexer and feature encoder using only `df`."""
    indexer_model = label_indexer(config.target).fit(df)
    if not indexer_model.labels:
        raise ValueError("there are no usable rows to fit a model on")
    return PipelineModel([indexer_model, *fit_feature_encoder(df, config).stages])


def vector_size(vector_col: str) -> Column:
    fields = F.unwrap_udt(vector_col)
    return F.coalesce(fields["size"], F.size(fields["values"]))


def nonzero_entries(vector_col: str) -> Column:
    """Return the `slot_no` and `feature_value` of each non-zero entry, without densifying sparse vectors."""
    fields = F.unwrap_udt(vector_col)
    indices = F.coalesce(
        fields["indices"], F.transform(fields["values"], lambda _, index: index)
    )
    entries = F.arrays_zip(
        indices.alias("slot_no"), fields["values"].alias("feature_value")
    )
    return F.filter(entries, lambda entry: entry["feature_value"] != 0)


def encode_examples(encoder: PipelineModel, df: DataFrame) -> DataFrame:
    """Encode each row as `label` and `features`."""
    # The indexer declares an extra class for unseen labels, which a classifier would try to model.
    label_metadata = {
        "ml_attr": {"type": "nominal", "name": LABEL, "vals": encoder.stages[0].labels}
    }
    return (
        encoder.transform(df)
        .select(LABEL, FEATURES)
        .withMetadata(LABEL, label_metadata)
    )
