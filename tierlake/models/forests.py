"""Histogram-based random forest training for large tables, using pre-aggregated row counts.

Spark ML visits every row once per tree and level, and caches about a kilobyte per row for a hundred trees.
Training only needs a row's label and feature bins, so rows are first aggregated into one cell per combination.
Each level is then one job: tasks build per-node histograms for blocks of cells, and a shuffle sums them by tree.
The algorithm and the resulting model type match Spark ML's, but the random draws differ.
"""

import json
import math
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierlake.models import histograms
from tierlake.models.encoding import FEATURES, LABEL
from tierlake.models.histograms import Block, Level, ForestSpec, Tree
from tierlake.runtime.frames import (
    coalesce_small_partitions,
    create_local_df,
    materialise,
)
from tierlake.runtime.storage import create_scratch_folder, scratch_scope

# Pickle the module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(histograms)

# Below this row count, the extra jobs cost about as much as pre-aggregation saves.
MIN_ROWS = 50_000
CELLS_PER_BLOCK, TREES_PER_TASK = 200_000, 25
# All histogram counts for one level of one tree must fit in memory.
MAX_COUNTS_PER_LEVEL = 2_000_000
# As in Spark ML, bin edges are computed from a sample of this size. Every row is then binned and counted.
BIN_EDGE_SAMPLE_SIZE = 10_000
SUPPORTED_PARAMETERS = {
    "numTrees",
    "maxDepth",
    "seed",
    "bootstrap",
    "cacheNodeIds",
    "checkpointInterval",
}

_NODES_SCHEMA = """treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>,
    rawCount bigint, gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


def should_use_histograms(
    classifiers: Sequence[Estimator], encoded_df: DataFrame
) -> bool:
    """Return True for supported forests that differ only in size, given enough rows and only numeric features."""
    if not all(
        _is_supported_forest(classifier, encoded_df) for classifier in classifiers
    ):
        return False
    return (
        len({_build_forest_spec(classifier, encoded_df) for classifier in classifiers})
        == 1
        and _count_rows(encoded_df) >= MIN_ROWS
    )


def fit_forest(
    classifier: RandomForestClassifier, encoded_df: DataFrame
) -> RandomForestClassificationModel:
    """Fit the classifier on all rows of `encoded_df`. The result is deterministic for the same rows and layout."""
    return fit_forest_with_trees(classifier, encoded_df)[0]


def fit_forest_with_trees(
    classifier: RandomForestClassifier, encoded_df: DataFrame
) -> tuple[RandomForestClassificationModel, list[Tree]]:
    """Return the same model as `fit_forest`, along with its trees for `predict_class`."""
    shape = _build_forest_spec(classifier, encoded_df)
    edges, trees = _fit(
        encoded_df, shape, classifier.getNumTrees(), classifier.getMaxDepth()
    )
    model = _to_spark_model(encoded_df.sparkSession, classifier, shape, edges, trees)
    return model, [histograms.build_tree(edges, levels) for levels in trees]


def load_trees(spark: SparkSession, model: Model, path: str) -> list[Tree]:
    """Load the trees saved at `path`. Return [] for non-forests, custom class thresholds or categorical splits."""
    if type(model) is not RandomForestClassificationModel or model.isDefined(
        model.thresholds
    ):
        return []
    nodes_df = (
        spark.read.schema(_NODES_SCHEMA)
        .parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
    )
    threshold = F.get("split.leftCategoriesOrThreshold", 0).alias("threshold")
    columns = (
        "treeID",
        "id",
        "split.numCategories",
        "split.featureIndex",
        "leftChild",
        "rightChild",
        "impurityStats",
    )
    nodes = (
        nodes_df.select(*columns, threshold)
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    if (nodes["numCategories"].to_numpy() >= 0).any():
        return []
    split_arrays = [
        nodes[name].to_numpy()
        for name in ("featureIndex", "threshold", "leftChild", "rightChild")
    ]
    counts = (
        nodes["impurityStats"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(nodes), -1)
    )
    roots = np.flatnonzero(nodes["id"].to_numpy() == 0)
    return list(
        map(
            histograms.tree_from_nodes,
            *(np.split(values, roots[1:]) for values in (*split_arrays, counts)),
        )
    )


def predict_class(
    trees: Sequence[Tree], depth: int, features: Sequence[Column]
) -> Column:
    """Predict the class index with a vectorised UDF. The result matches Spark ML for finite `features`."""

    @F.arrow_udf("long")
    def predict_batch(*columns: pa.Array) -> pa.Array:
        values = np.column_stack([column.to_numpy() for column in columns])
        (votes,) = deque(histograms.accumulate_votes(trees, depth, values), maxlen=1)
        return pa.array(votes.argmax(axis=1))

    # Mark the UDF non-deterministic so a filter on the prediction does not evaluate it a second time.
    return predict_batch.asNondeterministic()(*features)


def predict_with_forests(
    classifiers: Mapping[str, RandomForestClassifier],
    train_df: DataFrame,
    test_df: DataFrame,
) -> DataFrame:
    """Fit the forests on `train_df` and return `label` plus one prediction column per forest name for `test_df`.

    A tree's random draws depend only on its index and level. A smaller forest therefore equals the first trees
    of a larger one, truncated to its own depth, so forests that differ only in size are trained together.
    """
    sizes = {
        name: (forest.getNumTrees(), forest.getMaxDepth())
        for name, forest in classifiers.items()
    }
    (shape,) = {_build_forest_spec(forest, train_df) for forest in classifiers.values()}
    edges, trees = _fit(train_df, shape, *map(max, zip(*sizes.values())))
    trees_by_depth = {
        depth: [histograms.build_tree(edges, levels[:depth]) for levels in trees]
        for depth in {depth for _, depth in sizes.values()}
    }

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = (
                batch[FEATURES].flatten().to_numpy().reshape(-1, shape.n_features)
            )
            predictions = {
                (n_trees, depth): votes.argmax(axis=1).astype(float)
                for depth, truncated_trees in trees_by_depth.items()
                for n_trees, votes in enumerate(
                    histograms.accumulate_votes(truncated_trees, depth, features),
                    start=1,
                )
                if (n_trees, depth) in sizes.values()
            }
            yield pa.record_batch(
                {LABEL: batch[LABEL]}
                | {name: predictions[size] for name, size in sizes.items()}
            )

    input_df = coalesce_small_partitions(test_df).select(
        LABEL, vector_to_array(F.col(FEATURES)).alias(FEATURES)
    )
    return input_df.mapInArrow(
        predict, ", ".join(f"{name} double" for name in (LABEL, *sizes))
    )


def _is_supported_forest(classifier: Estimator, encoded_df: DataFrame) -> bool:
    """Check whether the classifier, its parameters and the feature types are supported. Others fall back to Spark ML."""
    if type(classifier) is not RandomForestClassifier:
        return False
    defaults = {
        parameter.name: value
        for parameter, value in RandomForestClassifier().extractParamMap().items()
    }
    overrides = {
        key.name
        for key, value in classifier.extractParamMap().items()
        if value != defaults.get(key.name)
    }
    if classifier.getFeatureSubsetStrategy() in ("sqrt", "all"):
        overrides.discard("featureSubsetStrategy")
    attrs_by_type = (
        encoded_df.schema[FEATURES].metadata.get("ml_attr", {}).get("attrs", {})
    )
    if overrides - SUPPORTED_PARAMETERS or list(attrs_by_type) != ["numeric"]:
        return False
    shape = _build_forest_spec(classifier, encoded_df)
    depth = classifier.getMaxDepth()
    n_counts = 2 ** (depth - 1) * shape.n_tried * shape.n_classes * shape.n_bins
    return min(depth, classifier.getNumTrees()) > 0 and n_counts <= MAX_COUNTS_PER_LEVEL


def _count_rows(encoded_df: DataFrame) -> int:
    return coalesce_small_partitions(encoded_df.select()).count()


def _fit(
    encoded_df: DataFrame, shape: ForestSpec, n_trees: int, max_depth: int
) -> tuple[list[np.ndarray], list[list[Level]]]:
    edges = _compute_bin_edges(encoded_df, shape)
    with scratch_scope(encoded_df.sparkSession):
        cells_df = materialise(_count_binned_rows(encoded_df, edges))
        return edges, _grow(
            _partition_into_blocks(cells_df, shape, n_trees), shape, n_trees, max_depth
        )


def _build_forest_spec(
    classifier: RandomForestClassifier, encoded_df: DataFrame
) -> ForestSpec:
    n_classes = len(encoded_df.schema[LABEL].metadata["ml_attr"]["vals"])
    n_features = encoded_df.schema[FEATURES].metadata["ml_attr"]["num_attrs"]
    strategy = classifier.getFeatureSubsetStrategy()
    use_all_features = strategy == "all" or (
        strategy == "auto" and classifier.getNumTrees() == 1
    )
    features_per_node = (
        n_features if use_all_features else math.ceil(math.sqrt(n_features))
    )
    return ForestSpec(
        n_classes,
        n_features,
        features_per_node,
        classifier.getMaxBins(),
        classifier.getBootstrap(),
        classifier.getSeed(),
    )


def _compute_bin_edges(encoded_df: DataFrame, shape: ForestSpec) -> list[np.ndarray]:
    """Compute approximately equal-frequency bin edges for each feature, using midpoints between sampled values."""
    sample_df = encoded_df.sample(
        fraction=min(1.0, BIN_EDGE_SAMPLE_SIZE / _count_rows(encoded_df)),
        seed=shape.seed,
    )
    vectors = (
        sample_df.select(vector_to_array(F.col(FEATURES)))
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    edges = []
    for feature in vectors.flatten().to_numpy().reshape(-1, shape.n_features).T:
        values, counts = np.unique(feature, return_counts=True)
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) > shape.n_bins:
            targets = np.arange(1, shape.n_bins)[:, None] * len(feature) / shape.n_bins
            midpoints = midpoints[
                np.unique(np.abs(counts.cumsum()[:-1] - targets).argmin(axis=1))
            ]
        edges.append(midpoints)
    return edges


def _count_binned_rows(encoded_df: DataFrame, edges: Sequence[np.ndarray]) -> DataFrame:
    """Count rows by label and `bins`, which packs the bin indices into one byte per feature."""

    def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch[FEATURES].flatten().to_numpy().reshape(-1, len(edges)).T
            bins = np.column_stack(
                [
                    bin_edges.searchsorted(values)
                    for bin_edges, values in zip(edges, features)
                ]
            )
            packed = pa.Array.from_buffers(
                pa.binary(len(edges)),
                len(batch),
                [None, pa.py_buffer(bins.astype(np.uint8).tobytes())],
            )
            yield pa.record_batch(
                {LABEL: batch[LABEL], "bins": packed.cast(pa.binary())}
            )

    input_df = coalesce_small_partitions(encoded_df).select(
        F.col(LABEL).cast("int"), vector_to_array(F.col(FEATURES)).alias(FEATURES)
    )
    return (
        input_df.mapInArrow(bin_features, f"{LABEL} int, bins binary")
        .groupBy(LABEL, "bins")
        .count()
    )


def _partition_into_blocks(cells_df: DataFrame, shape: ForestSpec, n_trees: int) -> RDD:
    """Hash-partition the cells into blocks of bounded size, and assign each task one block and a subset of trees."""
    n_blocks = math.ceil(cells_df.count() / CELLS_PER_BLOCK)
    n_groups = math.ceil(n_trees / TREES_PER_TASK)

    def pack(block: pa.Table) -> pa.Table:
        # Sort for determinism: sampling depends on cell order, which a shuffle does not preserve.
        block = block.sort_by([("bins", "ascending"), (LABEL, "ascending")])
        arrays = {
            "bins": b"".join(block["bins"].to_numpy()),
            "labels": block[LABEL].to_numpy().tobytes(),
            "n_rows": block["count"].to_numpy().tobytes(),
        }
        return pa.Table.from_pylist(
            [{"block_no": block["block_no"][0].as_py()} | arrays]
        )

    def unpack(task: tuple[int, Row]) -> Block:
        task_id, block = task
        bins = np.frombuffer(block.bins, np.uint8).reshape(-1, shape.n_features)
        labels = np.frombuffer(block.labels, np.int32)
        n_rows = np.frombuffer(block.n_rows, np.int64)
        tree_ids = range(task_id % n_groups, n_trees, n_groups)
        return histograms.init_block(
            shape, block.block_no, tree_ids, bins, labels, n_rows
        )

    grouped = cells_df.withColumn(
        "block_no", F.pmod(F.xxhash64(LABEL, "bins"), F.lit(n_blocks))
    ).groupBy("block_no")
    packed_df = grouped.applyInArrow(
        pack, "block_no bigint, bins binary, labels binary, n_rows binary"
    )
    tasks = packed_df.rdd.flatMap(
        lambda block: [
            (block.block_no * n_groups + group, block) for group in range(n_groups)
        ]
    )
    return tasks.partitionBy(n_blocks * n_groups).map(unpack)


def _grow(
    blocks: RDD, shape: ForestSpec, n_trees: int, max_depth: int
) -> list[list[Level]]:
    """Grow all trees breadth-first and return their levels. Only the selected splits are collected to the driver."""
    trees = [[] for _ in range(n_trees)]
    node_counts = dict.fromkeys(range(n_trees), 1)
    cached_rdds = deque()
    n_reducers = min(
        n_trees, blocks.getNumPartitions(), blocks.context.defaultParallelism
    )
    try:
        for depth in range(max_depth):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            counts = blocks.flatMap(
                partial(histograms.count, shape, depth, node_counts)
            )
            totals = counts.reduceByKey(histograms.add, n_reducers)
            splits, node_counts = {}, {}
            for tree_id, level in totals.map(
                partial(histograms.choose_splits, shape, depth)
            ).collect():
                trees[tree_id].append(level)
                if (is_split := level.gain > 0).any():
                    splits[tree_id] = (
                        is_split,
                        level.feature.astype(np.int32),
                        level.cut.astype(np.uint8),
                    )
                    node_counts[tree_id] = 2 * int(is_split.sum())
            if depth:
                cached_rdds.popleft().unpersist()
            if not splits:
                break
            blocks = blocks.map(partial(histograms.apply_splits, shape, splits))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _to_spark_model(
    spark: SparkSession,
    classifier: RandomForestClassifier,
    shape: ForestSpec,
    edges: Sequence[np.ndarray],
    trees: Sequence[Sequence[Level]],
) -> RandomForestClassificationModel:
    """Write the trees in Spark ML's persistence format and load them as a native model for scoring and saving."""
    params = {
        parameter.name: value
        for parameter, value in classifier.extractParamMap().items()
    }

    def build_metadata(class_name: str, param_map: dict, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.classification.{class_name}",
            "sparkVersion": spark.version,
            "timestamp": 0,
        }
        return json.dumps(
            header
            | {"uid": classifier.uid, "paramMap": param_map, "defaultParamMap": {}}
            | sizes
        )

    sizes = {
        "numFeatures": shape.n_features,
        "numClasses": shape.n_classes,
        "numTrees": len(trees),
    }
    forest_metadata = [
        (build_metadata("RandomForestClassificationModel", params, **sizes),)
    ]
    tree_metadata = [
        (tree_id, build_metadata("DecisionTreeClassificationModel", {}), 1.0)
        for tree_id in range(len(trees))
    ]
    indexed_trees = spark.sparkContext.parallelize(
        list(enumerate(trees)), math.ceil(len(trees) / TREES_PER_TASK)
    )
    nodes = indexed_trees.flatMapValues(partial(histograms.node_records, edges))
    with scratch_scope(spark):
        path = create_scratch_folder(spark, "forest")
        create_local_df(spark, forest_metadata, "value string").write.text(
            f"{path}/metadata"
        )
        tree_metadata_df = create_local_df(
            spark, tree_metadata, "treeID int, metadata string, weights double"
        )
        tree_metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
        spark.createDataFrame(nodes, _NODES_SCHEMA, verifySchema=False).write.parquet(
            f"{path}/data"
        )
        return RandomForestClassificationModel.read().session(spark).load(path)
