import numpy as np
import pytest
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.models import forests, histograms, validation
from tierlake.models.candidates import (
    Candidate,
    make_random_forest,
    make_logistic_regression,
)
from tierlake.models.encoding import encode_examples, fit_encoder
from tierlake.models.fitted import PREDICTED
from tierlake.models.tuning import tune
from tierlake.plans.training import train
from tierlake.settings import TrainingConfig
from tierlake.tracking.store import ModelStore

NUMERIC_TRAINING = TrainingConfig(
    target="tier", numeric=("x", "y", "flat"), keys=("code", "year")
)


def make_training_data(
    spark: SparkSession, n_rows: int, n_values: int = 300
) -> DataFrame:
    """Generate two years of data per code, with the tier derived from `x`, `y` and noise."""
    random_exprs = [
        f"double(pmod(xxhash64(id, '{name}'), {n_values})) AS {name}"
        for name in ("x", "y", "noise")
    ]
    df = spark.range(n_rows, numPartitions=2).selectExpr(
        "id div 2 AS code", "id % 2 AS year", "1D AS flat", *random_exprs
    )
    return df.withColumn(
        "tier",
        F.expr(
            f"array('low', 'mid', 'high')[int((3*x + 2*y + noise) / {2 * n_values})]"
        ),
    )


def encode(df: DataFrame, config: TrainingConfig = NUMERIC_TRAINING) -> DataFrame:
    return encode_examples(fit_encoder(df, config), df)


def predict_probabilities(model: Model, encoded: DataFrame) -> np.ndarray:
    return np.array(
        model.transform(encoded).select(vector_to_array(F.col("probability"))).collect()
    )


@pytest.fixture
def no_fits_row_by_row(monkeypatch) -> None:
    def fail_on_fit(*_) -> None:
        raise AssertionError("a large table was fitted row by row")

    monkeypatch.setattr(RandomForestClassifier, "fit", fail_on_fit)


def test_histogram_forest_matches_spark_ml_without_sampling(spark, monkeypatch):
    monkeypatch.setattr(forests, "CELLS_PER_BLOCK", 400)
    monkeypatch.setattr(forests, "TREES_PER_TASK", 2)
    encoded = encode(make_training_data(spark, 9_000, n_values=25))
    classifier = (
        make_random_forest(seed=1, trees=3, depth=5)
        .setBootstrap(False)
        .setFeatureSubsetStrategy("all")
    )
    actual = forests.fit_forest(classifier, encoded)
    expected = classifier.fit(encoded)
    assert actual.totalNumNodes == expected.totalNumNodes
    assert predict_probabilities(actual, encoded) == pytest.approx(
        predict_probabilities(expected, encoded)
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )


def test_forest_is_deterministic_per_seed_and_trees_use_distinct_samples(
    spark, configure
):
    encoded = encode(make_training_data(spark, 2_000))
    baseline = forests.fit_forest(
        make_random_forest(seed=-1, trees=4, depth=2), encoded
    )
    configure("spark.sql.shuffle.partitions", "3")
    refitted, reseeded = (
        forests.fit_forest(make_random_forest(seed, trees=4, depth=2), encoded)
        for seed in (-1, 2)
    )
    assert (
        predict_probabilities(baseline, encoded)
        == predict_probabilities(refitted, encoded)
    ).all()
    assert (
        predict_probabilities(baseline, encoded)
        != predict_probabilities(reseeded, encoded)
    ).any()
    features = encoded.first().features
    assert len({tuple(tree.predictRaw(features)) for tree in baseline.trees}) == 4


def test_jointly_trained_forests_match_separate_fits(spark):
    train_df = encode(make_training_data(spark, 2_000))
    test_df = encode(make_training_data(spark, 4_000))
    classifiers = {
        "few_deep": make_random_forest(seed=1, trees=2, depth=5),
        "many_flat": make_random_forest(seed=1, trees=27, depth=3),
    }
    actual = forests.predict_with_forests(classifiers, train_df, test_df).toPandas()
    for name, classifier in classifiers.items():
        expected = (
            forests.fit_forest(classifier, train_df)
            .transform(test_df)
            .select("prediction")
            .toPandas()
        )
        assert list(actual[name]) == list(expected.prediction)


def test_cell_bootstrap_weights_match_row_level_distribution():
    spec = histograms.ForestSpec(1, 1, 1, 32, bootstrap=True, seed=1)
    n_cells = 20_000
    cells = (
        np.zeros((n_cells, 1), np.uint8),
        np.zeros(n_cells, np.int32),
        np.full(n_cells, 300),
    )
    block = histograms.init_block(spec, 0, range(1), *cells)
    assert (block.weights[0].mean(), block.weights[0].var()) == pytest.approx(
        (300, 300), rel=0.05
    )
    ((_, counts),) = histograms.count(spec, 0, {0: 1}, block)
    assert counts.sum() == block.weights[0].sum()


def test_single_class_yields_single_leaf_trees(spark):
    encoded = encode(make_training_data(spark, 100).withColumn("tier", F.lit("low")))
    model = forests.fit_forest(make_random_forest(seed=1, trees=2), encoded)
    assert (
        model.totalNumNodes == 2 and (predict_probabilities(model, encoded) == 1).all()
    )


def test_falls_back_to_spark_ml_for_unsupported_params_categoricals_and_small_tables(
    spark,
):
    df = make_training_data(spark, forests.MIN_ROWS)
    encoded = encode(df)
    assert forests.should_use_histograms(
        [make_random_forest(seed=1), make_random_forest(seed=1, trees=9, depth=3)],
        encoded,
    )
    assert not forests.should_use_histograms(
        [make_random_forest(seed=1), make_random_forest(seed=2)], encoded
    )
    for unsupported in (
        make_logistic_regression(),
        make_random_forest(1).setImpurity("entropy"),
        make_random_forest(1).setWeightCol("x"),
        make_random_forest(1, depth=25),
    ):
        assert not forests.should_use_histograms([unsupported], encoded)
    categorical_df = encode(
        df, TrainingConfig(target="tier", numeric=("x",), categorical=("year",))
    )
    assert not forests.should_use_histograms(
        [make_random_forest(seed=1)], categorical_df
    )
    assert not forests.should_use_histograms(
        [make_random_forest(seed=1)], encoded.limit(1_000)
    )


def test_grid_search_uses_histograms_on_large_table(spark, no_fits_row_by_row):
    candidate = Candidate(
        "forest", make_random_forest(seed=1, trees=6), {"maxDepth": (1, 5)}
    )
    (tuned,) = tune(make_training_data(spark, 80_000), [candidate], NUMERIC_TRAINING)
    assert tuned.scores[0] < 0.75 < tuned.scores[1]
    assert [tree.depth for tree in tuned.model.pipeline.stages[-1].trees] == [5] * 6


def test_walk_forward_uses_histograms_on_large_table_without_leakage(
    spark, no_fits_row_by_row
):
    df = make_training_data(spark, 100_000).withColumns(
        {"truth": F.col("tier"), "tier": F.expr("if(year = 0, tier, 'new')")}
    )
    scored = validation.predict_walk_forward(
        df, "year", make_random_forest(seed=1, trees=6, depth=5), NUMERIC_TRAINING
    ).toPandas()
    assert len(scored) == 50_000 and set(scored.n_train) == {50_000}
    assert (
        set(scored[PREDICTED]) == {"low", "mid", "high"}
        and (scored[PREDICTED] == scored.truth).mean() > 0.75
    )


def test_histogram_forest_is_promoted_and_reloads(spark, lake, no_fits_row_by_row):
    store = ModelStore(lake)
    candidate = Candidate("forest", make_random_forest(seed=1, trees=6, depth=5))
    report = train(
        store, make_training_data(spark, 70_000), NUMERIC_TRAINING, [candidate]
    )
    assert (
        report.reloaded == report.winner.validation
        and report.reloaded.overall["accuracy"] > 0.75
    )
    deployed = store.load_model(NUMERIC_TRAINING.model_name)[1].pipeline.stages[-1]
    assert (deployed.getNumTrees, deployed.getMaxDepth(), deployed.getSeed()) == (
        6,
        5,
        1,
    )
