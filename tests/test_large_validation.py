from threading import Barrier

from tests.compare import assert_frames_equal
from tests.test_forests import NUMERIC_TRAINING, make_training_data
from tierlake.models import forests, validation
from tierlake.models.candidates import make_random_forest, make_logistic_regression
from tierlake.models.fitted import PREDICTED, FittedModel
from tierlake.models.layout import cache_training_rows


def test_histogram_forests_fit_all_periods_concurrently_when_table_saturates_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(forests, "MIN_ROWS", 1)
    monkeypatch.setattr(validation, "fits_at_a_time", lambda *_: 1)
    df = make_training_data(spark, 900).selectExpr(
        "2 * code + year AS code", "code % 3 AS year", "x", "y", "flat", "tier"
    )
    classifier = make_random_forest(seed=1, trees=3, depth=3)
    barrier = Barrier(2, timeout=60)
    original_grow = forests._grow
    with cache_training_rows(df, NUMERIC_TRAINING) as cached_df:
        expected = FittedModel.fit(
            cached_df.filter("year < 2"), classifier, NUMERIC_TRAINING
        ).score(df.filter("year = 2"))

    def grow_after_barrier(*args):
        barrier.wait()
        return original_grow(*args)

    monkeypatch.setattr(forests, "_grow", grow_after_barrier)
    scored = validation.predict_walk_forward(df, "year", classifier, NUMERIC_TRAINING)
    assert scored.count() == 600
    assert_frames_equal(
        scored.filter("year = 2").select("code", PREDICTED),
        expected.select("code", PREDICTED),
    )


def test_non_histogram_fits_run_sequentially_when_table_saturates_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(forests, "MIN_ROWS", 1)
    monkeypatch.setattr(validation, "fits_at_a_time", lambda *_: 1)
    for classifier in (
        make_logistic_regression(),
        make_random_forest(seed=1).setImpurity("entropy"),
    ):
        assert (
            validation._fit_parallelism(
                make_training_data(spark, 90), classifier, NUMERIC_TRAINING
            )
            == 1
        )
