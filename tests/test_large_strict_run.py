from pyspark.ml.classification import RandomForestClassifier

from tests.small_town import price_line
from tierlake.models import forests
from tierlake.models.candidates import Candidate, make_random_forest
from tierlake.plans import training
from tierlake.plans.repairs import run_with_repairs
from tierlake.plans.workflows import train_on_published


def test_histogram_forest_from_repaired_strict_run_matches_spark_ml(
    lake, raw, monkeypatch
):
    (raw / "price" / "unknown.json").write_text(price_line("Nowhere", {2014: 1.0}))
    deterministic_forest = (
        make_random_forest(seed=1, trees=15, depth=4)
        .setBootstrap(False)
        .setFeatureSubsetStrategy("all")
    )
    monkeypatch.setattr(
        training,
        "default_candidates",
        lambda _: [Candidate("forest", deterministic_forest)],
    )
    with monkeypatch.context() as patch:
        patch.setattr(forests, "MIN_ROWS", 1)
        patch.setattr(RandomForestClassifier, "fit", None)
        failed_run, repaired_run = run_with_repairs(lake, str(raw))
    assert (failed_run.refusal.gate, failed_run.trained, failed_run.n_published) == (
        "unresolved_names",
        None,
        0,
    )
    assert (repaired_run.n_published, repaired_run.trained.version.number) == (90, 1)
    assert repaired_run.trained.reloaded == train_on_published(lake).reloaded
