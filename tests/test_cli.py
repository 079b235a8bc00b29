from pathlib import Path

import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from tests.compare import assert_rows
from tests.small_town import expected_features, price_line
from tierlake.cli import main
from tierlake.config import Config
from tierlake.models.candidates import Candidate
from tierlake.plans import training
from tierlake.sources.lake import EXPLOITATION, LANDING, TRACKING


@pytest.fixture
def config_file(tmp_path):
    def write_config(text: str) -> str:
        (tmp_path / "settings.toml").write_text(text)
        return str(tmp_path / "settings.toml")

    return write_config


def test_example_config_matches_defaults():
    assert (
        Config.read(str(Path(__file__).parent.parent / "settings.example.toml"))
        == Config()
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[analyses]", "analyses"),
        ("[sources.rents]", "rents"),
        ("analysis.frist_year = 2010", "frist_year"),
        ("analysis.first_year = 2020", "after last_year"),
        ("analysis.tiers = ['a', 'a']", "different names"),
        ("analysis.keys = ['neigh_name']", "all sources have"),
        ("analysis.rank_measure = 'per_meter'", "two different ones"),
        ("analysis.tier_column = 'surface'", "new column names"),
        ("analysis.table_name = '../features'", "plain name"),
        ("zones.staging = '/data'", "staging"),
        ("training.numeric = ['price_tier']", "cannot also be a feature"),
        ("training.train_fraction = 80", "between 0 and 1"),
        ("training.metric = 'auc'", "auc"),
    ],
)
def test_rejects_invalid_config(config_file, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        Config.read(config_file(text))


def test_source_location_accepts_glob(lake, raw, config_file):
    config_path = config_file("sources.income.location = 'income/201[23].csv'")
    assert (
        main(
            ["land", lake.root, str(raw), "--source", "income", "--config", config_path]
        )
        == 0
    )
    assert_rows(
        lake.read(LANDING, "income").select("data_year").distinct(), [(2012,), (2013,)]
    )
    assert not lake.table(LANDING, "price").is_complete()


def test_stages_run_individually_and_exit_nonzero_on_validation_failure(
    lake, raw, caplog, capsys
):
    (raw / "price" / "unknown.json").write_text(price_line("Nowhere", {2014: 1.0}))
    assert main(["format", lake.root]) == 1
    assert [main(["land", lake.root, str(raw)]), main(["format", lake.root])] == [0, 0]
    assert main(["publish", lake.root, "--strict"]) == 1
    assert "Nowhere" in caplog.text

    assert [main(["build", lake.root, str(raw)]), main(["refresh", lake.root])] == [
        0,
        0,
    ]
    assert "same|   90" in capsys.readouterr().out
    assert_rows(lake.read(EXPLOITATION, "features"), expected_features())


def test_end_to_end_predictions_after_model_rollback(lake, raw, monkeypatch, capsys):
    monkeypatch.setattr(
        training,
        "default_candidates",
        lambda seed: [Candidate("tree", DecisionTreeClassifier())],
    )
    assert main(["daily", lake.root, str(raw)]) == 0
    assert [
        main(["train", lake.root, "--skip-if-trained"]),
        main(["promote", lake.root, "2"]),
    ] == [0, 1]
    assert [main(["train", lake.root]), main(["promote", lake.root, "1"])] == [0, 0]

    assert [main(["score", lake.root]), main(["review", lake.root])] == [0, 0]
    assert "logged_accuracy" in capsys.readouterr().out
    assert main(["explain", lake.root]) == 0 and "rfd_index" in capsys.readouterr().out
    pre_analysis_df = lake.read(EXPLOITATION, "predictions").filter(
        "data_year = 2012 AND neigh_code % 10 = 5"
    )
    assert_rows(
        pre_analysis_df.select("neigh_code", "predicted_tier", "model_version"),
        [(5, "low", 1), (15, "mid", 1), (25, "high", 1)],
    )


def test_strict_daily_run_rejects_unknown_name_before_training(
    lake, raw, config_file, monkeypatch, caplog
):
    monkeypatch.setattr(
        training,
        "default_candidates",
        lambda seed: [Candidate("tree", DecisionTreeClassifier())],
    )
    (raw / "price" / "unknown.json").write_text(price_line("Nowhere", {2014: 1.0}))
    tracking_dir = raw.parent / "models"
    daily_args = [
        "daily",
        lake.root,
        str(raw),
        "--strict",
        "--config",
        config_file(f"zones.tracking = '{tracking_dir}'"),
    ]

    assert main(daily_args) == 1 and "Nowhere" in caplog.text
    assert (
        not lake.table(EXPLOITATION, "features").is_complete()
        and not tracking_dir.exists()
    )
    assert [
        main(["repair", lake.root, "unresolved_names"]),
        main([*daily_args, "--resume"]),
    ] == [0, 0]
    assert (tracking_dir / "models").exists() and not Path(
        lake.folder(TRACKING)
    ).exists()
