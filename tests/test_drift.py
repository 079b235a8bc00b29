from math import inf, log, nan

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_rows
from tierlake.cli import main
from tierlake.operators.drift import MIN_BIN_SHARE, population_stability_index
from tierlake.queries.inputs import ANALYSIS, TRAINING
from tierlake.queries.profiles import feature_drift


def compute_psi(frame, values_by_year: dict, baseline_before: int):
    df = frame(
        [(year, value) for year, values in values_by_year.items() for value in values],
        "year int, x double",
    )
    return population_stability_index(
        df, "year", ["x"], baseline_before, n_bins=2
    ).drop("feature_name")


def test_psi_matches_hand_computed_values(frame):
    values_by_year = {
        1: [1.0, 2.0, 3.0, 4.0],
        2: [0.0, 9.0],
        3: [2.0, 3.0, 3.0, 3.0],
        None: [1.0, 4.0],
    }
    assert_rows(
        compute_psi(frame, values_by_year, 2),
        [
            (1, True, 4, 0.0, 0.0),
            (2, False, 2, 0.0, 0.0),
            (3, False, 4, 0.0, log(3) / 4),
            (None, False, 2, 0.0, 0.0),
        ],
    )


def test_increase_in_missing_values_counts_as_drift(frame):
    result = (
        compute_psi(frame, {1: [1.0, 2.0], 2: [1.0, 2.0, None, nan, inf]}, 2)
        .where("year = 2")
        .first()
    )
    assert result.missing_share == 0.6 and result.stability_index > 1


def test_psi_is_null_without_baseline(frame):
    assert_rows(compute_psi(frame, {5: [1.0, None]}, 2), [(5, False, 2, 0.5, None)])
    assert_rows(compute_psi(frame, {}, 2), [])


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_drift_report_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    training_pdf = pd.read_parquet(f"{data_dir}/training_rows.parquet")
    in_baseline = training_pdf.data_year < ANALYSIS.last_year
    report = feature_drift(spark, data_dir).collect()
    assert len(report) == training_pdf.data_year.nunique() * len(TRAINING.numeric)
    for row in report:
        values = training_pdf[row.feature_name].to_numpy(float)
        bin_edges = np.quantile(
            values[in_baseline & np.isfinite(values)],
            np.arange(1, 10) / 10,
            method="inverted_cdf",
        )
        bins = np.where(np.isfinite(values), np.searchsorted(bin_edges, values), 10)
        share, baseline_share = (
            np.maximum(
                np.bincount(bins[mask], minlength=11) / mask.sum(), MIN_BIN_SHARE
            )
            for mask in (training_pdf.data_year == row.data_year, in_baseline)
        )
        assert row.stability_index == pytest.approx(
            ((share - baseline_share) * np.log(share / baseline_share)).sum()
        )


def test_drift_command_prints_all_published_features(spark, raw, tmp_path, capsys):
    assert main(["build", str(tmp_path / "lake"), str(raw)]) == 0
    assert main(["drift", str(tmp_path / "lake")]) == 0
    output = capsys.readouterr().out
    assert (
        all(name in output for name in TRAINING.numeric)
        and "only showing" not in output
    )
