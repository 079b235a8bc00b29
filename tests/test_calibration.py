from math import log, nan

from tests.compare import assert_rows
from tierlake.operators.calibration import (
    MIN_PROBABILITY,
    calibration_metrics,
    confidence_bins,
)


def compute_confidence_bins(frame, rows: list[tuple]):
    scored_df = frame(rows, "run int, label int, prediction int, chances array<double>")
    return confidence_bins(scored_df, "label", "prediction", "chances", by=["run"])


def test_overconfidence_and_underconfidence_do_not_cancel(frame):
    rows = [
        (1, 0, 0, [0.9, 0.1]),
        (1, 1, 0, [0.9, 0.1]),
        (1, 1, 1, [0.4, 0.6]),
        (1, 1, 1, [0.4, 0.6]),
    ]
    log_loss = -(log(0.9) + log(0.1) + 2 * log(0.6)) / 4
    assert_rows(
        calibration_metrics(compute_confidence_bins(frame, rows), ["run"]),
        [(1, 4, 0.75, 0.75, 0.4, log_loss)],
    )


def test_full_confidence_falls_in_last_bin_and_unseen_class_has_finite_loss(frame):
    rows = [
        (1, 0, 0, [1.0, 0.0]),
        (1, 1, 0, [1.0, 0.0]),
        (1, 3, 0, [1.0, 0.0]),
        (1, 1, 0, [1.0, nan]),
    ]
    assert_rows(
        compute_confidence_bins(frame, rows),
        [(1, 9, 4, 1, 4.0, -3 * log(MIN_PROBABILITY))],
    )


def test_excludes_rows_without_label_or_valid_confidence(frame):
    rows = [
        (1, 0, 0, probabilities)
        for probabilities in (None, [], [None], [nan], [1.5], [-0.1])
    ]
    rows += [(1, None, 0, [1.0]), (1, 0, None, [1.0]), (1, 0, -1, [1.0])]
    assert_rows(calibration_metrics(compute_confidence_bins(frame, rows), ["run"]), [])
