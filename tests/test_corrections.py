"""Tests for late-arriving, duplicate and corrected rows."""

from datetime import UTC, date, datetime
from math import nan

from tests.compare import assert_rows, get_file_mtimes
from tierlake.plans.corrections import (
    current_density_table,
    merge_density,
    reset_density,
)
from tierlake.plans.landing import archive_loads, load_growth, read_as_of
from tierlake.schemas import LANDED_DENSITY
from tierlake.sources.lake import LANDING


def make_row(code: int | None, day: int, surface: float | None = 1.0) -> tuple:
    return (
        2015,
        1,
        "district",
        code,
        "name",
        100,
        surface,
        2.0,
        3.0,
        datetime(2020, 1, day, 23, 30, tzinfo=UTC),
    )


def test_merge_upserts_entire_latest_row_and_is_idempotent(lake, frame):
    reset_density(
        lake,
        frame(
            [make_row(1, 2), make_row(2, 2), make_row(3, 2), make_row(None, 2)],
            LANDED_DENSITY,
        ),
    )
    updates_df = frame(
        [
            make_row(1, 3, None),
            make_row(2, 1, 9.0),
            make_row(4, 3, None),
            make_row(4, 3, nan),
            make_row(4, 3, 9.0),
        ],
        LANDED_DENSITY,
    )
    table = current_density_table(lake)

    merge_density(lake, updates_df)
    mtimes_before = get_file_mtimes(f"{table.path}/data_year=2015")
    merge_density(lake, updates_df)

    assert get_file_mtimes(f"{table.path}/data_year=2015") == mtimes_before
    assert_rows(
        table.read().select("neigh_code", "surface", "merge_action"),
        [
            (1, None, "updated"),
            (2, 1.0, "kept"),
            (3, 1.0, "kept"),
            (4, nan, "inserted"),
        ],
    )


def test_reloading_a_day_overwrites_only_its_partition(lake, frame):
    history = lake.table(LANDING, "density_loads")
    archive_loads(
        history,
        frame(
            [make_row(1, 1), make_row(1, 1), make_row(None, 1), make_row(9, 2)],
            LANDED_DENSITY,
        ),
    )
    first_day_mtimes = get_file_mtimes(f"{history.path}/load_date=2020-01-01")
    archive_loads(history, frame([make_row(1, 2), make_row(2, 2)], LANDED_DENSITY))

    assert get_file_mtimes(f"{history.path}/load_date=2020-01-01") == first_day_mtimes
    assert read_as_of(history, date(2020, 1, 1)).count() == 3
    assert_rows(
        load_growth(history), [(date(2020, 1, 1), 3, 3, 1), (date(2020, 1, 2), 2, 5, 2)]
    )
