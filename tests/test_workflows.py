"""End-to-end tests of the pipeline from raw files to the published feature table."""

import shutil
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.compare import assert_rows, get_executed_plan, get_file_mtimes
from tests.small_town import CODES, expected_features, price_line, write_raw_files
from tierlake.operators.gates import DataQualityError
from tierlake.plans.formatting import format_landed
from tierlake.plans.landing import ingest_sources
from tierlake.plans.panel import Sources
from tierlake.plans.publishing import publish
from tierlake.plans.repairs import remove_invalid_rows
from tierlake.plans.workflows import build_lake, refresh
from tierlake.settings import AnalysisConfig
from tierlake.sources.lake import EXPLOITATION, FORMATTED, LANDING, QUARANTINE, Lake
from tierlake.sources.tables import SKIPPED, WRITTEN, BuildReport, IncompleteTableError


@pytest.fixture(scope="module")
def first_build(spark, tmp_path_factory) -> tuple[Lake, list[BuildReport]]:
    folder = tmp_path_factory.mktemp("first_build")
    write_raw_files(folder / "raw")
    lake = Lake(spark, str(folder / "lake"))
    return lake, build_lake(lake, str(folder / "raw"))


@pytest.fixture
def built(first_build, lake) -> Lake:
    shutil.copytree(first_build[0].root, lake.root)
    return lake


def get_written_tables(reports: list[BuildReport]) -> set[str]:
    return {report.table.name for report in reports if report.outcome == WRITTEN}


def land_more_prices(lake: Lake, raw_dir: Path, *lines: str) -> None:
    (raw_dir / "price" / "late.json").write_text("\n".join(lines))
    ingest_sources(lake, str(raw_dir), "price", force=True)


def test_build_publishes_features_and_reports_row_counts(first_build):
    lake, reports = first_build
    assert_rows(lake.read(EXPLOITATION, "features"), expected_features())
    assert {report.table.name: report.n_rows for report in reports} == {
        "landing/income": 124,
        "landing/density": 120,
        "landing/price": 30,
        "formatted/income": 120,
        "formatted/density": 120,
        "formatted/price": 120,
        "exploitation/features": 90,
    }
    assert reports[-1].class_balance == {"low": 30, "mid": 30, "high": 30}


def test_second_build_is_noop(built, raw):
    mtimes_before = get_file_mtimes(built.root)
    assert get_written_tables(build_lake(built, str(raw))) == set()
    assert get_file_mtimes(built.root) == mtimes_before


def test_rebuilds_incomplete_table_and_downstream_tables(built, raw):
    Path(built.table(FORMATTED, "density").path, "_SUCCESS").unlink()
    assert get_written_tables(build_lake(built, str(raw))) == {
        "formatted/density",
        "exploitation/features",
    }
    assert_rows(built.read(EXPLOITATION, "features"), expected_features())


def test_resumes_forced_build_interrupted_between_stages(built, raw):
    ingest_sources(built, str(raw), "price", force=True)
    assert get_written_tables(build_lake(built, str(raw))) == {
        "formatted/price",
        "exploitation/features",
    }


def test_failed_stage_blocks_downstream_stages(lake, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        build_lake(lake, str(tmp_path / "nothing"))
    with pytest.raises(IncompleteTableError, match="landing/income"):
        format_landed(lake, "income")
    assert not lake.table(EXPLOITATION, "features").is_complete()


def test_ingestion_overwrites_snapshot_only_when_forced(built, raw):
    load_time = datetime(2099, 1, 1, tzinfo=UTC)
    assert (
        ingest_sources(built, str(raw), "income", load_time=load_time)["income"].outcome
        == SKIPPED
    )
    ingest_sources(built, str(raw), "income", load_time=load_time, force=True)
    assert_rows(
        built.read(LANDING, "income").groupBy("ingested_at").count(), [(load_time, 124)]
    )


def test_prunes_partitions_outside_analysis_years(built):
    for file in Path(built.table(FORMATTED, "density").path, "data_year=2012").glob(
        "*.parquet"
    ):
        file.write_text("unreadable on purpose")
    population_df = (
        Sources.read(built).within(AnalysisConfig()).density.select("population")
    )
    assert_rows(population_df, [(100,)] * 90)
    assert "ReadSchema: struct<population:int>" in get_executed_plan(population_df)


def test_refresh_quarantines_invalid_rows_and_reports_tier_changes(built, raw):
    conflicting_lines = [
        price_line(f"plaça, {code}", {2014: 1.0}) for code in (1, 2, 3)
    ]
    duplicate_line = price_line("plaça, 5", {2013: 2018})
    unmatched_line = price_line("Nowhere", {2012: 1.0, 2015: 2.0})
    land_more_prices(built, raw, *conflicting_lines, duplicate_line, unmatched_line)

    changes_df = refresh(built).filter("change_kind <> 'same'")
    assert_rows(
        changes_df.select(
            "neigh_code", "data_year", "old_tier", "new_tier", "change_kind"
        ),
        [(code, 2014, "low", None, "removed") for code in (1, 2, 3)]
        + [
            (11, 2014, "mid", "low", "moved"),
            (12, 2014, "mid", "low", "moved"),
            (21, 2014, "high", "mid", "moved"),
        ],
    )
    assert_rows(
        built.read(QUARANTINE, "set_aside_keys"),
        [(code, 2014, "conflicting") for code in (1, 2, 3)],
    )
    assert_rows(built.read(QUARANTINE, "unmatched_prices"), [("Nowhere", 2015, 2.0)])


@pytest.mark.parametrize(
    ("options", "gate"),
    [
        ({"strict_names": True}, "unresolved_names"),
        ({"set_aside": False}, "unique_key"),
        ({"analysis": AnalysisConfig(1990, 1991)}, "not_empty"),
    ],
)
def test_failed_quality_gate_leaves_files_unchanged(built, raw, options, gate):
    land_more_prices(
        built, raw, price_line("plaça, 1", {2014: 1.0}), price_line(None, {2014: 1.0})
    )
    format_landed(built, "price", force=True)
    mtimes_before = get_file_mtimes(built.root)
    with pytest.raises(DataQualityError, match=gate):
        publish(built, force=True, **options)
    assert get_file_mtimes(built.root) == mtimes_before


def test_years_and_tiers_are_configurable(built):
    report = publish(
        built,
        force=True,
        analysis=AnalysisConfig(2012, 2012, ("a", "b", "c", "d")),
        strict_names=True,
    )
    assert report.class_balance == {"a": 8, "b": 8, "c": 7, "d": 7}


def test_publishes_second_analysis_with_custom_location_and_measures(built, tmp_path):
    analysis = AnalysisConfig(
        2014,
        2014,
        ("poor", "rich"),
        keys=("neigh_code",),
        tier_measure="rfd_index",
        rank_measure="per_meter",
        tier_column="wealth",
        rank_column="price_rank",
        table_name="halves",
    )
    mtimes_before = get_file_mtimes(built.folder(EXPLOITATION)) | get_file_mtimes(
        built.folder(QUARANTINE)
    )
    table = publish(
        replace(built, zones={EXPLOITATION: str(tmp_path / "elsewhere")}),
        analysis=analysis,
    ).table

    assert (
        table.path == str(tmp_path / "elsewhere" / "halves")
        and "rfd_index" not in table.read().columns
    )
    expected = [
        (code, 2014, 2014.0 + code, (code - 1) / 29, "poor" if code <= 15 else "rich")
        for code in CODES
    ]
    assert_rows(
        table.read().select(
            "neigh_code", "data_year", "per_meter", "price_rank", "wealth"
        ),
        expected,
    )
    assert mtimes_before.items() <= get_file_mtimes(built.root).items()


def test_custom_cleaner_applies_only_to_its_source(built):
    format_landed(
        built, force=True, cleaners={"density": lambda df: df.filter("neigh_code = 5")}
    )
    assert [df.count() for df in Sources.read(built)] == [120, 4, 120]
    with pytest.raises(ValueError, match="rents"):
        format_landed(built, cleaners={"rents": lambda df: df})


def test_repairs_remove_only_rows_that_fail_strict_build(built, raw):
    land_more_prices(
        built,
        raw,
        price_line("plaça, 5", {2013: 2018}),
        price_line("Nowhere", {2012: 1.0, 2015: 2.0}),
    )
    (raw / "density" / "late.json").write_text(
        '[{"Any": 2014, "Codi_Barri": 6, "Població": 1}]', encoding="utf-8"
    )
    ingest_sources(built, str(raw), "density", force=True)

    for gate, observed in [("unresolved_names", 1), ("no_nulls", 3), ("unique_key", 1)]:
        with pytest.raises(DataQualityError) as exc_info:
            build_lake(built, str(raw), strict=True)
        assert (exc_info.value.gate, exc_info.value.observed) == (gate, observed)
        remove_invalid_rows(built, gate)
    assert build_lake(built, str(raw), strict=True)[-1].n_rows == 88
    assert [df.count() for df in Sources.read(built)] == [120, 118, 122]
