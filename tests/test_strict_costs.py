"""Check that a strict build avoids unnecessary work. All file contents are synthetic."""

import json
from pathlib import Path

import pytest

from tierlake.operators.gates import DataQualityError
from tierlake.plans import features
from tierlake.plans.landing import ingest_sources
from tierlake.plans.repairs import remove_invalid_rows
from tierlake.plans.workflows import build_lake
from tierlake.sources.lake import FORMATTED

MEASURES = {
    "Població": 100,
    "Superfície (ha)": 10,
    "Densitat (hab/ha)": 10,
    "Densitat neta (hab/ha)": 20,
}


def test_ingestion_compacts_small_files_to_about_one_per_core(spark, lake, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    (tmp_path / "density").mkdir()
    for code in range(100 * n_cores):
        (tmp_path / "density" / f"{code}.json").write_text(
            json.dumps([{"Any": 2014, "Codi_Barri": code}])
        )
    report = ingest_sources(lake, str(tmp_path), "density")["density"]
    assert sorted(row.neigh_code for row in report.table.read().collect()) == list(
        range(100 * n_cores)
    )
    assert len(list(Path(report.table.path).glob("part-*"))) <= n_cores + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_nulls_and_duplicates_fail_before_ranking_and_repair_removes_only_joined_keys(
    lake, raw, monkeypatch
):
    incomplete_rows = [{"Any": 2014, "Codi_Barri": code} for code in (1, 500)]
    duplicate_rows = [
        {"Any": 2014, "Codi_Barri": code, **MEASURES} for code in (2, 3, 501, 501)
    ]
    (raw / "density" / "more.json").write_text(
        json.dumps(incomplete_rows + duplicate_rows)
    )
    monkeypatch.setattr(features, "_tier_and_rank", None)
    for gate, observed, n_remaining in [("no_nulls", 4, 124), ("unique_key", 2, 120)]:
        with pytest.raises(DataQualityError) as exc_info:
            build_lake(lake, str(raw), strict=True)
        assert (exc_info.value.gate, exc_info.value.observed) == (gate, observed)
        remove_invalid_rows(lake, gate)
        assert lake.read(FORMATTED, "density").count() == n_remaining
