"""Check that each query expressible in SQL matches its reference SQL and has a scalable plan."""

import re

import pytest

from tests.compare import assert_matches_sql, assert_frames_equal, get_executed_plan
from tierlake.operators import joins, slicing
from tierlake.queries import (
    encoding,
    evaluation,
    features,
    gates,
    names,
    profiles,
    ranks,
    registry,
    runs,
    streams,
    zones,
)

REFERENCE_SQL = {
    zones.format_income: zones.FORMATTED_INCOME_SQL,
    zones.format_density: zones.FORMATTED_DENSITY_SQL,
    zones.format_price: zones.FORMATTED_PRICE_SQL,
    zones.scan_period_range: zones.PERIOD_RANGE_SQL,
    zones.stage_row_counts: zones.CLEANING_OUTCOMES_SQL,
    names.name_dimension: names.NAME_DIMENSION_SQL,
    names.resolve_names: names.RESOLVED_PRICES_SQL,
    names.unresolved_names: names.UNRESOLVED_NAMES_SQL,
    names.offender_sample: names.UNRESOLVED_NAME_SAMPLE_SQL,
    names.suggest_name_matches: names.SUGGESTED_MATCHES_SQL,
    names.ambiguous_names: names.AMBIGUOUS_NAMES_SQL,
    names.price_id_alignment: names.ID_ALIGNMENT_SQL,
    features.join_panel: features.PANEL_SQL,
    features.panel_coverage: features.PANEL_COVERAGE_SQL,
    features.build_feature_table: features.CANDIDATE_FEATURES_SQL,
    features.set_aside_keys: features.QUARANTINED_KEYS_SQL,
    features.contract_report: features.GATE_RESULTS_SQL,
    features.publish_feature_table: features.PUBLISHED_FEATURES_SQL,
    features.publish_refused_keeps_previous: features.TABLE_AFTER_REBUILD_SQL,
    features.publish_configured_analyses: features.CONFIGURED_ANALYSES_SQL,
    features.publish_with_supplied_cleaners: features.CORRECTED_FEATURES_SQL,
    ranks.period_tiers: ranks.DENSITY_TIERS_SQL,
    ranks.period_percent_rank: ranks.INCOME_RANKS_SQL,
    ranks.canonical_order: ranks.CANONICAL_ORDER_SQL,
    ranks.tier_method_agreement: ranks.TIER_AGREEMENT_SQL,
    gates.gate_not_empty: gates.ROWS_PER_YEAR_SQL,
    gates.gate_columns: gates.COLUMN_FINDINGS_SQL,
    gates.gate_null_counts: gates.NULL_COUNTS_SQL,
    gates.gate_duplicate_keys: gates.DUPLICATE_KEYS_SQL,
    gates.gate_min_classes: gates.CLASS_COUNTS_SQL,
    profiles.class_balance: profiles.CLASS_BALANCE_SQL,
    profiles.tier_transitions: profiles.TIER_TRANSITIONS_SQL,
    profiles.dataset_fingerprint: profiles.DATASET_FINGERPRINT_SQL,
    encoding.index_labels: encoding.LABEL_INDICES_SQL,
    encoding.one_hot_encode: encoding.DISTRICT_BLOCKS_SQL,
    encoding.assemble_features: encoding.FEATURE_SLOTS_SQL,
    evaluation.decode_predictions: evaluation.DECODED_PREDICTIONS_SQL,
    evaluation.classification_metrics: evaluation.OVERALL_METRICS_SQL,
    evaluation.per_class_metrics: evaluation.CLASS_METRICS_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.confusion_matrix_wide: evaluation.CONFUSION_GRID_SQL,
    evaluation.probability_calibration: evaluation.CALIBRATION_SQL,
    runs.find_run: runs.TRAINED_VERSIONS_SQL,
    runs.metrics_long: runs.LONG_METRICS_SQL,
    runs.model_leaderboard: runs.LEADERBOARD_SQL,
    runs.best_run: runs.BEST_RUN_PER_BATCH_SQL,
    registry.model_versions: registry.MODEL_VERSIONS_SQL,
    registry.model_stages: registry.MODEL_STAGES_SQL,
    registry.register_winners: registry.ADDED_VERSIONS_SQL,
    registry.production_model_recheck: registry.PRODUCTION_ACCURACY_SQL,
    streams.stream_price_ingest: streams.PRICES_FROM_LINES_SQL,
    streams.stream_income_upsert: streams.CURRENT_INCOME_SQL,
    streams.stream_panel_join: streams.READY_FEATURES_SQL,
    streams.stream_name_gate: streams.NAME_FINDINGS_SQL,
    streams.stream_load_gates: streams.LOAD_FINDINGS_SQL,
    streams.stream_daily_accuracy: streams.DAILY_ACCURACY_SQL,
    streams.stream_latest_promotions: streams.LATEST_PROMOTIONS_SQL,
}


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    assert_matches_sql(result, REFERENCE_SQL[query], data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_executed_plan(result)
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize(
    "query",
    [
        ranks.period_tiers,
        ranks.period_percent_rank,
        ranks.tier_method_agreement,
        features.build_feature_table,
        features.publish_feature_table,
        runs.model_leaderboard,
        registry.model_versions,
    ],
)
def test_query_matches_reference_sql_with_skew_handling(
    spark, request, monkeypatch, query, tables
):
    monkeypatch.setattr(slicing, "ROWS_PER_SLICE", 2)
    monkeypatch.setattr(slicing, "MAX_SLICES", 32)
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 1)
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_period_scan_stores_all_columns_and_prunes_on_read(spark, small_tables):
    result = zones.scan_period_range(spark, small_tables)
    stored_df = spark.read.parquet(result.inputFiles()[0].rsplit("/", 2)[0])
    assert_frames_equal(
        spark.read.parquet(f"{small_tables}/density_rows.parquet"), stored_df
    )
    plan = get_executed_plan(result)
    assert re.search(r"PartitionFilters: \[[^]]*>= 2013[^]]*<= 2017", plan)
    assert (
        "ReadSchema: struct<neigh_code:bigint,population:int,density_net:double>"
        in plan
    )
