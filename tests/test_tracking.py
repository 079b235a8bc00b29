from datetime import UTC, datetime

import pytest

from tests.compare import assert_rows, get_file_mtimes
from tests.odd_tables import RandomDataGenerator, registry_events
from tierlake.queries.inputs import read_table
from tierlake.schemas import REGISTRY_EVENTS
from tierlake.tracking import registry, runs
from tierlake.tracking.store import ModelStore, ModelVersion, UnknownModelError


@pytest.fixture
def store(lake) -> ModelStore:
    return ModelStore(lake)


def replay_events(events: list[tuple]) -> dict[int, str]:
    """Replay promotions in order and return the final stage for each register event id."""
    model_by_id = {
        event_id: model for event_id, model, kind, *_ in events if kind == "register"
    }
    stages = dict.fromkeys(model_by_id, "None")
    for _, model, kind, _, target_id, stage, _ in sorted(
        set(events), key=lambda event: (event[-1], event[0])
    ):
        if (
            kind == "promote"
            and stage is not None
            and model_by_id.get(target_id) == model
        ):
            superseded_ids = [
                other_id
                for other_id in stages
                if model_by_id[other_id] == model and stages[other_id] == stage
            ]
            stages |= dict.fromkeys(superseded_ids, "Archived") | {target_id: stage}
    return stages


@pytest.mark.parametrize("seed", range(3))
def test_version_stages_match_sequential_replay(frame, seed):
    events = registry_events(RandomDataGenerator(seed))
    stages_df = registry.get_version_stages(frame(events, REGISTRY_EVENTS))
    assert_rows(
        stages_df.select("event_id", "stage_name"), list(replay_events(events).items())
    )


def test_promotion_rollback_and_demotion(store):
    store.register("other", 5, stage="Production")
    assert store.register("tiers", 20, stage="Production") == ModelVersion(
        "tiers", 1, 20
    )
    assert store.register("tiers", 10) == ModelVersion("tiers", 2, 10)
    assert store.holder("tiers").number == 1

    store.promote("tiers", 2)
    assert store.holder("tiers") == ModelVersion("tiers", 2, 10)
    store.promote("tiers", 1)
    store.promote("tiers", 1, "Staging")
    assert store.holder("tiers") is None
    assert_rows(
        registry.get_version_stages(store.registry.read()).select(
            "model_name", "model_version", "stage_name"
        ),
        [("other", 1, "Production"), ("tiers", 1, "Staging"), ("tiers", 2, "Archived")],
    )


def test_new_version_is_ordered_after_future_dated_event(store, frame):
    future_event = (
        7,
        "tiers",
        "register",
        1,
        None,
        None,
        datetime(2200, 1, 1, tzinfo=UTC),
    )
    store.registry.append(frame([future_event], REGISTRY_EVENTS))
    store.register("tiers", 2, stage="Production")
    assert store.holder("tiers") == ModelVersion("tiers", 2, 2)


def test_new_version_does_not_activate_orphaned_promotion(store, frame):
    events = [
        (1, "register", 10, None, None),
        (2, "promote", None, 1, "Staging"),
        (3, "promote", None, 4, "Staging"),
    ]
    event_time = datetime(2020, 1, 1, tzinfo=UTC)
    store.registry.append(
        frame(
            [(event_id, "tiers", *rest, event_time) for event_id, *rest in events],
            REGISTRY_EVENTS,
        )
    )
    store.register("tiers", 20, stage="Production")
    assert store.holder("tiers", "Staging") == ModelVersion("tiers", 1, 10)


def test_unknown_version_or_empty_stage_raises(store):
    store.register("tiers", 1)
    for version in (0, 2):
        with pytest.raises(UnknownModelError):
            store.promote("tiers", version)
    with pytest.raises(UnknownModelError):
        store.load_model("tiers")


def test_log_runs_skips_duplicates_without_rewriting_files(spark, store, odd_tables):
    runs_df = read_table(spark, odd_tables, "training_runs")
    assert store.log_runs(runs_df.filter("run_id < 10")) == 10
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(store.run_log.path).items()
        if path.suffix == ".parquet"
    }

    assert [store.log_runs(runs_df), store.log_runs(runs_df)] == [
        runs_df.count() - 10,
        0,
    ]
    assert store.run_log.read().count() == runs_df.count()
    assert mtimes_before.items() <= get_file_mtimes(store.run_log.path).items()


def test_flatten_run_data_drops_only_entries_with_null_name_or_value(store, frame):
    params = [
        {"param_name": name, "param_value": value}
        for name, value in [("a", ""), (None, "x"), ("b", None)]
    ]
    schema = "run_id long, algorithm string, f1 double, params array<struct<param_name:string,param_value:string>>"
    store.log_runs(frame([(1, "forest", 0.5, params)], schema))
    assert_rows(
        runs.flatten_run_data(store.run_log.read()).drop("run_id", "experiment"),
        [
            ("tag", "algorithm", "forest", None),
            ("param", "a", "", None),
            ("metric", "f1", None, 0.5),
        ],
    )


def test_register_winners_keeps_version_numbers_and_one_production_version_per_model(
    spark, store, odd_tables
):
    events_df, runs_df = (
        read_table(spark, odd_tables, name)
        for name in ("registry_events", "training_runs")
    )
    store.registry.append(events_df)
    assert store.register_winners(runs_df) > 0
    assert store.register_winners(runs_df) == 0

    before_df = registry.get_model_versions(events_df)
    after_df = registry.get_version_stages(store.registry.read())
    assert before_df.exceptAll(after_df.select(before_df.columns)).isEmpty()
    production_df = after_df.filter(
        "stage_name = 'Production' AND model_name IN ('a', 'new')"
    )
    assert_rows(
        production_df.join(events_df, "event_id", "left_anti").select("model_name"),
        [("a",), ("new",)],
    )
