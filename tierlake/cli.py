"""Run one batch job on a lake. Every job can be retried, and fails with a non-zero exit status."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tierlake.config import Config
from tierlake.operators.drift import population_stability_index
from tierlake.operators.gates import DataQualityError
from tierlake.plans import formatting, landing, publishing, repairs, serving, workflows
from tierlake.schemas import YEAR
from tierlake.sources.files import ALL, SOURCES
from tierlake.sources.lake import Lake
from tierlake.sources.tables import IncompleteTableError
from tierlake.tracking.registry import PRODUCTION
from tierlake.tracking.store import ModelStore, UnknownModelError

log = logging.getLogger(__name__)


def _land(lake: Lake, config: Config, raw: str, source: str, force: bool) -> None:
    """Copy raw files into the landing zone, typed and stamped with a load time."""
    landing.ingest_sources(lake, raw, source, force=force, sources=config.sources)


def _format(lake: Lake, config: Config, source: str, force: bool) -> None:
    """Clean landed sources and write them partitioned by year."""
    formatting.format_landed(lake, source, force=force, analysis=config.analysis)


def _publish(lake: Lake, config: Config, force: bool, strict: bool) -> None:
    """Join the formatted sources and publish the feature table if it passes the quality gates."""
    publishing.publish(
        lake,
        force=force,
        analysis=config.analysis,
        set_aside=not strict,
        strict_names=strict,
    )


def _build(lake: Lake, config: Config, raw: str, force: bool, strict: bool) -> None:
    """Ingest, format and publish, resuming any interrupted build."""
    workflows.build_lake(
        lake,
        raw,
        force=force,
        analysis=config.analysis,
        sources=config.sources,
        strict=strict,
    )


def _refresh(lake: Lake, config: Config, strict: bool) -> None:
    """Reformat and republish, then count the neighbourhood-years that changed tier."""
    workflows.refresh(lake, config.analysis, strict=strict).groupBy(
        "change_kind"
    ).count().orderBy("change_kind").show()


def _train(lake: Lake, config: Config, skip_if_trained: bool) -> None:
    """Tune the classifiers on the feature table and promote the best model to production."""
    workflows.train_on_published(
        lake, config.training, config.analysis, skip_if_trained=skip_if_trained
    )


def _daily(lake: Lake, config: Config, raw: str, strict: bool, resume: bool) -> None:
    """Rebuild every zone from the raw files, then train."""
    workflows.daily_run(
        lake,
        raw,
        config.training,
        config.analysis,
        config.sources,
        strict=strict,
        resume=resume,
    )


def _repair(lake: Lake, config: Config, gate: str) -> None:
    """Remove rows from the formatted zone that failed a quality gate in a strict run."""
    repairs.remove_invalid_rows(lake, gate, config.analysis)


def _promote(lake: Lake, config: Config, version: int, stage: str) -> None:
    """Move a model version to a stage, for instance to roll back."""
    ModelStore(lake).promote(config.training.model_name, version, stage)


def _score(lake: Lake, config: Config, stage: str) -> None:
    """Write the deployed model's predicted tier for every neighbourhood-year with income and density data."""
    serving.publish_predictions(lake, config.training.model_name, stage)


def _review(lake: Lake, config: Config, stage: str) -> None:
    """Print the deployed model's confusion matrix on its validation set."""
    features_df = publishing.published_table(lake, config.analysis).read()
    confusion_df = serving.evaluate_deployed_model(
        ModelStore(lake), features_df, config.training.model_name, stage
    )
    confusion_df.orderBy("actual_tier", "predicted_tier").show(
        len(config.analysis.tiers) ** 2
    )


def _explain(lake: Lake, config: Config, stage: str) -> None:
    """Print the deployed model's feature importances, measured by their effect on validation accuracy."""
    features_df = publishing.published_table(lake, config.analysis).read()
    importance_df = serving.explain_deployed_model(
        ModelStore(lake), features_df, config.training.model_name, stage
    )
    importance_df.show(len(features_df.columns))


def _drift(lake: Lake, config: Config) -> None:
    """Print the population stability index per feature and published year, using all but the last year as the baseline."""
    analysis = config.analysis
    numeric_cols = config.training.numeric
    psi_df = population_stability_index(
        publishing.published_table(lake, analysis).read(),
        YEAR,
        numeric_cols,
        analysis.last_year,
    )
    psi_df.orderBy(YEAR, "feature_name").show(
        (analysis.last_year - analysis.first_year + 1) * len(numeric_cols)
    )


ARGUMENTS = {
    "gate": {"choices": repairs.REPAIRABLE_GATES, "help": "the gate that was failed"},
    "raw": {"help": "the folder that holds the raw files"},
    "version": {"type": int, "help": "the number of the model version"},
    "--source": {
        "choices": [*SOURCES, ALL],
        "default": ALL,
        "help": "the source to work on (default: all)",
    },
    "--force": {
        "action": "store_true",
        "help": "replace tables that are complete already",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on unknown names and bad keys instead of quarantining them",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the tables that are complete and current",
    },
    "--skip-if-trained": {
        "action": "store_true",
        "help": "do nothing if a run has finished on the same data version",
    },
    "--stage": {
        "default": PRODUCTION,
        "help": f"the stage in the registry (default: {PRODUCTION})",
    },
}

JOBS = {
    "land": (_land, ["raw", "--source", "--force"]),
    "format": (_format, ["--source", "--force"]),
    "publish": (_publish, ["--force", "--strict"]),
    "build": (_build, ["raw", "--force", "--strict"]),
    "refresh": (_refresh, ["--strict"]),
    "train": (_train, ["--skip-if-trained"]),
    "daily": (_daily, ["raw", "--strict", "--resume"]),
    "repair": (_repair, ["gate"]),
    "promote": (_promote, ["version", "--stage"]),
    "score": (_score, ["--stage"]),
    "review": (_review, ["--stage"]),
    "explain": (_explain, ["--stage"]),
    "drift": (_drift, []),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tierlake", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", required=True)
    for name, (job, arguments) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "lake",
            help="the root folder of the lake, on storage that all executors share",
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
        subparser.add_argument("--config", help="a TOML file with settings")
        subparser.add_argument(
            "--table-format",
            default="parquet",
            help="the format of the tables (default: parquet)",
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in `argv` and return the exit status. Spark configuration is supplied at submit time."""
    options = vars(_parser().parse_args(argv))
    job = options.pop("job")
    config_file = options.pop("config")
    config = Config.read(config_file) if config_file else Config()

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierlake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("tierlake").getOrCreate()
    lake = Lake(spark, options.pop("lake"), options.pop("table_format"), config.zones)
    try:
        job(lake, config, **options)
    except (DataQualityError, IncompleteTableError, UnknownModelError) as error:
        log.error("%s", error)
        return 1
    return 0
