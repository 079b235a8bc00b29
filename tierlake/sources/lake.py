"""Data lake zones and table layouts."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tierlake import schemas
from tierlake.runtime.storage import create_scratch_folder
from tierlake.schemas import BATCH, BATCH_GROUP, CODE, YEAR
from tierlake.sources.tables import Table

LANDING = "landing"
FORMATTED = "formatted"
EXPLOITATION = "exploitation"
QUARANTINE = "quarantine"
LIVE = "live"
TRACKING = "tracking"
ZONES = (LANDING, FORMATTED, EXPLOITATION, QUARANTINE, LIVE, TRACKING)

# Each table's schema, followed by its partition columns.
TABLE_LAYOUTS = {
    (LANDING, "income"): (schemas.LANDED_INCOME,),
    (LANDING, "density"): (schemas.LANDED_DENSITY,),
    (LANDING, "price"): (schemas.LANDED_PRICE,),
    (LANDING, "density_by_year"): (schemas.LANDED_DENSITY, YEAR),
    (LANDING, "density_loads"): (schemas.DENSITY_LOADS, "load_date"),
    (FORMATTED, "income"): (schemas.INCOME, YEAR),
    (FORMATTED, "density"): (schemas.DENSITY, YEAR),
    (FORMATTED, "price"): (schemas.PRICE, YEAR),
    (FORMATTED, "name_map"): (schemas.NAME_MAP,),
    (FORMATTED, "current_density"): (schemas.CURRENT_DENSITY, YEAR),
    (EXPLOITATION, "features"): (schemas.FEATURES, YEAR),
    (EXPLOITATION, "predictions"): (schemas.PREDICTIONS, YEAR),
    (QUARANTINE, "unmatched_prices"): (schemas.PRICE, YEAR),
    (QUARANTINE, "set_aside_keys"): (schemas.QUARANTINED_KEYS, YEAR),
    (LIVE, "landed_price"): (schemas.LANDED_PRICE,),
    (LIVE, "price"): (schemas.PRICE, YEAR),
    (LIVE, "income"): (schemas.CURRENT_INCOME, YEAR),
    (LIVE, "feature_halves"): (schemas.PARTIAL_FEATURES, YEAR, BATCH),
    (LIVE, "ready_features"): (schemas.READY_FEATURES, YEAR, BATCH_GROUP, BATCH),
    (LIVE, "resolved_prices"): (schemas.RESOLVED_PRICES, YEAR, BATCH_GROUP, BATCH),
    (LIVE, "unresolved_prices"): (schemas.UNRESOLVED_PRICES, BATCH_GROUP, BATCH),
    (LIVE, "name_tallies"): (schemas.NAME_RESOLUTION_COUNTS, BATCH_GROUP, BATCH),
    (LIVE, "load_key_counts"): (schemas.LOAD_KEY_COUNTS, "load_date", BATCH),
    (LIVE, "load_findings"): (schemas.LOAD_FINDINGS, "load_year"),
    (LIVE, "daily_accuracy"): (schemas.DAILY_ACCURACY, "score_month"),
    (LIVE, "latest_promotions"): (schemas.LATEST_PROMOTIONS,),
    (TRACKING, "runs"): (schemas.RUNS,),
    (TRACKING, "registry"): (schemas.REGISTRY_EVENTS,),
}

# Hash-bucketing columns for tables that are upserted or looked up by key.
BUCKET_KEYS = {
    (FORMATTED, "current_density"): (CODE,),
    (LIVE, "income"): (CODE,),
    (LIVE, "feature_halves"): (CODE,),
    (LIVE, "daily_accuracy"): ("run_id",),
    (LIVE, "latest_promotions"): ("model_name",),
}


@dataclass(frozen=True)
class Lake:
    """A data lake on shared storage, with each table at `<root>/<zone>/<name>`.

    Attributes:
        zones: path overrides, keyed by zone name.
        n_buckets: the number of buckets per year or month partition in new bucketed tables. Updating a row
            rewrites its whole bucket, so aim for about 1 GB per bucket.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    zones: Mapping[str, str] = field(default_factory=dict)
    n_buckets: int = 4

    def __post_init__(self) -> None:
        if unknown := self.zones.keys() - ZONES:
            raise ValueError(f"the zones {sorted(unknown)} are not among {ZONES}")
        if self.n_buckets < 1:
            raise ValueError(f"n_buckets must be positive, not {self.n_buckets}")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake under the cluster's checkpoint folder, to be deleted when the application ends."""
        return cls(spark, create_scratch_folder(spark, "lake"))

    def folder(self, zone: str) -> str:
        return self.zones.get(zone, f"{self.root}/{zone}")

    def table(self, zone: str, name: str, stored_as: str | None = None) -> Table:
        """Return a table defined in `TABLE_LAYOUTS`. Pass `stored_as` to reuse its layout under another name."""
        if (zone, name) not in TABLE_LAYOUTS:
            raise ValueError(f"there is no table {name!r} in zone {zone!r}")
        schema, *partition_by = TABLE_LAYOUTS[zone, name]
        return Table(
            self.spark,
            f"{zone}/{stored_as or name}",
            f"{self.folder(zone)}/{stored_as or name}",
            schema,
            tuple(partition_by),
            self.file_format,
            BUCKET_KEYS.get((zone, name), ()),
            self.n_buckets,
        )

    def read(self, zone: str, name: str) -> DataFrame:
        return self.table(zone, name).read()
