"""Schemas for all stored tables.

Tables are always read with these explicit schemas. This avoids schema inference, keeps empty tables
readable, and preserves the types of partition columns.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CODE = "neigh_code"
NAME = "neigh_name"
YEAR = "data_year"
LOAD_TIME = "ingested_at"
BATCH, BATCH_GROUP = "batch_no", "batch_group"
PANEL_KEY = (CODE, YEAR)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampType()


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Raw text lines and parsed source records, typed but not cleaned.
TEXT_LINES = columns(file_name=TEXT, line_no=LONG, line_text=TEXT)
INCOME_RECORD = columns(
    data_year=INT,
    district_code=LONG,
    district_name=TEXT,
    neigh_code=LONG,
    neigh_name=TEXT,
    population=INT,
    rfd_raw=TEXT,
)
DENSITY_RECORD = columns(
    data_year=INT,
    district_code=LONG,
    district_name=TEXT,
    neigh_code=LONG,
    neigh_name=TEXT,
    population=INT,
    surface=DOUBLE,
    density_gross=DOUBLE,
    density_net=DOUBLE,
)
PRICE_RECORD = columns(
    price_id=LONG,
    neigh_name=TEXT,
    district_id=LONG,
    district_name=TEXT,
    info=ArrayType(columns(data_year=INT, per_meter=DOUBLE)),
)

# Landing zone.
LANDED_INCOME = columns(INCOME_RECORD, ingested_at=TIME)
LANDED_DENSITY = columns(DENSITY_RECORD, ingested_at=TIME)
LANDED_PRICE = columns(PRICE_RECORD, ingested_at=TIME)
DENSITY_LOADS = columns(LANDED_DENSITY, load_date=DATE)

# Formatted zone.
_KEY = columns(neigh_code=LONG, data_year=INT)
_DENSITY_MEASURES = columns(
    population=INT, density_gross=DOUBLE, density_net=DOUBLE, surface=DOUBLE
)
_MODEL_INPUT = columns(_KEY, columns(rfd_index=DOUBLE), _DENSITY_MEASURES)
INCOME = columns(
    neigh_code=LONG,
    neigh_name=TEXT,
    district_code=LONG,
    data_year=INT,
    rfd_index=DOUBLE,
)
DENSITY = columns(_KEY, _DENSITY_MEASURES)
PRICE = columns(neigh_name=TEXT, data_year=INT, per_meter=DOUBLE)
NAME_MAP = columns(neigh_code=LONG, name_key=TEXT)
CURRENT_DENSITY = columns(DENSITY, ingested_at=TIME, merge_action=TEXT)

# Exploitation and quarantine zones. The features exclude the price to prevent target leakage.
PANEL = columns(INCOME, _DENSITY_MEASURES, per_meter=DOUBLE)
FEATURES = columns(INCOME, _DENSITY_MEASURES, income_rank=DOUBLE, price_tier=TEXT)
TRAINING_ROWS = columns(INCOME, _DENSITY_MEASURES, price_tier=TEXT)
PREDICTIONS = columns(
    _MODEL_INPUT, scorable=FLAG, predicted_tier=TEXT, model_version=INT
)
QUARANTINED_KEYS = columns(_KEY, reason=TEXT)

# Tables maintained by streaming jobs.
CURRENT_INCOME = columns(
    _KEY, rfd_index=DOUBLE, ingested_at=TIME, n_received=LONG, batch_no=LONG
)
_BATCH = columns(batch_group=LONG, batch_no=LONG)
PARTIAL_FEATURES = columns(
    _MODEL_INPUT, ingested_at=TIME, source_name=TEXT, batch_no=LONG
)
READY_FEATURES = columns(_MODEL_INPUT, _BATCH, ready_at=TIME)
RESOLVED_PRICES = columns(PRICE, _BATCH, neigh_code=LONG, ingested_at=TIME)
UNRESOLVED_PRICES = columns(PRICE, _BATCH, ingested_at=TIME)
NAME_RESOLUTION_COUNTS = columns(
    _BATCH, ingested_at=TIME, n_prices=LONG, n_unresolved=LONG
)
LOAD_KEY_COUNTS = columns(
    _KEY,
    ingested_at=TIME,
    n_rows=LONG,
    n_incomplete=LONG,
    load_date=DATE,
    batch_no=LONG,
)
LOAD_FINDINGS = columns(
    ingested_at=TIME,
    n_rows=LONG,
    n_incomplete=LONG,
    n_repeated_keys=LONG,
    passed=FLAG,
    load_year=INT,
)
DAILY_ACCURACY = columns(
    run_id=LONG,
    score_date=DATE,
    n_scored=LONG,
    n_labelled=LONG,
    n_correct=LONG,
    accuracy=DOUBLE,
    score_month=DATE,
    batch_no=LONG,
)
LATEST_PROMOTIONS = columns(
    model_name=TEXT,
    stage_name=TEXT,
    event_id=LONG,
    target_event_id=LONG,
    promoted_at=TIME,
    n_promotions=LONG,
    batch_no=LONG,
)

# Run log, stored predictions and model registry.
RUN_SUMMARIES = columns(
    run_id=LONG,
    experiment=TEXT,
    batch_id=LONG,
    algorithm=TEXT,
    run_status=TEXT,
    started_at=TIME,
    data_fingerprint=TEXT,
    label_order=TEXT,
    params=ArrayType(columns(param_name=TEXT, param_value=TEXT)),
    accuracy=DOUBLE,
    weighted_recall=DOUBLE,
    weighted_precision=DOUBLE,
    f1=DOUBLE,
)
RUNS = columns(
    RUN_SUMMARIES, class_metrics=ArrayType(columns(metric_name=TEXT, score=DOUBLE))
)
SCORED_ROWS = columns(
    columns(run_id=LONG),
    _KEY,
    label_index=INT,
    predicted_index=INT,
    probability=ArrayType(DOUBLE),
    scored_at=TIME,
)
REGISTRY_EVENTS = columns(
    event_id=LONG,
    model_name=TEXT,
    event_type=TEXT,
    run_id=LONG,
    target_event_id=LONG,
    stage_name=TEXT,
    event_at=TIME,
)
