"""Raw source definitions and readers for their file formats.

Readers never infer a schema and never fail on malformed data: a value of the wrong type becomes null, and
an invalid JSON line or file becomes one all-null row, which downstream stages count and drop. A non-object
element does not affect the rest of its array: it is skipped in a top-level array and null in a nested one.
"""

from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tierlake import schemas
from tierlake.runtime.session import session_defaults

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
BYTE_ORDER_MARK = "\ufeff"
QUOTED_BRACE = r'"(\{|\\u007[bB])'
STRING_ARRAY = ArrayType(StringType())


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune file listing and scans so that many small files do not create many tasks.

    By default Spark lists each folder in a separate task and adds a 4 MB open cost to every file,
    so a task reads at most 32 files and then writes a tiny output file.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    return session_defaults(spark, settings)


def _valid_json_or_null(text: Column) -> Column:
    """Return `text` if it is exactly one JSON value, otherwise null."""
    # Spark's parser partially parses some truncated input and ignores trailing content.
    # Embed the text between two keys, which both parse only if it is a single complete value.
    keys = F.json_object_keys(
        F.concat(F.lit('{"text":'), text, F.lit(',"after text":0}'))
    )
    return F.when(keys == F.lit(["text", "after text"]), text)


def _parse(text: Column, schema: DataType) -> Column:
    return F.from_json(text, schema, STANDARD_JSON)


def _mask_object_like_strings(text: Column) -> Column:
    """Strip the leading brace from JSON strings that start with one. Return null if there are none."""
    return F.when(text.rlike(QUOTED_BRACE), F.regexp_replace(text, QUOTED_BRACE, '"'))


def _parse_array_elements(
    elements: Column, masked_elements: Column, schema: StructType
) -> Column:
    """Parse each JSON array element separately, returning null for non-object elements.

    String elements have lost their quotes and can look like objects. `masked_elements`, the same array
    parsed after `_mask_object_like_strings`, distinguishes the two.
    """
    return F.zip_with(
        elements,
        F.coalesce(masked_elements, elements),
        lambda text, masked_text: F.when(
            masked_text.startswith("{"), _parse(text, schema)
        ),
    )


def _select_json_text(df: DataFrame, text: Column) -> DataFrame:
    """Select `text` from rows with a non-blank `value`, replacing invalid JSON with null."""
    return df.filter(F.col("value").rlike(r"\S")).select(
        _valid_json_or_null(text).alias("text")
    )


def parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse one record per non-blank line in the `value` column of a batch or streaming DataFrame."""
    item_schemas = {
        f.name: f.dataType.elementType for f in schema if _is_struct_array(f.dataType)
    }
    shallow_schema = StructType(
        [
            StructField(f.name, STRING_ARRAY) if f.name in item_schemas else f
            for f in schema
        ]
    )
    text = F.col("text")
    record = F.col("record")
    masked = F.col("altered")

    def parse_field(name: str) -> Column:
        return (
            _parse_array_elements(record[name], masked[name], item_schemas[name])
            if name in item_schemas
            else record[name]
        )

    return (
        _select_json_text(lines, F.col("value"))
        .select(
            _parse(text, shallow_schema).alias("record"),
            _parse(_mask_object_like_strings(text), shallow_schema).alias("altered"),
        )
        .select(*(parse_field(name).alias(name) for name in schema.names))
    )


def _is_struct_array(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    )


def _read_csv(reader: DataFrameReader, path: str, schema: StructType) -> DataFrame:
    return reader.csv(path, schema, header=True, enforceSchema=True, escape='"')


def _read_json_array(
    reader: DataFrameReader, path: str, schema: StructType
) -> DataFrame:
    content, text = F.col("value"), F.col("text")
    without_bom = F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    # Per-element parsing is a fallback, needed only for files that contain a non-object element.
    fallback = _parse_array_elements(
        _parse(text, STRING_ARRAY),
        _parse(_mask_object_like_strings(text), STRING_ARRAY),
        schema,
    )
    objects = F.array_compact(F.coalesce(_parse(text, ArrayType(schema)), fallback))
    records = F.coalesce(objects, F.array(F.lit(None)))
    return _select_json_text(reader.text(path, wholetext=True), without_bom).select(
        F.inline(records)
    )


def _read_json_lines(
    reader: DataFrameReader, path: str, schema: StructType
) -> DataFrame:
    return parse_json_lines(reader.text(path), schema)


READERS = {
    "csv": _read_csv,
    "json_array": _read_json_array,
    "json_lines": _read_json_lines,
}


@dataclass(frozen=True)
class Source:
    """A raw file-based data source.

    Attributes:
        file_format: 'csv' (one header line, columns mapped by position), 'json_array' (one array per
            file, which is read whole by a single task and must be under 2 GB) or 'json_lines'.
        location: a file, folder or glob, relative to the raw folder. Folders are read recursively.
        schema: the record schema, with sanitised column names.
        json_keys: a mapping from column or nested field name to its exact JSON key, where the two
            differ. Undeclared keys are ignored.
    """

    name: str
    file_format: str
    location: str
    schema: StructType
    json_keys: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.file_format not in READERS:
            raise ValueError(
                f"{self.name}: format {self.file_format!r} is not one of {list(READERS)}"
            )

    @property
    def raw_schema(self) -> StructType:
        """The schema with the field names used in the raw files."""
        return self._with_json_keys(self.schema)

    def read(self, spark: SparkSession, raw_folder: str) -> DataFrame:
        """Read all raw records from this source, with sanitised column names."""
        reader = spark.read.option("recursiveFileLookup", True)
        raw_df = READERS[self.file_format](
            reader, f"{raw_folder}/{self.location}", self.raw_schema
        )
        return self.with_safe_names(raw_df)

    def with_safe_names(self, raw_df: DataFrame) -> DataFrame:
        """Rename columns from `raw_schema` to `schema`. The cast renames nested fields without changing values."""
        renamed_df = raw_df.toDF(*self.schema.names)
        return renamed_df.select(
            *(F.col(column.name).cast(column.dataType) for column in self.schema)
        )

    def _with_json_keys(self, data_type: DataType) -> DataType:
        if isinstance(data_type, ArrayType):
            return ArrayType(self._with_json_keys(data_type.elementType))
        if isinstance(data_type, StructType):
            return StructType(
                [
                    StructField(
                        self.json_keys.get(f.name, f.name),
                        self._with_json_keys(f.dataType),
                    )
                    for f in data_type
                ]
            )
        return data_type


# The JSON keys match the publishers' files exactly, including accents, units and one trailing space.
SOURCES = {
    "income": Source("income", "csv", "income", schemas.INCOME_RECORD),
    "density": Source(
        "density",
        "json_array",
        "density",
        schemas.DENSITY_RECORD,
        {
            "data_year": "Any",
            "district_code": "Codi_Districte",
            "district_name": "Nom_Districte",
            "neigh_code": "Codi_Barri",
            "neigh_name": "Nom_Barri",
            "population": "Població",
            "surface": "Superfície (ha)",
            "density_gross": "Densitat (hab/ha)",
            "density_net": "Densitat neta (hab/ha)",
        },
    ),
    "price": Source(
        "price",
        "json_lines",
        "price",
        schemas.PRICE_RECORD,
        {
            "price_id": "_id",
            "neigh_name": "neigh_name ",
            "data_year": "year",
            "per_meter": "PerMeter",
        },
    ),
}

ALL = "all"


def source_names(selection: str) -> list[str]:
    """Resolve a selection (a source name or 'all') to a list of source names."""
    if selection == ALL:
        return list(SOURCES)
    if selection not in SOURCES:
        raise ValueError(f"source {selection!r} is not one of {[*SOURCES, ALL]}")
    return [selection]
