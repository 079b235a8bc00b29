"""Interleave sources to target weights by Pfair scheduling (Baruah et al., 1996). Built-in expressions only.

Block j (zero-based) of a source with weight w is released at slot floor(j / w) and due before slot
ceil((j + 1) / w). Assigning each slot to the released block with the earliest deadline meets all deadlines,
so after t slots every source is less than one block away from w * t. Release times and deadlines are computed
directly from the weights, and the `deadlines` module performs the distributed slot assignment.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.deadlines import earliest_deadline_first
from tierlake.llm.expressions import document_id
from tierlake.llm.lookups import broadcast_if_small
from tierlake.operators.joins import join_lookup
from tierlake.runtime.frames import create_local_df, materialise, materialise_summary

# A mapping, or a table with one row per `source` and its `weight`. The weight under the key None is shared
# by all sources without an explicit weight, including the null source.
Weights = Mapping[str | None, float] | DataFrame

# quota * block index fits Spark's 38-digit decimal precision, so release times and deadlines are exact.
QUOTA_DIGITS, BLOCK_DIGITS = 24, 13
ROWS_PER_BUCKET, MIN_BUCKET_BITS = 20_000, 8
MAX_BROADCAST_BUCKETS = 500_000


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute a `weight` per `source` that downweights large sources and never exceeds the document count.

    A source k times the median size gets k ** exponent times the median weight. Smaller sources are
    weighted by their document count. Null is treated as a regular source.
    """
    source_counts = materialise(docs.groupBy("source").agg(F.count("*").alias("n")))
    n = F.col("n")
    median = source_counts.agg(F.median(n)).first()[0] or 1
    return source_counts.select(
        "source", F.least(n, median * (n / median) ** exponent).alias("weight")
    )


def build_schedule(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 1,
    size: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build the mixing schedule, with one row per input row.

    Each source is shuffled using `seed` and split into blocks of `block_size` documents, or `block_size` units
    of the `size` column, such as a token count (null and negative values count as zero). A document belongs to
    the block in which it starts. The mix ends at the first slot whose source is exhausted; later blocks are not
    `selected`. Duplicate rows and rows with null ids are treated as regular documents.

    Weights are normalised to sum to one over the sources present and returned in `weight`. A source
    without a weight has a null `release`, `deadline` and `slot`, and is not selected.

    Returns:
        `doc_id`, `source`, `weight`, `block`, `release`, `deadline`, `slot` and `selected`.
    """
    scheduled = _place(
        docs, F.struct(document_id(), "source"), weights, block_size, size, seed
    )
    return scheduled.select(
        "row.*", "weight", "block", "release", "deadline", "slot", "selected"
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 1,
    size: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs` selected by `build_schedule`, in schedule order and with all their columns."""
    scheduled = _place(docs, F.struct("*"), weights, block_size, size, seed)
    return scheduled.filter("selected").orderBy("slot", "offset").select("row.*")


def with_stored_position(docs: DataFrame, output_col: str = "position") -> DataFrame:
    """Add a zero-based row index to a materialised mix, in the order the rows were written.

    Scans return files in arbitrary order, so the index is derived from file paths and row counts without
    sorting the rows. Input that is not read directly from Parquet files is materialised first.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        indexed = docs.select(
            F.struct("*").alias("row"),
            metadata.file_path.alias("file"),
            metadata.row_index.alias("n"),
        )
    except AnalysisException:
        return with_stored_position(materialise(docs), output_col)
    # The unpartitioned window only processes one row per file.
    start = F.sum("count").over(Window.orderBy("file")) - F.col("count")
    file_offsets = materialise(
        indexed.groupBy("file").count().select("file", start.alias("start"))
    )
    joined = indexed.join(
        broadcast_if_small(file_offsets, MAX_BROADCAST_BUCKETS), "file"
    )
    return joined.select(
        F.col("row").withField(output_col, F.col("start") + F.col("n")).alias("row")
    ).select("row.*")


def _place(
    docs: DataFrame,
    payload: Column,
    weights: Weights,
    block_size: int,
    size: str | None,
    seed: int,
) -> DataFrame:
    if block_size < 1:
        raise ValueError("block_size must be positive")
    weights = _build_weight_table(docs, weights)
    rows = docs.select(
        payload.alias("row"),
        document_id(),
        F.col("source").cast("string"),
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "source").alias("draw"),
        (F.greatest(size, F.lit(0)) if size else F.lit(1)).cast("long").alias("size"),
    )
    # `lane` is the scheduling key: the source if it has an explicit weight, or null for all other sources.
    rows = join_lookup(
        rows, weights.select("lane", F.col("lane").alias("source")), ["source"]
    ).drop("source")
    n_blocks = F.expr(f"(sum(size) + {block_size - 1}) div {block_size}").alias(
        "n_blocks"
    )
    lanes = materialise(
        join_lookup(
            rows.groupBy("lane").agg(F.count("*").alias("n_rows"), n_blocks),
            weights,
            ["lane"],
        )
    )
    quotas = _with_quotas(lanes.filter("weight > 0 and n_blocks > 0"))

    slots = materialise(earliest_deadline_first(_build_blocks(quotas)))
    sentinel_blocks = quotas.select("lane", F.col("n_blocks").alias("block"))
    end_slot = (
        join_lookup(slots, sentinel_blocks, ["lane", "block"], "semi")
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )

    rows = _with_offsets(rows, lanes.agg(F.max("n_rows")).first()[0] or 0)
    rows = join_lookup(
        rows.withColumn("block", F.expr(f"offset div {block_size}")),
        slots,
        ["lane", "block"],
    )
    result_cols = {
        "weight": F.coalesce("weight", F.lit(0.0)),
        "selected": F.coalesce(F.col("slot") < end_slot, F.lit(False)),
    }
    # The alias hides the joined tables' file metadata, which `with_stored_position` would mistake for the mix's own.
    return (
        join_lookup(rows, quotas.select("lane", "weight"), ["lane"])
        .withColumns(result_cols)
        .alias("placed")
    )


def _build_weight_table(docs: DataFrame, weights: Weights) -> DataFrame:
    if not isinstance(weights, DataFrame):
        records = [(source, float(weight)) for source, weight in weights.items()]
        weights = create_local_df(
            docs.sparkSession, records, "source string, weight double"
        )
    table = materialise_summary(
        weights.select(
            F.col("source").cast("string").alias("lane"), F.col("weight").cast("double")
        )
    )
    is_valid = F.expr(
        "count(*) = 1 and count_if(weight >= 0 and weight < double('inf')) = 1"
    )
    if (
        not table.groupBy("lane")
        .agg(is_valid.alias("is_valid"))
        .filter("not is_valid")
        .isEmpty()
    ):
        raise ValueError(
            "weights must be finite and not negative, and no source may have two"
        )
    return table


def _with_quotas(lanes: DataFrame) -> DataFrame:
    """Normalise `weight` to sum to one, and add its integer ratio representation, `quota` / `total`.

    Quotas are computed by shifting the decimal point, so 0.6 and 0.3 keep an exact 2:1 ratio.
    """
    quota_type = f"decimal({QUOTA_DIGITS}, 0)"
    shift = (
        QUOTA_DIGITS
        - 2
        - Decimal(lanes.agg(F.sum("weight")).first()[0] or 1).adjusted()
    )
    parts = F.split(F.col("weight").cast("string"), "E")
    exponent = F.coalesce(F.get(parts, 1).cast("int"), F.lit(0)) + shift
    lanes = lanes.withColumn(
        "quota", F.concat_ws("E", parts[0], exponent.cast("string")).cast(quota_type)
    )
    total = lanes.agg(F.sum("quota")).first()[0] or Decimal(1)
    normalised = F.col("weight") / float(total.scaleb(-shift))
    quotas = materialise_summary(
        lanes.withColumns(
            {"total": F.lit(total).cast(quota_type), "weight": normalised}
        )
    )
    if not quotas.filter(F.col("n_blocks") + 1 > F.col("weight") * 2**62).isEmpty():
        raise ValueError(
            "a weight is so small that the slots of its source do not fit 64 bits"
        )
    return quotas


def _build_blocks(quotas: DataFrame) -> DataFrame:
    """Compute `release` and `deadline` for every block in each lane, plus one sentinel block past the end."""
    range_starts = F.explode(F.sequence(F.lit(0), "n_blocks", F.lit(ROWS_PER_BUCKET)))
    block_ids = F.explode(
        F.sequence("first", F.least(F.col("first") + ROWS_PER_BUCKET - 1, "n_blocks"))
    )
    n_partitions = quotas.sparkSession.sparkContext.defaultParallelism
    blocks = (
        quotas.withColumn("first", range_starts)
        .repartition(n_partitions, "lane", "first")
        .withColumn("block", block_ids)
    )
    scaled_block = f"cast(block as decimal({BLOCK_DIGITS}, 0)) * total"
    release = f"{scaled_block} div quota"
    deadline = f"({scaled_block} + total + quota - 1) div quota"
    return blocks.select(
        "lane",
        "block",
        F.expr(release).alias("release"),
        F.expr(deadline).alias("deadline"),
    )


def _with_offsets(rows: DataFrame, max_lane_rows: int) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `size` per lane, without sorting a whole lane in one task.

    Lanes are bucketed by the high bits of the `draw` hash. The bucket count does not affect row order.
    """
    bucket_bits = max(MIN_BUCKET_BITS, (max_lane_rows // ROWS_PER_BUCKET).bit_length())
    rows = rows.withColumn("bucket", F.shiftright("draw", 64 - bucket_bits))
    bucket_keys = ["lane", "bucket"]

    def sum_preceding(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col("size")

    start = sum_preceding(Window.partitionBy("lane").orderBy("bucket")).alias("start")
    bucket_offsets = materialise(
        rows.groupBy(*bucket_keys)
        .agg(F.sum("size").alias("size"))
        .select(*bucket_keys, start)
    )
    offset = F.col("start") + sum_preceding(
        Window.partitionBy(*bucket_keys).orderBy("draw", "doc_id", "size")
    )
    return join_lookup(
        rows, broadcast_if_small(bucket_offsets, MAX_BROADCAST_BUCKETS), bucket_keys
    ).withColumn("offset", offset)
