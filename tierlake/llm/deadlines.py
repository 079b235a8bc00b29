"""Parallel earliest-deadline-first (EDF) scheduling of blocks into slots (Dekel and Sahni, 1983).

EDF is equivalent to assigning each block, in priority order, the first free slot at or after its release.
The timeline is partitioned into spans that form the leaves of a binary tree. The bottom-up pass defers a block
to the end of any node where it would not fit even among the blocks released there. The top-down pass keeps the
highest-priority blocks that fit in each left child. Every block is then in its final span, and each span is
scheduled by a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.expressions import evaluate_once
from tierlake.operators.joins import join_lookup
from tierlake.runtime.frames import materialise

# Affects performance only, not the result.
SLOTS_PER_SPAN = 4_096

_PRIORITY_COLUMNS = ["deadline", "lane", "block"]
_BLOCK_COLUMNS = [*_PRIORITY_COLUMNS, "release"]


def earliest_deadline_first(blocks: DataFrame) -> DataFrame:
    """Assign a `slot` to each `block` of each `lane`, breaking deadline ties by ascending lane, nulls first.

    The input must be feasible: a schedule must exist with `release <= slot < deadline` for every block.
    """
    span, ready = F.col("span"), F.col("ready")
    local_schedule = _assign_span_slots(
        blocks.withColumn("span", F.expr(f"release div {SLOTS_PER_SPAN}"))
    )
    blocks = materialise(
        local_schedule.select(
            *_BLOCK_COLUMNS, (span + F.isnull("slot").cast("long")).alias("span")
        )
    )

    # Blocks due within their span cannot be deferred, so the tree passes only need their count.
    is_due = F.col("deadline") <= (span + 1) * SLOTS_PER_SPAN
    due_counts = (
        blocks.filter(is_due)
        .groupBy("span")
        .agg(F.count("*").alias("n"), F.max("deadline").alias("deadline"))
    )
    pending = (
        blocks.filter(~is_due)
        .withColumn("n", F.lit(1))
        .unionByName(due_counts, allowMissingColumns=True)
    )
    pending = pending.withColumn("ready", span)
    # A node with capacity for all blocks never overflows, so stop below that level.
    levels = range((blocks.count() // SLOTS_PER_SPAN).bit_length())
    for level in levels:
        pending = _defer_overflow(
            pending,
            level,
            F.shiftright(span, level) == 2 * F.shiftright(ready, level + 1) + 1,
        )
    for level in reversed(levels):
        pending = _defer_overflow(pending, level, F.shiftright(span, level) % 2 == 0)
    reassigned = pending.filter(F.isnotnull("block")).select(*blocks.columns)
    return _assign_span_slots(blocks.filter(is_due).union(reassigned)).drop("span")


def _defer_overflow(blocks: DataFrame, level: int, is_candidate: Column) -> DataFrame:
    """Defer the lowest-priority candidate blocks of each over-capacity node to the next node."""
    next_span = F.shiftleft(F.shiftright("span", level) + 1, level)
    excess = (F.sum("n") - (SLOTS_PER_SPAN << level)).alias("excess")
    overflow_nodes = (
        blocks.filter(is_candidate)
        .groupBy(next_span.alias("next"))
        .agg(excess)
        .filter("excess > 0")
    )
    can_defer = is_candidate & (F.col("deadline") > next_span * SLOTS_PER_SPAN)
    # The window only covers blocks that can be scheduled on either side of the node's end: one per lane in a data mix.
    rank = F.row_number().over(
        Window.partitionBy("next").orderBy(*map(F.desc, _PRIORITY_COLUMNS))
    )
    deferrable = join_lookup(
        blocks.filter(can_defer).withColumn("next", next_span), overflow_nodes, ["next"]
    )
    deferrable = deferrable.withColumn(
        "span", F.when(rank <= F.col("excess"), F.col("next")).otherwise(F.col("span"))
    )
    return materialise(
        blocks.filter(~can_defer).union(deferrable.select(*blocks.columns))
    )


def _assign_span_slots(blocks: DataFrame) -> DataFrame:
    """Assign each block a `slot` within its `span` in priority order, or null if none is available."""
    span_start = F.col("span") * SLOTS_PER_SPAN

    # The accumulator holds one byte per slot and a string of positions, which are much cheaper to copy than arrays.
    def assign_slot(acc: Column, block: Column) -> Column:
        def reserve_slot(position: Column) -> Column:
            free_slots = F.when(
                position > 0, F.overlay(acc["free"], F.lit(b"x"), position)
            ).otherwise(acc["free"])
            positions = F.concat(acc["places"], position.cast("string"), F.lit(" "))
            return F.struct(free_slots.alias("free"), positions.alias("places"))

        earliest = (F.greatest(block["release"] - span_start, F.lit(0)) + 1).cast("int")
        return evaluate_once(
            F.position(F.lit("."), acc["free"].cast("string"), earliest), reserve_slot
        )

    initial = F.struct(
        F.repeat(F.lit("."), SLOTS_PER_SPAN).cast("binary").alias("free"),
        F.lit("").alias("places"),
    )
    positions = F.aggregate(
        "queue", initial, assign_slot, lambda acc: F.split(F.rtrim(acc["places"]), " ")
    )
    queues = blocks.groupBy("span").agg(
        F.sort_array(F.collect_list(F.struct(*_BLOCK_COLUMNS))).alias("queue")
    )
    assignments = queues.select(
        "span", F.inline(F.arrays_zip("queue", positions)).alias("chooser", "place")
    )
    position = F.col("place").cast("int")
    return assignments.select(
        "span",
        "chooser.*",
        F.when(position > 0, span_start + position - 1).alias("slot"),
    )
