"""Hand texts to Python tasks in portions of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierlake.llm.expressions import document_id, text_or_empty
from tierlake.runtime.frames import spread

CHUNK_SIZE = 1 << 20
COMBINE_BATCH_ROWS = 400_000


def select_utf8_texts(docs: DataFrame, *extra: Column | str) -> DataFrame:
    """`doc_id`, `text` as UTF-8 bytes and the `extra` columns, spread over all cores.

    Methods of `bytes` know only ASCII case and ASCII white space, which is what the operators want.
    """
    return spread(
        docs.select(document_id(), text_or_empty().cast("binary").alias("text"), *extra)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that `column` holds about `size` bytes or list items. Rows are never cut."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        filled = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(filled, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_chunks(
    rows: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterator[Iterable]],
    schema: str,
    column: str = "text",
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Run `task` over the portions of each partition. It yields groups of columns in the order of `schema`."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in task(split_batches(batches, column, size)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(run, struct)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int]
) -> pa.ListArray:
    """Cut `values` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """What lies between ASCII white space in all `texts`, as bytes in a row, and the number of words per text."""
    pieces = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = pieces.values.view(pa.binary())
    # White space at either end of a text leaves an empty piece.
    is_word = pc.binary_length(words).to_numpy() > 0
    bounds = pieces.offsets.to_numpy()
    return words.filter(is_word), np.diff(
        bounds - np.searchsorted(np.flatnonzero(~is_word), bounds)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges `start, ..., start + length - 1`, one range after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def rebatch(
    tables: Iterable[pa.Table], n_rows: int = COMBINE_BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's results into batches of up to `n_rows`, within which it can combine equal keys."""
    waiting = None
    for table in tables:
        waiting = pa.concat_tables([waiting, table]) if waiting else table
        while len(waiting) >= n_rows:
            yield from waiting[:n_rows].combine_chunks().to_batches()
            waiting = waiting[n_rows:]
    if waiting:
        yield from waiting.combine_chunks().to_batches()


def equals_previous_row(*columns: np.ndarray | pa.Array) -> np.ndarray:
    """Which rows equal the row before them in all the columns."""
    return np.append(
        False, np.all([np.diff(column) == 0 for column in columns], axis=0)
    )
