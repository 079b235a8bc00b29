import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tierlake.llm.batches import rebatch, split_batches, split_words


@given(st.lists(st.none() | st.binary(max_size=30)))
def test_split_batches_preserves_rows_and_exceeds_size_by_at_most_first_row(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.binary())})
    chunks = [
        sub_batch["text"].to_pylist()
        for sub_batch in split_batches([batch], "text", size=10)
    ]
    assert sum(chunks, []) == texts
    assert all(
        chunk and sum(len(text or b"") for text in chunk[1:]) < 10 for chunk in chunks
    )


@given(st.lists(st.lists(st.integers(0, 9), max_size=12)))
def test_rebatch_preserves_rows_without_empty_or_oversized_batches(chunks):
    tables = (pa.table({"key": pa.array(chunk, pa.int64())}) for chunk in chunks)
    batches = [batch["key"].to_pylist() for batch in rebatch(tables, 5)]
    assert sum(batches, []) == sum(chunks, []) and all(
        0 < len(batch) <= 5 for batch in batches
    )


@given(
    st.lists(
        st.text(" \t\n\v\f\r\x1c\x85\xa0aé", max_size=8).map(str.encode)
        | st.binary(max_size=8)
    )
)
def test_split_words_splits_on_ascii_whitespace_only(texts):
    words, word_counts = split_words(pa.array([b"cut off", *texts], pa.binary())[1:])
    assert words.to_pylist() == [word for text in texts for word in text.split()]
    assert word_counts.tolist() == [len(text.split()) for text in texts]
