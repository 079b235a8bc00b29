from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = "kept key n row size digest words block slot spans position score rank fingerprint lane ids".split()


@pytest.fixture(scope="session")
def documents(frame) -> Callable[..., DataFrame]:
    """Return a factory that creates a documents DataFrame from texts. IDs start at 0 unless `ids` is given."""

    def create_documents(
        texts: Iterable[str | None], ids: Iterable[int | None] | None = None
    ) -> DataFrame:
        id_text_pairs = (
            enumerate(texts) if ids is None else zip(ids, texts, strict=True)
        )
        return frame(
            [
                (doc_id, text, "en", "web", len(text or ""))
                for doc_id, text in id_text_pairs
            ],
            DOCUMENTS_SCHEMA,
        )

    return create_documents


@pytest.fixture(scope="session")
def awkward_documents(frame) -> DataFrame:
    """Return documents with nulls, a duplicate row, duplicate and extreme IDs, a long text and conflicting columns."""
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(20, generate_text(1, 80), "en", "web", 1)] * 2
    rows += [(21, generate_text(seed, 80), "en", "web", 1) for seed in (2, 3)]
    rows += [
        (doc_id, generate_text(4, 80), "fr", "books", 1)
        for doc_id in (None, -(2**63), 2**63 - 1)
    ]
    rows += [(22, generate_text(5, 60_000, 70), "en", "books", 1)]
    return frame(rows, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )
