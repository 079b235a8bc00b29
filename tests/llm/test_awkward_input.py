"""Contract tests shared by all operators and pipeline stages."""

from functools import partial

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text
from tierlake.llm import bpe, mixing
from tierlake.llm.exact_dedup import find_exact_duplicates
from tierlake.llm.licenses import scan_licenses
from tierlake.llm.lm_scoring import LanguageModel
from tierlake.llm.quality import evaluate_quality
from tierlake.llm.queries import PIECE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from tierlake.llm.simhash import find_near_duplicates
from tierlake.llm.substring_dedup import remove_duplicate_spans
from tierlake.llm.token_counts import count_tokens

OPERATORS = {
    "bpe": lambda docs: bpe.round_trip(docs, get_tokenizer_path(WORD_TOKENIZER)),
    "encoding_stage": lambda docs: corpus_pipeline.encode_texts(
        docs.sparkSession, docs, ""
    ),
    "exact_dedup": partial(find_exact_duplicates, keep="largest"),
    "mixing": lambda docs: mixing.build_schedule(docs, mixing.tempered_weights(docs)),
    "quality": evaluate_quality,
    "licenses": scan_licenses,
    "token_counts": lambda docs: count_tokens(
        docs, get_tokenizer_path(PIECE_TOKENIZER)
    ),
    "lm_scoring": lambda docs: LanguageModel.train(docs, n_steps=1).score(docs),
    "simhash": find_near_duplicates,
    "substring_dedup": remove_duplicate_spans,
}
FILTERS = dict(corpus_pipeline.STAGES[:-1])


def sorted_ids(df) -> list[str]:
    return sorted(str(row.doc_id) for row in df.collect())


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row_and_handles_empty_input(
    awkward_documents, name
):
    result_df = OPERATORS[name](awkward_documents)
    empty_result_df = OPERATORS[name](awkward_documents.limit(0))
    assert sorted_ids(result_df) == sorted_ids(awkward_documents)
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )


@pytest.mark.parametrize("name", FILTERS)
def test_stage_preserves_schema_and_returns_subset_of_input(
    spark, awkward_documents, name
):
    filtered_df = FILTERS[name](spark, awkward_documents, "")
    assert filtered_df.dtypes == awkward_documents.dtypes
    assert set() < set(filtered_df.collect()) <= set(awkward_documents.collect())
    assert FILTERS[name](spark, awkward_documents.limit(0), "").collect() == []


@pytest.mark.parametrize("name", ["quality_rules", "exact_dedup", "simhash_near_dedup"])
def test_filter_keeps_clean_documents(spark, documents, name):
    clean_docs = documents(
        generate_text(seed, 20 + 7 * seed, 40) for seed in range(120)
    )
    assert FILTERS[name](spark, clean_docs, "").count() == 120
