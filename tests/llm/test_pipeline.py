from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, collect_by_id, generate_text
from tierlake.llm.queries import WORD_TOKENIZER, get_tokenizer_path


def test_pipeline_applies_all_stages_end_to_end(spark, frame, tmp_path):
    sources = ["crawl"] * 120 + ["books"] * 30 + ["code"] * 30
    texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(180)} | {203: None}
    # Synthetic cases: low-quality text, an exact duplicate, and a near-duplicate differing in case and whitespace.
    texts |= {
        200: texts[121].replace(" ", "### "),
        201: texts[122],
        202: texts[123].replace("a", "A") + "\n",
    }
    rows = [
        (doc_id, text, "en", sources[doc_id] if doc_id < 180 else "books", 0)
        for doc_id, text in texts.items()
    ]
    frame(rows, DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))

    result = collect_by_id(corpus_pipeline.run(spark, str(tmp_path)))
    assert result.keys() & {121, 122, 123, 200, 201, 202, 203} == {121, 123, 201}
    # The weights are 2:1:1. After 30 full periods, the first slot of the next period can still be filled.
    schedule = sorted(
        (result[doc_id].position, source)
        for doc_id, _, _, source, _ in rows
        if doc_id in result
    )
    assert schedule == list(
        enumerate(["crawl", "books", "code", "crawl"] * 30 + ["crawl"])
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    assert all(
        row.ids == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        for doc_id, row in result.items()
    )


def test_pipeline_handles_empty_input(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
