"""Corpus queries with production settings. Each takes a SparkSession and a directory of input tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm import bpe, mixing
from tierlake.llm.exact_dedup import find_exact_duplicates
from tierlake.llm.licenses import scan_licenses
from tierlake.llm.lm_scoring import LanguageModel
from tierlake.llm.quality import evaluate_quality
from tierlake.llm.simhash import find_near_duplicates
from tierlake.llm.substring_dedup import remove_duplicate_spans
from tierlake.llm.token_counts import count_tokens

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4_096
N_FOLDS, HELD_OUT_FOLD = 7, 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_documents(spark, data_dir),
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among the documents with identical text."""
    duplicates = find_exact_duplicates(read_documents(spark, data_dir), keep="largest")
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the thresholds for its language and source."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        F.array_join("outliers", ",").alias("outliers"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 3."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot in a data mix that downweights large sources, and whether that slot is included."""
    docs = read_documents(spark, data_dir)
    return mixing.build_schedule(docs, mixing.tempered_weights(docs))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document mentions or quotes."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        *("doc_id", "n_words", "n_base", "first_word", "last_word"),
        *(
            F.array_join(label_col, ",").alias(label_col)
            for label_col in ("base_labels", "labels")
        ),
        "score",
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's length in bytes and tokens, and whether it exceeds the context limit."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        get_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained with one of seven folds held out."""
    docs = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = LanguageModel.train(docs.filter(~is_held_out))
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping first occurrences, and return each document's cleaned text and duplicate spans."""
    removed_spans = F.filter("spans", lambda span: span["removed"])
    n_removed_words = F.aggregate(
        removed_spans,
        F.lit(0),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return remove_duplicate_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        (F.size("spans") > 0).alias("has_repeats"),
        F.size(removed_spans).cast("long").alias("n_removed_spans"),
        n_removed_words.cast("long").alias("n_removed_words"),
        F.to_json("spans").alias("spans"),
        F.col("text").alias("clean_text"),
    )
