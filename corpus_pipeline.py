"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages but
the last return a subset of their input rows with the same schema. Null texts fail the quality rules, a
null language or source forms its own group, exact deduplication keeps one copy of each duplicate row, and
every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm import bpe, mixing
from tierlake.llm.exact_dedup import drop_exact_duplicates
from tierlake.llm.quality import drop_low_quality
from tierlake.llm.queries import WORD_TOKENIZER, read_documents, get_tokenizer_path
from tierlake.llm.simhash import drop_near_duplicates
from tierlake.runtime.storage import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the thresholds for their language and source."""
    return drop_low_quality(docs)


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest ID."""
    return drop_exact_duplicates(docs, keep="largest")


def deduplicate_fuzzy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, downsampling large ones to their tempered weights."""
    return mixing.mix_documents(docs, mixing.tempered_weights(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `position` in the mix, token `ids`, token count and SHA-256 of the decoded text."""
    encoded_df = bpe.round_trip(
        mixing.with_stored_position(docs),
        get_tokenizer_path(WORD_TOKENIZER),
        keep=["position"],
    )
    summary_columns = {
        "n_tokens": F.size("ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_columns).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", deduplicate_exact),
    ("simhash_near_dedup", deduplicate_fuzzy),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing each stage's output to shared storage as Parquet and reading it back."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark, name)}/rows"
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
