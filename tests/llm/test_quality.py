import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, assert_frames_equal, get_executed_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    split_words,
    read_texts,
)
from tierlake.llm import sketches
from tierlake.llm.quality import evaluate_quality
from tierlake.llm.queries import quality_verdicts

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_text_stats(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_stats_match_reference(documents, small_tables):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x\n \nx\n \nx \nx\r",
        generate_text(1, 30_000, 9) + " " + generate_text(1, 8),
    ]
    texts += [
        f"{generate_text(2, 5)} {generate_text(3, n)} {generate_text(2, 5)}"
        for n in (39, 40)
    ] + [*read_texts(small_tables).values()]
    expected = [
        (doc_id, *reference_text_stats(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows(evaluate_quality(documents(texts)).select(COUNT_COLUMNS), expected)


def test_outlier_thresholds_are_per_language_and_source(frame):
    def generate_tabular_text(seed: int) -> str:
        return generate_text(seed, 100).replace(" ", "| ")

    rows = [(n, generate_text(n, 100), "en", "books", 0) for n in range(300)]
    rows += [(n, generate_tabular_text(n), "en", "tables", 0) for n in range(300, 360)]
    rows += [
        (n, generate_text(n, 200).replace(" ", "", 100), None, None, 0)
        for n in range(400, 403)
    ]
    # A source or language with too few documents falls back to the thresholds of its parent level.
    probe_groups = [("en", "books"), ("en", "tables"), ("en", "new"), ("xx", "tables")]
    rows += [
        (500 + n, generate_tabular_text(500 + n), *group, 0)
        for n, group in enumerate(probe_groups)
    ]

    results = collect_by_id(evaluate_quality(frame(rows, DOCUMENTS_SCHEMA)))
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {
        400,
        401,
        402,
        500,
        502,
        503,
    }
    assert results[500].outliers == ["symbols"] and results[400].outliers == [
        "word_length"
    ]


def test_quality_verdicts_match_labels_without_python_udfs(spark, medium_tables):
    quality_df = quality_verdicts(spark, medium_tables)
    labeled_df = quality_df.filter("not base_failed").join(
        spark.read.parquet(f"{medium_tables}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1
    assert not any(
        keyword in get_executed_plan(quality_df)
        for keyword in ("Python", "Arrow", "ExistingRDD", "Cartesian")
    )


def test_merged_sketches_match_global_sketch_and_meet_error_bound(frame):
    values = np.random.default_rng(0).lognormal(0, 2, 5_000)
    df = frame(
        [(n % 3, v) for n, v in enumerate([*values, None])], "part int, v double"
    )
    metrics = {"v": F.col("v")}
    merged_df = sketches.merge(sketches.build_sketches(df, ["part"], metrics), [])
    assert_frames_equal(merged_df, sketches.build_sketches(df, [], metrics))
    quantiles = sketches.estimate_quantiles(
        merged_df, [], {"low": 0.05, "high": 0.99}
    ).first()
    assert quantiles.n == 5_000
    assert [quantiles.low, quantiles.high] == pytest.approx(
        np.quantile(values, [0.05, 0.99], method="inverted_cdf"), rel=0.01
    )
