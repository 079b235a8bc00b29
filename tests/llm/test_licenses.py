"""License detection tests. The documents and their license notices are synthetic."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    lower_ascii,
    generate_text,
    read_texts,
)
from tierlake.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from tierlake.llm.queries import license_findings


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_phrase_matches(text: str | None) -> tuple:
    words = split(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(split(phrase))] == split(phrase)
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def reference_template_matches(
    text: str | None, templates, threshold: float, stride: int
) -> list[tuple]:
    words = split(text)
    candidates = {
        (
            start,
            label,
            len({*split(template)} & {*words[start : start + 2 * stride]})
            / len({*split(template)}),
        )
        for start in range(0, max(len(words) - stride, 1), stride)
        for label, template in templates
    }
    return sorted(match for match in candidates if match[2] >= threshold)


def test_phrases_match_consecutive_words(documents):
    texts = [
        "CC-BY cc_by\ncc by",
        "submit license, MIT licensed",
        "the GNU\tGeneral-Public (License)",
        "écc by",
    ]
    texts += EDGE_CASE_TEXTS
    for doc_id, row in collect_by_id(scan_licenses(documents(texts))).items():
        assert row[1:6] == reference_phrase_matches(texts[doc_id])


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(documents, threshold):
    rng = random.Random(0)
    words = generate_text(0, 40).split()

    def generate_zipf_text(n: int) -> str:
        return " ".join(rng.choices(words, [1 / rank for rank in range(1, 41)], k=n))

    templates = [(f"t{n}", generate_zipf_text(1 + n % 10)) for n in range(30)]
    texts = [generate_zipf_text(n) for n in range(80)]
    findings = collect_by_id(
        scan_licenses(documents(texts), templates, threshold=threshold, reach=10)
    )
    assert any(row.matches for row in findings.values())
    for doc_id, text in enumerate(texts):
        assert findings[doc_id].matches == reference_template_matches(
            text, templates, threshold, 10
        )


def test_detects_wrapped_and_modified_notice_at_any_offset(documents):
    notice = "# Permission is hereby GRANTED, free of cost,\n# to any person obtaining a copy\n# of this software"
    texts = [
        f"{generate_text(1, n)} {notice} {generate_text(2, 30)} Apache License"
        for n in range(50)
    ]
    for row in scan_licenses(documents(texts)).collect():
        assert (row.base_labels, row.labels, row.score) == (
            ["apache"],
            ["apache", "mit"],
            14 / 15,
        )


def test_rejects_template_exceeding_max_length(documents):
    with pytest.raises(ValueError, match="1 to 24 words"):
        scan_licenses(documents([]), [("long", generate_text(1, 25))])


def test_license_findings_match_reference_on_sample_corpus(spark, small_tables):
    findings = collect_by_id(license_findings(spark, small_tables))
    for doc_id, text in read_texts(small_tables).items():
        *phrase_stats, phrase_labels = reference_phrase_matches(text)
        matches = reference_template_matches(text, TEMPLATES, 0.9, 24)
        labels = sorted({*phrase_labels, *(match[1] for match in matches)})
        score = max((m[2] for m in matches), default=0)
        assert findings[doc_id] == (
            doc_id,
            *phrase_stats,
            ",".join(phrase_labels),
            ",".join(labels),
            score,
        )
