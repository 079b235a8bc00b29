"""Tests for URL filtering. All hostnames are fictional."""

import random

import pytest

from tests.compare import assert_rows, get_executed_plan
from tests.llm.corpus import generate_text
from tierlake.llm.url_filter import UrlModel, classify_urls

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"
ALLOW_ALL_MODEL = UrlModel((0.0,), -9.0)
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
}


def generate_labelled_urls(seed: int, n: int) -> list[tuple[str, bool]]:
    """Generate URLs labelled by keywords in the host or path. 'casino' in a path does not mark a URL as blocked."""
    rng, urls = random.Random(seed), []
    for site, page in zip(
        generate_text(seed, n).split(), generate_text(-seed - 1_000, n).split()
    ):
        urls += rng.choices(
            [
                (f"https://{site}-casino.example/{page}", True),
                (f"http://{site}.example/buy-pills/{page}", True),
                (f"https://www.{site}.example/history/casino-{page}", False),
                (f"http://{site}-news.example/{page}", False),
            ]
        )
    return urls


def test_parses_host_and_path_and_applies_longest_matching_rule(frame):
    cases = [
        (
            "HTTP://WWW.Example.COM/en/A?x=/#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("https://example.com?next=/en/", "example.com", "", None, "allow"),
        ("a://net/es/x://com/", "net", "/es/x://com/", "net/es/", "block"),
        ("https://É.net:80/es/\nmore#top", "É.net:80", "/es/\nmore", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = frame(
        [(None, url, "clash", "clash") for url, *_ in cases],
        f"{PAGES}, host string, rule string",
    )
    classified_df = classify_urls(pages_df, ALLOW_ALL_MODEL, RULES)
    assert_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )
    assert classify_urls(pages_df.limit(0), ALLOW_ALL_MODEL, {}).collect() == []


def test_model_classifies_unseen_urls_and_rules_take_precedence(frame):
    model = UrlModel.fit(
        frame([*generate_labelled_urls(1, 600), (None, True), ("x", None)], LABELLED),
        max_examples=400,
    )
    test_urls = [
        *generate_labelled_urls(2, 300),
        ("https://big-casino.example/" + "🙂x" * 100_000, True),
    ]
    pages_df = frame(
        [(page_id, url) for page_id, (url, _) in enumerate(test_urls)], PAGES
    )

    classified_df = classify_urls(pages_df, model, {})
    assert (
        sum(
            (row.verdict == "block") == test_urls[row.page_id][1]
            for row in classified_df.collect()
        )
        >= 298
    )
    assert "Exchange" not in get_executed_plan(classified_df)
    assert (
        classify_urls(pages_df, model, {"example": "allow"})
        .filter("verdict = 'block'")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([False], "allow"), ([True, True], "block")]
)
def test_fit_handles_empty_or_single_class_training_data(frame, labels, verdict):
    model = UrlModel.fit(
        frame([("http://a.example/", label) for label in labels], LABELLED)
    )
    assert (
        classify_urls(frame([(1, "http://b.example/")], PAGES), model, {})
        .first()
        .verdict
        == verdict
    )


def test_rejects_unknown_verdict(frame):
    with pytest.raises(ValueError, match="deny"):
        classify_urls(frame([], PAGES), ALLOW_ALL_MODEL, {"com/": "deny"})
