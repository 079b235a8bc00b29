"""Allow or block URLs: explicit rules first, then a logistic regression on hashed character n-grams.

Classification is a single projection of built-in expressions. It needs no shuffle, so hot hosts cause no skew.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.expressions import array_literal, evaluate_once
from tierlake.runtime.frames import materialise

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?` or `#`, lower-casing A-Z. Empty if there is no `://`."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def hash_ngrams(host: Column, path: Column, n_buckets: int) -> Column:
    """Return the distinct hash buckets of all character n-grams. Host and path n-grams are separate features."""

    def ngram_buckets(part: str, text: Column, length: int) -> Column:
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("^"), text, F.lit("$")),
            F.lit(f"(?s)(?=(.{{{length}}}))."),
            1,
        )
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(part), ngram), F.lit(n_buckets))
        )

    parts = {"host": host, "path": F.translate(path, ascii_uppercase, ascii_lowercase)}
    return F.array_distinct(
        F.concat(
            *(
                ngram_buckets(*part, length)
                for part in parts.items()
                for length in NGRAM_LENGTHS
            )
        )
    )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model. The log-odds of blocking a URL are `intercept` plus its buckets' `weights`."""

    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_examples: int = 20_000,
        n_buckets: int = 1 << 14,
        reg_param: float = 1e-3,
    ) -> "UrlModel":
        """Fit on the `url` and `blocked` (boolean) columns, with L2 regularisation strength `reg_param`.

        Duplicates and rows with nulls are dropped. If more than `max_examples` remain, those with the
        smallest hashes are used. Given only one class, the model always predicts that class; given no
        examples, it allows everything.
        """
        url = F.col("url")
        ordered_df = (
            labelled_df.select(url, "blocked")
            .dropna()
            .distinct()
            .orderBy(F.xxhash64(url), url, "blocked")
        )
        buckets = hash_ngrams(extract_host(url), extract_path(url), n_buckets).cast(
            "array<string>"
        )
        train_df = materialise(
            ordered_df.limit(max_examples).select(
                buckets.alias("buckets"), F.col("blocked").cast("double").alias("label")
            )
        )
        blocked_fraction = train_df.agg(F.avg("label")).first()[0] or 0
        if blocked_fraction in (0, 1):
            return cls((0.0,), float("inf") if blocked_fraction else float("-inf"))

        vectoriser = CountVectorizer(
            inputCol="buckets", outputCol="features", vocabSize=n_buckets
        ).fit(train_df)
        model = LogisticRegression(regParam=reg_param, standardization=False).fit(
            vectoriser.transform(train_df)
        )
        bucket_weights = dict(
            zip(map(int, vectoriser.vocabulary), model.coefficients.toArray().tolist())
        )
        return cls(
            tuple(
                round(bucket_weights.get(bucket, 0.0), 6) for bucket in range(n_buckets)
            ),
            model.intercept,
        )

    def block_probability(self, host: Column, path: Column) -> Column:
        buckets = hash_ngrams(host, path, len(self.weights))

        def log_odds(weights: Column) -> Column:
            return F.aggregate(
                buckets,
                F.lit(self.intercept),
                lambda acc, bucket: acc + weights[bucket],
            )

        return 1 / (
            1
            + F.exp(
                -evaluate_once(array_literal(self.weights, "array<double>"), log_odds)
            )
        )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], threshold: float = 0.5
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `block_probability` for each row of `pages`.

    `rules` maps a host plus path prefix, such as `example.com/en/`, to "allow" or "block". A rule matches
    its host and all subdomains when the path starts with its prefix. The longest matching rule applies,
    with ties broken by the longer host. If none matches, a probability of at least `threshold` blocks the URL.
    A null or malformed URL has an empty host and path, and falls back to the model.
    """
    if unknown := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")

    def match_rule(rule: str) -> Column:
        rule_host, slash, rule_path = rule.partition("/")
        matches = F.concat(F.lit("."), host).endswith(
            f".{rule_host.lower()}"
        ) & path.startswith(slash + rule_path)
        return F.when(
            matches,
            F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")),
        )

    by_precedence = sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    )
    first_match = F.coalesce(
        *map(match_rule, by_precedence),
        F.lit(None).cast("struct<rule:string,verdict:string>"),
    )
    predicted = F.when(F.col("block_probability") >= threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("ruling.verdict", predicted).alias("verdict")
    return (
        pages.select(
            "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
        )
        .withColumns(
            {
                "ruling": first_match,
                "block_probability": model.block_probability(host, path),
            }
        )
        .select("page_id", host, path, "ruling.rule", verdict, "block_probability")
    )
