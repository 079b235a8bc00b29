"""Quality rules whose thresholds adapt to each language and source. Built-in expressions only.

One pass over the texts counts their traits. Quantile sketches of those give every language and source
its own fences, which are joined back. Fences lie well outside the quartiles, so unlike a percentile cut
they remove nothing from a clean source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm import sketches
from tierlake.llm.expressions import document_id, evaluate_once, text_or_empty
from tierlake.llm.lookups import filter_by_verdicts, broadcast_if_small
from tierlake.operators.joins import join_lookup
from tierlake.runtime.frames import materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_LETTER_PATTERN = r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"
REPEAT_WINDOW = 5
MAX_BROADCAST_GROUPS = 50_000


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts that is suspicious when unusually high, or with `two_sided` also when low.

    `least_spread` stands in for the interquartile range of a group in which almost all values are equal.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.03),
    Signal("non_letters", "n_non_letters", "word_chars", 0.06),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
)


@dataclass(frozen=True)
class QualityRules:
    """How documents are judged.

    Attributes:
        min_words, max_repeat_percent: the base rules. What fails them has no say in the thresholds.
        reach: how many interquartile ranges a fence lies beyond its quartile.
        min_group_size: a source with fewer documents in a language uses that language's thresholds, and
            such a language those of the corpus. A smaller corpus is judged by the base rules alone.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    signals: Sequence[Signal] = SIGNALS
    reach: float = 3.0
    min_group_size: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per input row: the columns of `count_traits`, `base_failed`, `outliers` and `kept`.

    `outliers` names the signals outside their fences. A null language or source is a group like any
    other, a text without words fails the base rules, and a repeated row is counted and judged each time.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    traits = materialise(compute_text_stats(docs)).withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
    )
    norms = broadcast_if_small(
        materialise(compute_group_quartiles(traits.filter("not base_failed"), rules)),
        MAX_BROADCAST_GROUPS,
    )

    def at_level(level: str, *keys: str) -> DataFrame:
        return norms.filter(F.col("level") == level).select(
            *keys, F.col("quartiles").alias(f"of_{level}")
        )

    judged = join_lookup(
        traits, at_level("source", "lang", "source"), ["lang", "source"]
    )
    judged = join_lookup(judged, at_level("language", "lang"), ["lang"])
    judged = judged.withColumn(
        "quartiles", F.coalesce("of_source", "of_language", at_level("corpus").scalar())
    )
    outliers = F.array(
        *(
            F.when(_is_outlier(signal, rules.reach), signal.name)
            for signal in rules.signals
        )
    )
    judged = judged.select(*traits.columns, F.array_compact(outliers).alias("outliers"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows of `docs` that `judge_quality` keeps."""
    return filter_by_verdicts(docs, evaluate_quality(docs, rules))


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """`doc_id`, `lang`, `source` and counts over the whole text.

    `word_chars` counts code points in words, `n_lines` lines with a word, `n_dup_lines` those equal to an
    earlier one, and `n_repeat_words` words inside a window of five that occurs more than once.
    """
    text = text_or_empty()
    parts = docs.select(
        document_id(),
        "lang",
        "source",
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_non_letters": F.regexp_count("text", F.lit(NON_LETTER_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": evaluate_once(F.col("words"), _count_repeated_words),
    }
    return parts.select(
        "doc_id",
        "lang",
        "source",
        *(n.cast("long").alias(name) for name, n in counts.items()),
    )


def compute_group_quartiles(
    traits: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The `quartiles` of every signal and of the length, for each large enough group at each `level`.

    The levels are "source" (per `lang` and `source`), "language" and "corpus". Only the first is sketched
    from the documents; the others are merged from it.
    """
    measures = {signal.name: signal.value for signal in rules.signals} | {
        "length": F.col("n_words")
    }
    level = F.col("level")
    group = ["level", "lang", "source"]
    at_all_levels = (
        sketches.build_sketches(traits, ["lang", "source"], measures)
        .withColumn("level", F.explode(F.lit(["source", "language", "corpus"])))
        .withColumn("lang", F.when(level != "corpus", F.col("lang")))
        .withColumn("source", F.when(level == "source", F.col("source")))
    )
    by_measure = F.map_from_entries(
        F.collect_list(F.struct("measure", F.struct("lower", "median", "upper")))
    )
    return (
        sketches.estimate_quantiles(
            sketches.merge(at_all_levels, group),
            group,
            {"lower": 0.25, "median": 0.5, "upper": 0.75},
        )
        .filter(F.col("n") >= rules.min_group_size)
        .groupBy(*group)
        .agg(by_measure.alias("quartiles"))
    )


def _is_outlier(signal: Signal, reach: float) -> Column:
    usual = F.col("quartiles")[signal.name]
    usual_length = F.col("quartiles")["length"]["median"]
    # Ratios over few words scatter more, so a text shorter than the median gets wider fences.
    scatter = F.sqrt(F.greatest(F.try_divide(usual_length, "n_words"), F.lit(1)))
    margin = (
        reach
        * scatter
        * F.greatest(usual["upper"] - usual["lower"], F.lit(signal.least_spread))
    )
    too_high = signal.value > usual["upper"] + margin
    return (
        too_high | (signal.value < usual["lower"] - margin)
        if signal.two_sided
        else too_high
    )


def _count_repeated_words(words: Column) -> Column:
    n_windows = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), n_windows - 1)

    def window(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            return item["window"].isin(
                F.get(ordered, place - 1)["window"], F.get(ordered, place + 1)["window"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered_words(repeats: Column) -> Column:
        gains = F.transform(
            repeats,
            lambda start, n: F.least(
                start - F.get(repeats, n - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    # Distinct hashes prove that nothing repeats, which spares most texts the sort of their windows.
    hashes = F.transform(starts, lambda start: F.xxhash64(*window(start)))
    windows = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *window(start)).alias("window"), start.alias("start")
        ),
    )
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            evaluate_once(
                evaluate_once(F.sort_array(windows), starts_of_repeats), covered_words
            )
        )
    )
