from datetime import UTC, date, datetime
from math import inf, nan

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tierlake.functions.hashing import content_digest, hash_bucket
from tierlake.functions.labels import bucket_label, bucket_start, ntile_bucket
from tierlake.functions.values import (
    all_finite,
    normalise_name,
    parse_double,
    ratio,
    utc_date,
)


def test_placeholders_parse_to_null_instead_of_failing(frame):
    expected = [
        ("-", None),
        ("", None),
        ("87,5", None),
        (None, None),
        (" 1.5 ", 1.5),
        ("-1e2", -100.0),
        ("NaN", nan),
    ]
    df = frame([(text,) for text, _ in expected], "text string")
    assert_rows(df.select("text", parse_double("text")), expected)


def test_normalise_name_only_lowercases_and_trims_spaces(frame):
    expected = [
        (" À b ", "à b"),
        ("\tA", "\ta"),
        ("a  b", "a  b"),
        ("a\xa0", "a\xa0"),
        (None, None),
    ]
    df = frame([(name,) for name, _ in expected], "name string")
    assert_rows(df.select("name", normalise_name("name")), expected)


def test_all_finite_is_never_null(frame):
    expected = [
        (1.0, True),
        (0.0, True),
        (None, False),
        (nan, False),
        (inf, False),
        (-inf, False),
    ]
    df = frame([(value,) for value, _ in expected], "x double")
    assert_rows(df.select("x", all_finite(["x"])), expected)


def test_ratio_is_zero_for_zero_or_null_denominator(frame):
    assert_rows(
        frame([(1, 4), (1, 0), (1, None)], "a int, b int").select(ratio("a", "b")),
        [(0.25,), (0.0,), (0.0,)],
    )


def test_utc_date_ignores_session_time_zone(frame, configure):
    timestamps = [
        datetime(2020, 1, 1, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
    ]
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    dates = frame([(ts,) for ts in timestamps], "at timestamp").select(utc_date("at"))
    assert_rows(dates, [(date(2020, 1, 1),), (date(1969, 12, 31),)])


def test_bucket_label_is_null_when_out_of_range(frame):
    buckets = frame([(0,), (1,), (3,), (4,), (None,)], "bucket int")
    labelled = buckets.select(
        "bucket", bucket_label(F.col("bucket"), ["low", "mid", "high"])
    )
    assert_rows(labelled, [(0, None), (1, "low"), (3, "high"), (4, None), (None, None)])


def test_bucket_arithmetic_matches_ntile_for_small_row_counts(spark):
    n_rows, row_index = F.col("id"), F.col("before")
    positions = spark.range(1, 30).withColumn(
        "before", F.explode(F.sequence(F.lit(0), n_rows - 1))
    )
    for n_buckets in (2, 3, 7):
        checks = positions.withColumn(
            "ntile",
            F.ntile(n_buckets).over(Window.partitionBy(n_rows).orderBy(row_index)),
        ).select(
            ntile_bucket(row_index, n_rows, n_buckets) == F.col("ntile"),
            bucket_start(F.col("ntile"), n_rows, n_buckets)
            == F.min(row_index).over(Window.partitionBy(n_rows, "ntile")),
        )
        assert_rows(checks.distinct(), [(True, True)])


def test_hash_bucket_is_same_for_int_and_long_keys(spark):
    keys = spark.range(100).withColumn("narrow", F.col("id").cast("int"))
    assert keys.filter(
        hash_bucket(["id"], 1000, 42, "split")
        != hash_bucket(["narrow"], 1000, 42, "split")
    ).isEmpty()


def test_digest_depends_on_content_but_not_row_order(frame):
    tables = {
        "base": [(1, 2), (3, None)],
        "reordered": [(3, None), (1, 2)],
        "values swapped between rows": [(1, None), (3, 2)],
        "null moved": [(1, 2), (None, 3)],
        "row repeated": [(1, 2), (3, None), (1, 2), (1, 2)],
    }
    df = frame(
        [(name, *row) for name, table in tables.items() for row in table],
        "name string, a int, b int",
    )
    digests = dict(
        df.groupBy("name")
        .agg(content_digest([F.col("a"), F.col("b")], F.lit(True)))
        .collect()
    )
    assert digests["base"] == digests["reordered"]
    assert len(set(digests.values())) == len(tables) - 1
