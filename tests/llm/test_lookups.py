from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_frames_equal
from tierlake.llm.lookups import skew_aware_join, salted_join
from tierlake.runtime.frames import materialise


@pytest.mark.parametrize("join", [partial(skew_aware_join, size="n"), salted_join])
def test_join_distributes_hot_key_across_partitions(spark, configure, join):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = materialise(
        spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id div 2) AS key", "id")
    )
    lookup_df = materialise(
        skewed_df.groupBy("key")
        .agg(F.count("*").alias("n"), F.max("id").alias("last"))
        .filter("n > 1")
    )
    joined_df = join(skewed_df, lookup_df, "key")
    assert_frames_equal(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 60_000 / 6
    )
