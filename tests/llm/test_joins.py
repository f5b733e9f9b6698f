import pytest
from pyspark.sql import functions as F

from holdfast.llm.joins import HOT_KEY_ROWS, count_rows, join_summary, salted_join
from holdfast.runtime import BROADCAST_ROWS
from tests.llm.corpus import sorted_rows


@pytest.fixture
def skewed(spark, lower):
    """Return a DataFrame where 90% of keys are 0 or null, a skew Spark cannot handle on its own."""
    lower(HOT_KEY_ROWS, 20)
    key_expr = "CASE WHEN id % 10 = 0 THEN id WHEN id % 2 = 1 THEN 0 END AS key"
    return spark.range(6_000).selectExpr("id", key_expr)


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(how, skewed, spark):
    lookup_df = spark.range(0, 3_000, 10).selectExpr(
        "id div 20 * 20 AS key", "id AS value"
    )
    expected_df = skewed.join(lookup_df, "key", how)
    joined_df = salted_join(skewed, lookup_df, ["key"], how)
    assert joined_df.columns == expected_df.columns
    assert sorted_rows(joined_df.collect()) == sorted_rows(expected_df.collect())
    assert salted_join(skewed.limit(0), lookup_df, ["key"], how).isEmpty()


@pytest.mark.parametrize("hot", ["key = 0", "key IS NULL"])
def test_salted_join_spreads_hot_key_across_partitions(hot, skewed, spark):
    joined_df = salted_join(skewed, spark.range(50).toDF("key"), ["key"], "left")
    assert (
        largest_partition_fraction(
            joined_df.withColumn("task", F.spark_partition_id()).filter(hot)
        )
        < 0.5
    )


def test_join_summary_uses_salting_above_broadcast_threshold(skewed, lower):
    summary_df = skewed.groupBy("key").agg(F.min("id").alias("least"), count_rows())
    expected = sorted_rows(join_summary(skewed, summary_df, "key").collect())
    lower(BROADCAST_ROWS, 0)
    joined_df = join_summary(skewed, summary_df, "key")
    assert sorted_rows(joined_df.collect()) == expected
    assert (
        largest_partition_fraction(joined_df.withColumn("task", F.spark_partition_id()))
        < 0.5
    )
