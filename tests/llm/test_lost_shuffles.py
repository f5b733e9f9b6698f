"""Test that shuffle output recomputed after executor loss is consistent with surviving output."""

import pytest

from holdfast.llm import queries
from holdfast.llm.joins import HOT_KEY_ROWS
from tests.llm.corpus import sorted_rows


def lose_every_second_map_output(spark) -> int:
    """Simulate executor loss by unregistering every second map output of the latest shuffles."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffles = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        tracker.shuffleStatuses()
    )
    n_lost = 0
    for shuffle_id in sorted(shuffles.keySet().toArray())[-20:]:
        if (shuffle := shuffles.get(shuffle_id)) is not None:
            for map_index, status in enumerate(shuffle.mapStatuses()):
                if status is not None and map_index % 2 == 0:
                    tracker.unregisterMapOutput(
                        shuffle_id, map_index, status.location()
                    )
                    n_lost += 1
    return n_lost


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_neighbours,
        queries.pseudo_likelihoods,
        queries.license_scan,
        queries.repeated_passages,
        queries.packed_sequences,
    ],
)
def test_result_is_unchanged_after_partial_shuffle_loss(query, spark, tiny, lower):
    lower(HOT_KEY_ROWS, 2)
    result_df = query(spark, tiny)
    expected = sorted_rows(result_df.collect())
    assert lose_every_second_map_output(spark) > 0
    assert sorted_rows(result_df.collect()) == expected
