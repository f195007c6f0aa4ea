import pytest

from millrace.plans.sizing import (
    MAX_TASKS,
    is_auto_broadcastable,
    hot_key_rows,
    rows_per_task,
)


@pytest.mark.parametrize("total", [10**7, 10**10, 10**13])
def test_task_size_and_hot_key_threshold_are_bounded_for_large_tables(spark, total):
    assert (
        total / MAX_TASKS
        <= rows_per_task(spark, total)
        <= hot_key_rows(spark, total)
        < total / 3
    )


def test_auto_broadcast_requires_small_size_estimate(spark):
    assert is_auto_broadcastable(spark.range(1000))
    assert not is_auto_broadcastable(spark.range(10**18))
