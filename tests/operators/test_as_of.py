from datetime import timedelta
from random import Random

import pytest

from millrace.operators.as_of import as_of_join
from millrace.sources.tables import inline_table
from tests.support.frames import time_at, to_multiset


def find_as_of_match(key, time, right_rows, tolerance, forward):
    if key is None or time is None:
        return None
    distances = {
        (right_time, tiebreaker): right_time - time if forward else time - right_time
        for right_key, right_time, tiebreaker in right_rows
        if right_key == key
    }
    candidates = [
        candidate
        for candidate, distance in distances.items()
        if timedelta(0) <= distance <= (tolerance or timedelta.max)
    ]
    return (min if forward else max)(candidates, default=None)


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("within", [None, timedelta(minutes=3)])
def test_as_of_join_matches_brute_force(strained, within, forward):
    rng = Random(2)

    def sample_key_and_time():
        return rng.choice([1, 1, 1, None, 2, 3]), time_at(minutes=rng.randrange(90))

    left_rows = (
        [sample_key_and_time() for _ in range(300)]
        + [(1, None), (4, time_at())]
        + [(1, time_at(minutes=40))] * 100
    )
    right_rows = [(*sample_key_and_time(), rng.randrange(3)) for _ in range(60)] + [
        (1, time_at(minutes=40), 9)
    ] * 100
    left = inline_table(strained, left_rows, "key int, time timestamp_ntz").repartition(
        4
    )
    right = inline_table(
        strained, right_rows, "key int, at timestamp_ntz, tie int"
    ).repartition(4)

    joined = as_of_join(left, right, "key", "time", "at", ["tie"], within, forward)
    assert to_multiset(joined) == to_multiset(
        (key, time, find_as_of_match(key, time, right_rows, within, forward))
        for key, time in left_rows
    )
