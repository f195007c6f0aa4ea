import pytest

from millrace.operators.markov import compute_hitting_probability
from millrace.sources.tables import inline_table

SCHEMA = "state string, successor string, cnt bigint"
TRANSITION_COUNTS = [
    ("view", "view", 500),
    ("view", "cart", 250),
    ("view", None, 250),
    ("cart", "buy", 50),
    ("cart", "view", 50),
    ("buy", None, 50),
    ("rare", "cart", 1),
    ("rare", "trap", 1),
    ("rarer", "rare", 1),
    ("trap", "trap", 3),
]


@pytest.mark.parametrize("block_states", [500, 3])
def test_hitting_probability_is_minimal_solution(spark, block_states):
    rows = compute_hitting_probability(
        inline_table(spark, TRANSITION_COUNTS, SCHEMA), "buy", block_states
    ).collect()
    probabilities = {row.state: row.reach for row in rows}
    assert probabilities == pytest.approx(
        {
            "view": 1 / 3,
            "cart": 2 / 3,
            "buy": 1,
            "rare": 1 / 3,
            "rarer": 1 / 3,
            "trap": 0,
        }
    )
    assert probabilities["trap"] == 0 and probabilities["buy"] == 1


def test_missing_target_has_zero_hitting_probability(spark):
    assert {
        row.reach
        for row in compute_hitting_probability(
            inline_table(spark, TRANSITION_COUNTS, SCHEMA), "other"
        ).collect()
    } == {0}


@pytest.mark.parametrize(
    ("busy_states", "block_states"), [(17, 1500), (600, 1500), (599, 200)]
)
def test_cycle_with_low_exit_probability_is_solved_exactly_for_any_state_count(
    spark, busy_states, block_states
):
    transitions = [
        (f"busy {i}", successor, 10**9)
        for i in range(busy_states)
        for successor in ("ping", None)
    ]
    transitions += [
        ("ping", "pong", 10**7),
        ("pong", "ping", 10**7),
        ("pong", "buy", 1),
        ("pong", None, 3),
        ("buy", None, 1),
    ]
    rows = compute_hitting_probability(
        inline_table(spark, transitions, SCHEMA), "buy", block_states, max_passes=4
    ).collect()
    expected = {"busy": 0.125, "ping": 0.25, "pong": 0.25, "buy": 1}
    assert [row.reach for row in rows] == pytest.approx(
        [expected[row.state[:4]] for row in rows]
    )


def test_raises_when_solver_does_not_converge(spark):
    with pytest.raises(RuntimeError, match="may still be off"):
        compute_hitting_probability(
            inline_table(spark, TRANSITION_COUNTS, SCHEMA),
            "buy",
            block_states=1,
            max_passes=2,
        )


def test_converges_with_closed_cycle_spanning_blocks(spark):
    transitions = [("a", "b", 2), ("b", "a", 2), ("buy", None, 1)]
    rows = compute_hitting_probability(
        inline_table(spark, transitions, SCHEMA), "buy", block_states=1, max_passes=3
    ).collect()
    assert {row.state: row.reach for row in rows} == {"a": 0, "b": 0, "buy": 1}
