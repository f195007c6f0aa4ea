"""Hitting probabilities for a Markov chain built from observed transitions.

States are ordered by descending visit count and split into blocks of bounded size. In each pass, a task solves one
block exactly while holding all other states at their current bounds, so cycles within a block add no cost however low
their exit probability. Block boundaries shift between passes. Each state tracks a lower bound and its remaining
undecided probability mass, and iteration stops once that mass is within tolerance for every state.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from millrace.functions.columns import integer_divide
from millrace.operators.joins import enrich
from millrace.operators.windows import with_row_number
from millrace.plans.lineage import Workspace, materialise


def compute_hitting_probability(
    counts_df: DataFrame,
    target: str,
    block_states: int = 1_500,
    tolerance: float = 1e-12,
    max_passes: int = 200,
) -> DataFrame:
    """Compute each state's probability of ever reaching ``target``, returning ``state``, ``visits`` and ``reach``.

    ``counts_df`` holds the transition count ``cnt`` per ``state`` and ``successor``. A null successor ends the walk.

    ``reach`` is the minimal non-negative solution that equals 1 at the target and the weighted mean of the successors'
    ``reach`` elsewhere. It is exactly 0 where the target is unreachable, and otherwise underestimated by at most
    ``tolerance``. Raises ``RuntimeError`` if that bound is not established within ``max_passes``.
    """
    with Workspace(counts_df.sparkSession) as input_workspace, Workspace(
        counts_df.sparkSession
    ) as pass_workspace:
        counts_df = input_workspace.materialise(counts_df)
        visits_df = (
            counts_df.groupBy("state")
            .agg(F.sum("cnt").alias("visits"))
            .withColumn("quietness", -col("visits"))
        )
        states_df = input_workspace.materialise(
            with_row_number(visits_df, [], ["quietness", "state"], "place")
        )
        transitions_df = input_workspace.materialise(
            _build_transitions(counts_df, states_df, target)
        )

        bounds_df, prev_nonzero_count = (
            states_df.select(
                "place", lit(0.0).alias("reach"), lit(1.0).alias("undecided")
            ),
            0,
        )
        for i in range(max_passes):
            bounds_df = pass_workspace.materialise(
                _solve_blocks(
                    transitions_df, bounds_df, block_states, i % 2 * (block_states // 2)
                )
            )
            pass_workspace.keep_latest(1)
            max_error, nonzero_count = bounds_df.agg(
                F.max("undecided"), count_if(col("reach") > 0)
            ).first()
            if (max_error or 0) <= tolerance:
                return materialise(
                    states_df.join(bounds_df, "place").select(
                        "state", "visits", "reach"
                    )
                )
            if nonzero_count == prev_nonzero_count:
                # No new state has a path to the target, so it is unreachable from the states still at zero.
                bounds_df = bounds_df.withColumn(
                    "undecided", when(col("reach") > 0, col("undecided")).otherwise(0.0)
                )
            prev_nonzero_count = nonzero_count
        raise RuntimeError(
            f"the reach may still be off by {max_error:g}; raise block_states or max_passes"
        )


def _build_transitions(
    counts_df: DataFrame, states_df: DataFrame, target: str
) -> DataFrame:
    """Map transition endpoints to state indices. Transitions from the target are terminal and flagged ``arrived``."""
    successors_df = states_df.select(
        col("state").alias("successor"), col("place").alias("next_place")
    )
    is_target = col("state") == target
    indexed_df = enrich(counts_df, states_df.select("state", "place"), "state", "inner")
    return enrich(indexed_df, successors_df, "successor", like=counts_df).select(
        "place",
        when(~is_target, col("next_place")).alias("next_place"),
        "cnt",
        is_target.alias("arrived"),
    )


def _solve_blocks(
    transitions_df: DataFrame, bounds_df: DataFrame, block_states: int, offset: int
) -> DataFrame:
    """Update ``reach`` and ``undecided`` per ``place``. A task gets at most one row per pair of states in its block."""

    def solve_block(pdf: pd.DataFrame) -> pd.DataFrame:
        state_ids, row_idx = np.unique(pdf["place"], return_inverse=True)
        in_block = pdf["inner_place"].notna().to_numpy()
        count_matrix = np.zeros((len(state_ids), len(state_ids)))
        count_matrix[
            row_idx[in_block], np.searchsorted(state_ids, pdf["inner_place"][in_block])
        ] = pdf["cnt"][in_block]
        coefficients = np.diag(np.bincount(row_idx, pdf["cnt"])) - count_matrix
        solution = {"place": state_ids}
        for name in ("reach", "undecided"):
            solution[name] = rhs = np.bincount(row_idx, pdf[name] * ~in_block)
            # States with no path to a nonzero exit stay 0. Excluding them also prevents closed cycles from making the
            # system singular.
            active = frontier = rhs > 0
            while (frontier := count_matrix[:, frontier].any(axis=1) & ~active).any():
                active = active | frontier
            rhs[active] = np.linalg.solve(
                coefficients[np.ix_(active, active)], rhs[active]
            ).clip(0, 1)
        return pd.DataFrame(solution)

    block, next_block = (
        integer_divide(col(name) - 1 + offset, block_states)
        for name in ("place", "next_place")
    )
    cnt = col("cnt")
    reach = coalesce("reach", col("arrived").cast("double"))
    return (
        enrich(
            transitions_df,
            bounds_df.withColumnRenamed("place", "next_place"),
            "next_place",
        )
        .groupBy(
            block.alias("block"),
            "place",
            when(block == next_block, col("next_place")).alias("inner_place"),
        )
        .agg(
            F.sum(cnt).alias("cnt"),
            F.sum(cnt * reach).alias("reach"),
            F.sum(cnt * coalesce("undecided", lit(0.0))).alias("undecided"),
        )
        .groupBy("block")
        .applyInPandas(solve_block, "place bigint, reach double, undecided double")
    )
