"""Skew-tolerant ordered windows that split hot keys across tasks.

Spark evaluates ``PARTITION BY key ORDER BY ...`` in one task per key. `SlicedWindow` produces the same results in three
steps:

1. Sample each hot key to find range boundaries that split it into ordered slices, each sized for roughly one task.
2. Evaluate the window within each slice.
3. Aggregate each slice of a hot key into one summary row, derive each slice's carry-in value from the other slices'
   summaries, and broadcast those values back.

There are at most about `MAX_TASKS` boundaries and twice as many summaries, regardless of table size. Regular keys are
not split, and if there are no hot keys the plan is a standard window.
"""

from collections.abc import Mapping, Sequence
from copy import copy
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    from_json,
    get,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    shiftright,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from millrace.functions.columns import key_hash
from millrace.operators.folds import Fold, preceding_frame, cumulative_frame
from millrace.operators.hot_keys import SAMPLED_ROWS_PER_TASK, SEED, find_hot_keys
from millrace.operators.joins import join_null_safe

_SLICE = "_slice"
_POSITION = "_position"
_MIN_GLOBAL_WINDOW_SLICES = 4
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``: ascending, nulls first, or reversed if ``descending``.

    The constructor samples ``like``, which only needs these columns and roughly the same distribution as the data to
    be processed. Rows that tie on every ``order`` column stay in the same slice, so end ``order`` with a unique
    tie-breaker. With no keys, the window spans the whole table.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        descending: bool = False,
    ):
        self.keys, self._like = list(keys), like
        self._hot_keys = find_hot_keys(
            like, keys, min_tasks=1 if keys else _MIN_GLOBAL_WINDOW_SLICES
        )
        self._cut_along(order, descending)

    @property
    def has_slices(self) -> bool:
        """Whether any key is split into multiple slices."""
        return bool(self._cuts)

    def in_other_order(
        self, order: Sequence[str], descending: bool = False
    ) -> "SlicedWindow":
        """Return a window over the same keys and data with a different sort order, reusing the detected hot keys."""
        reordered = copy(self)
        reordered._cut_along(order, descending)
        return reordered

    def accumulate(
        self,
        df: DataFrame,
        *steps: Mapping[str, Fold],
        contributing: DataFrame | None = None,
    ) -> DataFrame:
        """Add one column per named fold. Steps can reference columns from earlier steps and share a single shuffle.

        Slice summaries are computed from ``df``, or from ``contributing``, an optional cheaper source of the rows with
        non-null inputs to the first step's folds. Either way those rows are read twice, so they must be deterministic.
        """
        df = self._sliced(df)
        source_df = df if contributing is None else self._sliced(contributing)
        window = self._within_slice(self.order)
        for folds in steps:
            df = df.withColumns(
                {name: fold.within(window) for name, fold in folds.items()}
            )
            if self._cuts:
                df = self._attach(df, self._inheritances(source_df, folds))
            carry_in = {
                name: col(f"_inherited_{name}") if self._cuts else lit(None)
                for name in folds
            }
            df = df.withColumns(
                {
                    name: fold.finish(col(name), carry_in[name])
                    for name, fold in folds.items()
                }
            )
            df = source_df = df.drop(*[f"_inherited_{name}" for name in folds])
        return df.drop(_SLICE)

    def dense_rank(
        self, df: DataFrame, output_col: str, up_to: int | None = None
    ) -> DataFrame:
        """Add the dense rank by the first sort column. If ``up_to`` is set, keep only rows with rank <= ``up_to``.

        Rows ranked beyond ``up_to`` within their own input partition are dropped before the shuffle.
        """
        window = self._within_slice(self.order[:1])
        rank_filter = lit(True) if up_to is None else col(output_col) <= up_to
        sliced_df = self._sliced(df)
        ranked_df = sliced_df.withColumn(
            output_col, F.dense_rank().over(window)
        ).filter(rank_filter)
        rank = col(output_col).cast("bigint")
        if self._cuts:
            ranked_df = self._attach(ranked_df, self._ranks_before(sliced_df))
            rank = rank + coalesce("_offset", lit(0))
        return ranked_df.select(*df.columns, rank.alias(output_col)).filter(rank_filter)

    def _cut_along(self, order: Sequence[str], descending: bool) -> None:
        """Choose slice boundaries from a sorted sample of each hot key, spaced by the target rows per task."""
        self.order, self.descending = list(order), descending
        self._cuts: list[str] = []
        if not self._hot_keys:
            return
        fraction = min(1.0, SAMPLED_ROWS_PER_TASK / self._hot_keys.task_rows)
        sample_df = (
            self._like.select(*self.keys, *self.order)
            .filter(self._is_hot())
            .sample(fraction, SEED)
        )
        row_idx = (
            row_number().over(
                Window.partitionBy(key_hash(self.keys)).orderBy(*self.order)
            )
            - 1
        )
        is_boundary = (row_idx > 0) & (
            row_idx % ceil(self._hot_keys.task_rows * fraction) == 0
        )
        boundaries_df = (
            sample_df.withColumn("_is_cut", is_boundary)
            .filter("_is_cut")
            .coalesce(1)
            .sortWithinPartitions(*sample_df.columns)
        )
        self._cuts = [
            boundary
            for (boundary,) in boundaries_df.select(
                to_json(struct(*sample_df.columns), _LOSSLESS_JSON_OPTIONS)
            ).collect()
        ]
        self._place_type = sample_df.schema.toNullable()

    def _as_array(self, boundaries: Sequence[str]) -> Column:
        """Embed boundaries of any type as one JSON literal, which the optimizer constant-folds into an array."""
        return from_json(
            lit(f"[{','.join(boundaries)}]"),
            ArrayType(self._place_type),
            _LOSSLESS_JSON_OPTIONS,
        )

    def _is_hot(self) -> Column:
        return self._hot_keys.is_hot(self.keys)

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add a slice ID: the number of boundaries at or before the row for hot keys, and 0 for all other rows.

        Uses an unrolled binary search with one projection per step, which supports codegen, unlike a loop in a lambda.
        """
        if not self._cuts:
            return df.withColumn(_SLICE, lit(0))
        sort_key = when(
            self._is_hot(), struct(*self.keys, *self.order).cast(self._place_type)
        )
        df = df.withColumns({"_place": sort_key, _SLICE: lit(0)})
        for bit in reversed(range(len(self._cuts).bit_length())):
            stride = 1 << bit
            midpoint = get(
                self._as_array(self._cuts[stride - 1 :: 2 * stride]),
                shiftright(_SLICE, bit + 1),
            )
            df = df.withColumn(
                _SLICE,
                col(_SLICE) + when(midpoint <= col("_place"), stride).otherwise(0),
            )
        return df.drop("_place")

    def _directed(self, columns: Sequence[str], reverse: bool = False) -> list[Column]:
        return [
            desc(name) if self.descending != reverse else asc(name) for name in columns
        ]

    def _within_slice(self, order: Sequence[str]) -> WindowSpec:
        # Spark only pushes key filters down through a window that is partitioned by plain columns.
        partition_cols = (
            self.keys if self.keys and not self._cuts else [*self.keys, _SLICE]
        )
        return Window.partitionBy(*partition_cols).orderBy(*self._directed(order))

    def _over_slices(self, reverse: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            *self._directed([_SLICE], reverse)
        )

    def _every_slice(self) -> DataFrame:
        """List the slices on both sides of each boundary, so those without contributing rows still get a carry-in."""
        single_row_df = self._like.sparkSession.range(1, numPartitions=1)
        boundaries_df = single_row_df.select(posexplode(self._as_array(self._cuts)))
        adjacent_slices = explode(array("pos", col("pos") + 1)).alias(_SLICE)
        return boundaries_df.select(
            *[col("col")[key].alias(key) for key in self.keys], adjacent_slices
        )

    def _inheritances(
        self, sliced_df: DataFrame, folds: Mapping[str, Fold]
    ) -> DataFrame:
        values = [fold.value.alias(name) for name, fold in folds.items()]
        hot_df = sliced_df.filter(self._is_hot()).select(
            *self.keys, _SLICE, struct(*self.order).alias(_POSITION), *values
        )

        def summarise_slice(name: str, fold: Fold) -> Column:
            agg_fn = min_by if self.descending != fold.looks_ahead else max_by
            return fold.summarise(
                col(name),
                lambda value: agg_fn(value, when(value.isNotNull(), col(_POSITION))),
            )

        def compute_carry_in(name: str, fold: Fold) -> Column:
            return fold.gather(col(name)).over(
                preceding_frame(self._over_slices(reverse=fold.looks_ahead))
            )

        return (
            hot_df.unionByName(self._every_slice(), allowMissingColumns=True)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *[
                    summarise_slice(name, fold).alias(name)
                    for name, fold in folds.items()
                ]
            )
            .select(
                *self.keys,
                _SLICE,
                *[
                    compute_carry_in(name, folds[name]).alias(f"_inherited_{name}")
                    for name in folds
                ],
            )
        )

    def _ranks_before(self, sliced_df: DataFrame) -> DataFrame:
        """Compute rank offsets from the distinct values in earlier slices. A value spanning a boundary counts once."""
        distinct_df = (
            sliced_df.filter(self._is_hot())
            .select(*self.keys, _SLICE, self.order[0])
            .distinct()
        )
        value = struct(self.order[0])
        first_fn, last_fn = (F.max, F.min) if self.descending else (F.min, F.max)
        summary_df = distinct_df.groupBy(*self.keys, _SLICE).agg(
            count("*").alias("_values"),
            first_fn(value).alias("_first"),
            last_fn(value).alias("_last"),
        )
        window = self._over_slices()
        flagged_df = summary_df.withColumn(
            "_runs_on", col("_first").eqNullSafe(lag("_last").over(window)).cast("int")
        )
        offset = F.sum(col("_values") - col("_runs_on")).over(
            cumulative_frame(window)
        ) - col("_values")
        return flagged_df.select(*self.keys, _SLICE, offset.alias("_offset"))

    def _attach(self, sliced_df: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        # At most two rows per boundary, so the broadcast is bounded by MAX_TASKS regardless of data volume.
        return join_null_safe(
            sliced_df, broadcast(per_slice_df), [*self.keys, _SLICE], "left"
        )
