"""Parsing, validation and deduplication of all-string tables, driven by a list of field definitions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    isnull,
    lit,
    when,
)

from millrace.functions.columns import all_not_null, with_pushdown_barrier, nulls_last

IS_VALID = "is_valid"


@dataclass(frozen=True)
class Field:
    """A typed column ``name``, parsed from the string column ``source``.

    A missing or unparseable value is replaced with ``default``. Without a default the row is invalid, and the
    violation reason is prefixed with ``label``.
    """

    name: str
    source: str
    parse: Callable[[str], Column]
    label: str
    default: Any = None

    @property
    def required(self) -> bool:
        return self.default is None

    def value(self) -> Column:
        parsed = self.parse(self.source)
        return parsed if self.required else coalesce(parsed, lit(self.default))


class Split(NamedTuple):
    """The valid and quarantined rows produced by validation."""

    valid: DataFrame
    quarantine: DataFrame

    def together(self) -> DataFrame:
        """Union the valid and quarantined rows, distinguished by ``is_valid``."""
        return self.valid.withColumn(IS_VALID, lit(True)).unionByName(self.quarantine)


def normalise(
    raw_df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the input columns in ``keep``, followed by the typed fields."""
    return raw_df.select(
        *keep, with_pushdown_barrier({field.name: field.value() for field in fields})
    )


def flag_quality(typed_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add ``is_valid``, which is true if every required field is non-null."""
    return typed_df.withColumn(
        IS_VALID, all_not_null(*[field.name for field in fields if field.required])
    )


def split_quarantine(flagged_df: DataFrame) -> Split:
    """Split into valid and quarantined rows. Only the quarantined rows keep the ``is_valid`` column."""
    return Split(
        flagged_df.filter(col(IS_VALID)).drop(IS_VALID),
        flagged_df.filter(~col(IS_VALID)),
    )


def list_rule_violations(fields: Sequence[Field]) -> Column:
    """List a row's violations in field order: ``<label>_missing`` or ``<label>_unreadable``. Needs the raw columns too."""
    reasons = [
        when(isnull(field.source), f"{field.label}_missing").when(
            isnull(field.name), f"{field.label}_unreadable"
        )
        for field in fields
        if field.required
    ]
    return array_compact(array(*reasons))


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key, ordered by ``prefer`` and then the remaining columns, ascending with nulls last.

    Unlike ``dropDuplicates``, this is deterministic. It uses an aggregation, so a heavily duplicated key is reduced
    before the shuffle. ``count_as`` names an optional column for the key's original row count.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    order_cols = [*prefer, *[name for name in non_key_cols if name not in prefer]]
    survivor_agg = (
        [F.min(nulls_last(*order_cols)).alias("_survivor")] if order_cols else []
    )
    grouped_df = df.groupBy(*keys).agg(count("*").alias("_copies"), *survivor_agg)
    values = {
        name: col("_survivor")[f"value_{index}"]
        for index, name in enumerate(order_cols)
    }
    return grouped_df.withColumns(values).select(
        *df.columns, *([col("_copies").alias(count_as)] if count_as else [])
    )
