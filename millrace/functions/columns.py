"""Small helpers for building column expressions."""

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lit,
    struct,
    transform,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def typed_literal(value: object, data_type: str) -> Column:
    """Build a literal from nested Python values as one expression, avoiding the call per element that ``lit`` needs."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def with_pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive named columns in a generator so that a ``select`` evaluates them only once.

    Predicate pushdown through a projection would evaluate an expression for the filter and again for the result.
    Spark cannot push such a filter through a generator.
    """
    return inline(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once. In a ``when`` or lambda, Spark would re-evaluate each reference."""
    return transform(array(value), func)[0]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, lit(True))


def all_not_null(*column_names: str) -> Column:
    """Return true where all the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in column_names)


def key_hash(key_columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``key_columns``, which may be an empty sequence."""
    return expr(_key_hash_sql(key_columns))


def key_hash_isin(key_columns: Sequence[str], hashes: Collection[int]) -> Column:
    """Test whether `key_hash` is in ``hashes`` in one SQL expression, avoiding the call per value of ``isin``."""
    return (
        expr(f"{_key_hash_sql(key_columns)} IN ({', '.join(map(str, hashes))})")
        if hashes
        else lit(False)
    )


def _key_hash_sql(key_columns: Sequence[str]) -> str:
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in key_columns]
    return f"xxhash64({', '.join(['0', *quoted_names])})"


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide and truncate towards zero. Unlike ``floor(a / b)``, this stays exact beyond 2**53."""
    return call_function("div", as_column(dividend), lit(divisor))


def nulls_last(*columns: ColumnOrName) -> Column:
    """Build a struct sort key that orders each column ascending, nulls last. Field ``value_i`` holds column ``i``."""
    fields = []
    for i, column in enumerate(map(as_column, columns)):
        fields += [column.isNull().alias(f"is_null_{i}"), column.alias(f"value_{i}")]
    return struct(*fields)
