"""Building blocks for larger column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may use it inside array lambdas."""
    return get(transform(array(value), body), 0)


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Spark inlines a projected expression into every filter it pushes down, but it cannot push a
    filter below the generator that produces the column.
    """
    return explode(array(value))


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def array_literal(items: Iterable, element_type: str) -> Column:
    """Build an array literal of any length from scalars, or from dicts for struct elements."""
    return from_json(lit(json.dumps(list(items))), f"array<{element_type}>")
