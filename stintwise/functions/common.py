"""Small helpers for composing column expressions.

Each operation on a ``Column`` is a round trip to the JVM. Rules applied to every column of a wide
table are therefore written as SQL strings, which saves seconds of planning time.
"""

import json
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    conditions = list(conditions)
    return reduce(and_, conditions) if conditions else F.lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    conditions = list(conditions)
    return reduce(or_, conditions) if conditions else F.lit(False)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal as a single plan node, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), data_type)


def evaluate_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` with ``value`` evaluated once per row.

    Spark does not eliminate common subexpressions across the branches of a ``when`` chain, so a cleaned
    string referenced by twenty rules would otherwise be recomputed twenty times.
    """
    return F.get(F.transform(F.array(value), func), 0)
