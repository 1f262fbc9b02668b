"""Operators for selecting, renaming, merging and reordering columns."""

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from stintwise.functions.common import quoted
from stintwise.functions.headers import PASCAL_EXCEPTIONS, to_pascal_case, snake_name
from stintwise.functions.numbers import coerce_number, round_half_even


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the names that exist as columns in the DataFrame, in the given order."""
    present = set(df.columns)
    return [name for name in names if name in present]


def has_columns(df: DataFrame, *names: str) -> bool:
    """Return whether the DataFrame has all of the given columns."""
    return set(names) <= set(df.columns)


def columns_of_type(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the names of the columns of the given types, such as ``NumericType`` or ``StringType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the listed columns in the given order, skipping missing ones."""
    return df.selectExpr(*map(quoted, existing_columns(df, names)))


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like ``withColumns``, using SQL expression strings."""
    if not expressions:
        return df
    columns = {name: quoted(name) for name in df.columns}
    columns |= {
        name: f"{expression} AS {quoted(name)}"
        for name, expression in expressions.items()
    }
    return df.selectExpr(*columns.values())


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression only once per row, e.g. for text parsing.

    Spark pushes a downstream filter, or a join's null check, below a projection by inlining the projection's
    expressions into each predicate. It does not inline through a generator, so a single-row one acts as a barrier.
    """
    if not columns:
        return df
    temp_names = {name: f"_computed{position}" for position, name in enumerate(columns)}
    generated = df.select(
        "*", F.inline(F.array(F.struct(*columns.values()))).alias(*temp_names.values())
    )
    return with_sql_columns(generated, temp_names).drop(*temp_names.values())


def transform_columns(
    df: DataFrame, names: Iterable[str], transform: Callable[[str], Column]
) -> DataFrame:
    """Replace each listed column with ``transform(name)``, skipping missing ones."""
    replacements = {name: transform(name) for name in existing_columns(df, names)}
    return df.withColumns(replacements) if replacements else df


def round_columns(df: DataFrame, decimals: Mapping[str, int]) -> DataFrame:
    """Round each listed column half to even, skipping missing ones."""
    return transform_columns(
        df, decimals, lambda name: round_half_even(name, decimals[name])
    )


def ensure_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each missing column using its default expression."""
    missing = {
        name: default for name, default in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def reorder_columns(
    df: DataFrame, first: Sequence[str] = (), last: Sequence[str] = ()
) -> DataFrame:
    """Move the listed columns to the start or end, skipping missing ones. The others keep their order."""
    others = [name for name in df.columns if name not in first and name not in last]
    return select_existing(df, [*first, *others, *last])


def drop_matching_columns(df: DataFrame, pattern: str) -> DataFrame:
    """Drop the columns whose name fully matches the regular expression."""
    return df.drop(*[name for name in df.columns if re.fullmatch(pattern, name)])


def normalize_headers(
    df: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Normalize column names to snake_case, then apply ``aliases``. This may produce duplicate names."""
    names = [snake_name(header) for header in df.columns]
    return df.toDF(*[(aliases or {}).get(name, name) for name in names])


def to_pascal_case_headers(
    df: DataFrame, exceptions: Mapping[str, str] = PASCAL_EXCEPTIONS
) -> DataFrame:
    """Rename snake_case columns to PascalCase for export."""
    return df.toDF(*[to_pascal_case(name, exceptions) for name in df.columns])


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns by position, so that those with duplicate names or special characters can be referenced."""
    return df.toDF(*[f"_c{position}" for position in range(len(df.columns))])


def coalesce_duplicate_columns(
    df: DataFrame, largest: Collection[str] = ()
) -> DataFrame:
    """Merge columns that share a name into a single column, placed last.

    The merged column takes the leftmost non-null value, or the numeric maximum for the names in ``largest``.
    """
    if len(set(df.columns)) == len(df.columns):
        return df
    positional_df = rename_by_position(df)
    sources_by_name: dict[str, list[str]] = {}
    for name, positional_name in zip(df.columns, positional_df.columns):
        sources_by_name.setdefault(name, []).append(positional_name)
    unique_columns = [
        F.col(sources[0]).alias(name)
        for name, sources in sources_by_name.items()
        if len(sources) == 1
    ]
    string_columns = columns_of_type(positional_df, StringType)

    def to_numeric(column: str) -> Column:
        return coerce_number(column) if column in string_columns else F.col(column)

    merged_columns = [
        (
            F.greatest(*map(to_numeric, sources))
            if name in largest
            else F.coalesce(*sources)
        ).alias(name)
        for name, sources in sources_by_name.items()
        if len(sources) > 1
    ]
    return positional_df.select(*unique_columns, *merged_columns)
