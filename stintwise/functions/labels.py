"""Rule-based mapping of values to flags and category labels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stintwise.functions.common import (
    ColumnOrName,
    any_of,
    as_column,
    evaluate_once,
    nested_literal,
)
from stintwise.functions.text import match_key, plain_text, title_case


@dataclass(frozen=True)
class Category:
    """A label for strings that contain a keyword or equal an alias. Keywords and aliases must be lowercase."""

    label: str
    keywords: tuple[str, ...] = ()
    aliases: tuple[str, ...] = ()

    def matches(self, key: Column) -> Column:
        """Check whether a normalized, lowercase string matches this category."""
        keywords = nested_literal(list(self.keywords), "array<string>")
        conditions = [F.exists(keywords, lambda keyword: F.contains(key, keyword))]
        if self.aliases:
            conditions.append(key.isin(*self.aliases))
        return any_of(conditions)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if there is none."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )


def map_labels(
    value: ColumnOrName, labels: Mapping[object, str], default: str
) -> Column:
    """Map a value to its label, using ``default`` for null and unmapped values."""
    value = as_column(value)
    return F.coalesce(
        *[F.when(value == key, label) for key, label in labels.items()], F.lit(default)
    )


def _first_matching_category(key: Column, categories: Sequence[Category]) -> Column:
    return evaluate_once(
        key,
        lambda key_col: first_matching_label(
            {category.label: category.matches(key_col) for category in categories}
        ),
    )


def normalize_category(text: ColumnOrName, categories: Sequence[Category]) -> Column:
    """Return the label of the first matching category, falling back to the normalized text in title case."""
    return evaluate_once(
        plain_text(text),
        lambda normalized: F.coalesce(
            _first_matching_category(F.lower(normalized), categories),
            title_case(normalized),
        ),
    )


def classify_by_keywords(
    text: ColumnOrName, categories: Sequence[Category], default: str, null_label: str
) -> Column:
    """Return the label of the first matching category, ``default`` if none matches, or ``null_label`` for null."""
    label = F.coalesce(
        _first_matching_category(match_key(text), categories), F.lit(default)
    )
    return F.when(F.isnull(text), null_label).otherwise(label)
