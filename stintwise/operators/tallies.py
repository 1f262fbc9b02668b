"""Fill values for ``imputation``, computed from frequency tables that can be updated incrementally.

A frequency table has a ``count`` per group, column and distinct ``number`` or ``text``; a row with neither counts
missing values. The tables are additive and negative counts retract rows, so exact medians never rescan the source.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.common import any_of, quoted
from stintwise.functions.numbers import finite_sql
from stintwise.operators.filters import nullify_non_finite
from stintwise.operators.imputation import mode_from_counts
from stintwise.operators.joins import join_null_safe
from stintwise.operators.quantiles import exact_quantiles
from stintwise.sources.scratch import materialize


def build_frequency_table(
    df: DataFrame,
    by: str,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Count each column's values within the groups of ``by``, weighting each row by ``weight``."""
    stack_args = [
        f"'{name}', double({finite_sql(name)}), string(NULL)" for name in numeric_cols
    ]
    stack_args += [f"'{name}', double(NULL), {quoted(name)}" for name in text_cols]
    unpivoted = F.expr(f"stack({len(stack_args)}, {', '.join(stack_args)})").alias(
        "column_name", "number", "text"
    )
    return add_up(df.select(by, unpivoted, weight.cast("bigint").alias("count")))


def add_up(tallies: DataFrame) -> DataFrame:
    """Merge unioned frequency tables by summing their counts, dropping values whose total is 0."""
    keys = [name for name in tallies.columns if name != "count"]
    return (
        tallies.groupBy(*keys)
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") != 0)
    )


@dataclass(frozen=True)
class Fills:
    """Imputation values per column and group. The grouping column must have low cardinality, such as season."""

    by: str
    values: dict[tuple[str, int | None], float | str]

    @classmethod
    def from_tally(cls, counts_df: DataFrame, by: str) -> "Fills":
        """Compute the fill values of ``impute_group_median`` and ``impute_mode`` from a materialized frequency table.

        Only columns and groups with missing values get one. Numeric columns use the group median, falling back to
        the column's median after group-level imputation. Text columns use the column's mode.
        """
        keys = [by, "column_name"]
        median_spec = {"number": ("number", 0.5)}
        missing_df = counts_df.filter("number IS NULL AND text IS NULL").select(
            *keys, "count"
        )
        numeric_df = counts_df.filter(F.isnotnull("number")).drop("text")
        incomplete_groups_df = numeric_df.join(missing_df, keys, "left_semi")
        group_medians_df = materialize(
            join_null_safe(
                missing_df,
                exact_quantiles(
                    incomplete_groups_df, keys, median_spec, weight="count"
                ),
                keys,
            )
        )

        imputed_df = numeric_df.unionByName(group_medians_df).join(
            group_medians_df.filter(F.isnull("number")), "column_name", "left_semi"
        )
        overall_medians_df = exact_quantiles(
            imputed_df,
            ["column_name"],
            {"overall": median_spec["number"]},
            weight="count",
        )
        grouped_text = counts_df.dropna(subset=["text"]).groupBy(
            "column_name", F.col("text").alias("value")
        )
        modes_df = (
            grouped_text.agg(F.sum("count").alias("count"))
            .groupBy("column_name")
            .agg(mode_from_counts().alias("text"))
        )
        fills_df = group_medians_df.join(
            overall_medians_df, "column_name", "left"
        ).join(modes_df, "column_name", "left")
        fill_rows = fills_df.select(
            "column_name", by, F.coalesce("number", "overall"), "text"
        ).collect()
        values = {
            (name, group): text if number is None else number
            for name, group, number, text in fill_rows
        }
        return cls(
            by, {key: value for key, value in values.items() if value is not None}
        )

    def to_json(self) -> str:
        return json.dumps(
            {
                "by": self.by,
                "values": [[*key, value] for key, value in self.values.items()],
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "Fills":
        payload = json.loads(text)
        return cls(
            payload["by"],
            {(name, group): value for name, group, value in payload["values"]},
        )

    def _in_group(self, group: int | None) -> Column:
        return F.col(self.by).eqNullSafe(group)

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing values. Imputed integer columns are widened to double."""
        fill_exprs: dict[str, list[Column]] = {}
        for (name, group), value in self.values.items():
            fill_exprs.setdefault(name, []).append(F.when(self._in_group(group), value))
        return nullify_non_finite(df).withColumns(
            {name: F.coalesce(name, *exprs) for name, exprs in fill_exprs.items()}
        )

    def rows_filled_otherwise(self, df: DataFrame, previous: "Fills") -> DataFrame:
        """Return rows with a null whose fill value differs from ``previous``. The filter is pushed down to the scan."""
        changed_keys = {key for key, _ in self.values.items() ^ previous.values.items()}
        return df.filter(
            any_of(
                self._in_group(group) & F.isnull(name) for name, group in changed_keys
            )
        )
