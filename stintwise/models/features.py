"""Feature preprocessing that is fitted on training rows only and can be applied to any rows.

MLlib's built-in stages would give different results: its imputer uses an approximate median and does not support
strings, and its scaler divides by the sample standard deviation.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.aggregates import deterministic_mean
from stintwise.functions.common import any_of, nested_literal, quoted
from stintwise.functions.numbers import finite_sql
from stintwise.operators.columns import with_sql_columns
from stintwise.operators.imputation import mode_from_counts, value_counts
from stintwise.operators.joins import join_null_safe
from stintwise.operators.ordering import ordinal_rank
from stintwise.operators.quantiles import exact_quantiles
from stintwise.session import create_empty_df, map_concurrently
from stintwise.sources.files import join_path, publish_text, read_text
from stintwise.sources.scratch import materialize, release

_SLOT_SCHEMA = "_entry string, number int"
# A lookup in a map literal is a linear scan, which is cheaper than a join up to this size.
_MAX_INLINED_SLOTS = 128
_SUMMARY_QUANTILES = {"min": 0.0, "median": 0.5, "max": 1.0}


@dataclass(frozen=True)
class ScalingParams:
    """A numeric feature's fill value, and its mean and population standard deviation after imputation."""

    column: str
    fill: float
    mean: float
    deviation: float

    def scaled_sql(self) -> str:
        """Return a SQL expression that imputes, centres and scales the feature."""
        imputed = f"coalesce({finite_sql(self.column)}, double('{self.fill}'))"
        return f"({imputed} - double('{self.mean}')) / double('{self.deviation}')"


def _fit_scaling_from_counts(
    counts: DataFrame, columns: Sequence[str], known_rows: int | None
) -> list[ScalingParams]:
    """Fit scaling parameters from a ``count`` per column index (``place``) and distinct ``value`` (null if missing)."""
    quantile_specs = {
        name: ("value", probability) for name, probability in _SUMMARY_QUANTILES.items()
    }
    quantiles = exact_quantiles(
        counts.dropna(),
        ["place"],
        quantile_specs,
        known_rows=known_rows,
        weight="count",
    )
    range_scales = {
        index: ScalingParams("value", median, median, max_value - min_value or 1.0)
        for index, min_value, median, max_value in quantiles.collect()
    }
    if not range_scales:
        return []
    cases = " ".join(
        f"WHEN {index} THEN {scale.scaled_sql()}"
        for index, scale in range_scales.items()
    )
    scaled = counts.filter(F.col("place").isin(*range_scales)).withColumn(
        "value", F.expr(f"CASE place {cases} END")
    )
    moments = [
        deterministic_mean(f"pow(value, {power})", decimals=18, weight="count")
        for power in (1, 2)
    ]
    return [
        replace(
            range_scales[index],
            column=columns[index],
            mean=range_scales[index].mean + mean * range_scales[index].deviation,
            deviation=math.sqrt(mean_square - mean * mean)
            * range_scales[index].deviation
            or 1.0,
        )
        for index, mean, mean_square in sorted(
            scaled.groupBy("place").agg(*moments).collect()
        )
    ]


def fit_scales(
    train: DataFrame, columns: Sequence[str], known_rows: int | None = None
) -> list[ScalingParams]:
    """Fit median imputation and standard scaling. Columns with no values are skipped; constant ones are scaled by 1.

    A single scan collects each column's value counts, which give its median and range. These are used to rescale the
    values to [-1, 1], where they can be summed exactly, so the result does not depend on the partitioning.
    """
    if not columns:
        return []
    values = F.expr(
        f"array({', '.join(f'double({finite_sql(name)})' for name in columns)})"
    )
    counts = materialize(
        train.select(F.posexplode(values).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    scales = _fit_scaling_from_counts(counts, columns, known_rows)
    release(counts)
    return scales


def standardize(df: DataFrame, train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute and scale the columns using statistics from ``train``. A column with no training values becomes null."""
    scaled_exprs = {
        scale.column: scale.scaled_sql() for scale in fit_scales(train, columns)
    }
    return with_sql_columns(
        df, {name: scaled_exprs.get(name, "double(NULL)") for name in columns}
    )


@dataclass(frozen=True)
class CategoryEncoding:
    """A categorical feature's fill value (the training mode), and the offset and size of its one-hot slot range."""

    column: str
    fill: str
    first_slot: int
    size: int


def _category_key(column: Column, value: Column) -> Column:
    return F.concat(column, F.lit("="), value)


@dataclass(frozen=True)
class Vocabulary:
    """One one-hot slot per distinct training value. Slots are kept in a DataFrame to support any cardinality."""

    categories: list[CategoryEncoding]
    slots: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Assign slots column by column, in sorted value order. Columns with no values are skipped."""
        empty_vocabulary = cls([], create_empty_df(train.sparkSession, _SLOT_SCHEMA))
        if not columns:
            return empty_vocabulary
        counts = materialize(value_counts(train, columns))
        per_column = counts.groupBy("column_name").agg(mode_from_counts(), F.count("*"))
        column_stats = {name: (fill, size) for name, fill, size in per_column.collect()}
        categories, n_slots = [], 0
        for column in filter(column_stats.__contains__, columns):
            fill, size = column_stats[column]
            categories.append(CategoryEncoding(column, fill, n_slots, size))
            n_slots += size
        if not categories:
            return empty_vocabulary
        indexed = ordinal_rank(
            counts, ["column_name"], ["value"], "number", known_rows=n_slots
        )
        key = _category_key(F.col("column_name"), F.col("value"))
        slots = materialize(
            indexed.select(
                key.alias("_entry"), (F.col("number") - 1).cast("int").alias("number")
            )
        )
        release(counts)
        return cls(categories, slots)

    @property
    def size(self) -> int:
        return sum(category.size for category in self.categories)

    def save_slots(self, folder: str) -> None:
        self.slots.write.parquet(join_path(folder, "slots"))

    @staticmethod
    def load_slots(spark: SparkSession, folder: str) -> DataFrame:
        return spark.read.schema(_SLOT_SCHEMA).parquet(join_path(folder, "slots"))

    def listing(self) -> DataFrame:
        """Return each slot's global index (``slot_no``), source column (``feature``) and value (``category``)."""
        offsets = [
            {"feature": encoding.column, "first_slot": encoding.first_slot}
            for encoding in self.categories
        ]
        exploded_offsets = F.inline(
            nested_literal(offsets, "array<struct<feature: string, first_slot: int>>")
        )
        prefix = _category_key(F.col("feature"), F.lit(""))
        category = F.substr("_entry", F.length(prefix) + 1).alias("category")
        matched = self.slots.select("*", exploded_offsets).filter(
            F.startswith("_entry", prefix)
        )
        return matched.select(
            (F.col("first_slot") + F.col("number")).alias("slot_no"),
            "feature",
            category,
        )

    @cached_property
    def _inlined(self) -> dict[str, Column]:
        """A map literal from category key to category index for each low-cardinality column."""
        prefixes = {
            enc.column: f"{enc.column}="
            for enc in self.categories
            if enc.size <= _MAX_INLINED_SLOTS
        }
        if not prefixes:
            return {}
        slots = self.slots.filter(
            any_of(map(F.col("_entry").startswith, prefixes.values()))
        ).collect()
        return {
            column: nested_literal(
                dict(slot for slot in slots if slot[0].startswith(prefix)),
                "map<string, int>",
            )
            for column, prefix in prefixes.items()
        }

    def with_numbers(self, df: DataFrame, output_names: Mapping[str, str]) -> DataFrame:
        """Add each column's category index as ``output_names[column]``; null for unseen values.

        Only high-cardinality columns require a join.
        """
        for enc in self.categories:
            name = output_names[enc.column]
            key = _category_key(
                F.lit(enc.column), F.coalesce(enc.column, F.lit(enc.fill))
            )
            if enc.column in self._inlined:
                df = df.withColumn(
                    name, F.try_element_at(self._inlined[enc.column], key)
                )
            else:
                lookup_df = self.slots.withColumnRenamed("number", name)
                df = join_null_safe(
                    df.withColumn("_entry", key), lookup_df, ["_entry"]
                ).drop("_entry")
        return df

    def with_one_hots(self, df: DataFrame, indices: Mapping[str, Column]) -> DataFrame:
        """Add a one-hot vector for each output name and category index in ``indices``. Unseen values give all zeros."""
        if not indices:
            return df
        input_cols = [f"_index{i}" for i in range(len(indices))]
        # Cardinality metadata lets the encoder skip scanning the rows. It drops the last index, used for unseen values.
        index_cols = [
            F.coalesce(index, F.lit(size)).alias(
                name, metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            )
            for name, index, size in zip(
                input_cols, indices.values(), (enc.size for enc in self.categories)
            )
        ]
        indexed = df.select("*", *index_cols)
        return (
            OneHotEncoder(inputCols=input_cols, outputCols=list(indices))
            .fit(indexed)
            .transform(indexed)
            .drop(*input_cols)
        )


def one_hot_slots(
    df: DataFrame, train: DataFrame, slot_names: Mapping[str, str]
) -> DataFrame:
    """Add the index of the active one-hot slot for each string column, and the total slot count as ``n_slots``.

    Nulls are imputed with the training mode; unseen values get a null slot.
    """
    vocabulary = Vocabulary.fit(train, list(slot_names))
    slots = {name: F.lit(None).cast("int") for name in slot_names.values()}
    for category in vocabulary.categories:
        slots[slot_names[category.column]] = (
            F.col(slot_names[category.column]) + category.first_slot
        )
    return vocabulary.with_numbers(df, slot_names).select(
        *df.columns,
        *[slot.alias(name) for name, slot in slots.items()],
        F.lit(vocabulary.size).alias("n_slots"),
    )


@dataclass(frozen=True)
class FeatureSpace:
    """Encodes rows as feature vectors: the scaled numeric features followed by the one-hot categorical features."""

    scales: list[ScalingParams]
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        known_rows: int | None = None,
    ) -> "FeatureSpace":
        """Fit imputation values, scaling and category encodings on the training rows."""
        fit_funcs = [
            partial(fit_scales, train, numeric, known_rows),
            partial(Vocabulary.fit, train, categorical),
        ]
        return cls(*map_concurrently(train.sparkSession, lambda fit: fit(), fit_funcs))

    def save(self, folder: str) -> None:
        """Save the fitted parameters to a new folder."""
        slots = self.vocabulary.slots
        categories = self.vocabulary.categories
        self.vocabulary.save_slots(folder)
        params = {
            "scales": list(map(asdict, self.scales)),
            "categories": list(map(asdict, categories)),
        }
        publish_text(
            slots.sparkSession, join_path(folder, "features.json"), json.dumps(params)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureSpace":
        """Load a feature space written by ``save``."""
        params = json.loads(read_text(spark, join_path(folder, "features.json")))
        slots = Vocabulary.load_slots(spark, folder)
        categories = [CategoryEncoding(**category) for category in params["categories"]]
        return cls(
            [ScalingParams(**scale) for scale in params["scales"]],
            Vocabulary(categories, slots),
        )

    @property
    def widths(self) -> dict[str, int]:
        """The number of vector dimensions for each source column, in vector order."""
        categorical = {
            category.column: category.size for category in self.vocabulary.categories
        }
        return {scale.column: 1 for scale in self.scales} | categorical

    @property
    def size(self) -> int:
        """The length of the feature vector."""
        return len(self.scales) + self.vocabulary.size

    def with_values(self, df: DataFrame) -> DataFrame:
        """Add ``values``, a compact encoding of the vector: the scaled numeric features, then the category indices.

        An unseen value gets the index one past its column's last category.
        """
        index_names = {
            category.column: f"_number_of_{category.column}"
            for category in self.vocabulary.categories
        }
        index_exprs = [
            f"coalesce({quoted(index_names[enc.column])}, {enc.size})"
            for enc in self.vocabulary.categories
        ]
        values_sql = ", ".join(
            [*(scale.scaled_sql() for scale in self.scales), *index_exprs]
        )
        indexed = self.vocabulary.with_numbers(df, index_names)
        return indexed.withColumn(
            "values", F.expr(f"CAST(array({values_sql}) AS array<double>)")
        ).drop(*index_names.values())

    def entries(self) -> Column:
        """Return the vector's potentially non-zero ``(index, value)`` entries, for training rows with ``values``."""
        n_numeric = len(self.scales)
        entries = [f"{i}, values[{i}]" for i in range(n_numeric)] + [
            f"int(values[{i}]) + {n_numeric + category.first_slot}, 1D"
            for i, category in enumerate(self.vocabulary.categories, n_numeric)
        ]
        return F.array(*[F.expr(f"struct({entry})") for entry in entries])

    def expand(self, df: DataFrame) -> DataFrame:
        """Replace ``values`` with the MLlib vector ``features``, which is sparse when that is more compact."""
        indices = {
            f"_one_hot{i}": F.get("values", i)
            for i in range(len(self.scales), len(self.widths))
        }
        one_hot_cols = list(indices)
        scaled = array_to_vector(F.slice("values", 1, len(self.scales)))
        encoded = df.select(
            "*",
            scaled.alias(
                "_scaled", metadata={"ml_attr": {"num_attrs": len(self.scales)}}
            ),
        )
        encoded = self.vocabulary.with_one_hots(encoded, indices)
        assembler = VectorAssembler(
            inputCols=["_scaled", *one_hot_cols] if self.scales else one_hot_cols,
            outputCol="features",
        )
        features = F.col("features").alias(
            "features", metadata={"ml_attr": {"num_attrs": self.size}}
        )
        return assembler.transform(encoded).select(
            *[name for name in df.columns if name != "values"], features
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add each row's feature vector as ``features``. The feature space must not be empty."""
        return self.expand(self.with_values(df))
