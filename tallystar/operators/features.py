"""Feature preprocessing: train/test split, imputation, label encoding, scaling and feature assembly."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, coalesce, col, lit, pmod, when

from tallystar.functions.names import column, columns, quote_names, string_array_literal
from tallystar.functions.numbers import seeded_uniform
from tallystar.operators.cleaning import fill_missing
from tallystar.operators.columns import columns_of_type
from tallystar.operators.filters import filter_nulls, add_binary_label
from tallystar.operators.ordering import top_k
from tallystar.operators.profile import distinct_values, value_counts
from tallystar.operators.sequence import add_row_numbers
from tallystar.operators.skew import lookup_join
from tallystar.scratch import materialize
from tallystar.session import run_in_parallel
from tallystar.sources.files import FileSystem

# Columns with up to this many labels are encoded with an inline expression; higher cardinalities use a join.
MAX_INLINE_LABELS = 512

# A column's minimum and maximum, or ``None`` if it has no values.
Range = Sequence[float] | None


def train_test_split(df: DataFrame, key: str, test_size: float, seed: int) -> DataFrame:
    """Add a ``split`` column of ``train`` or ``test``, based on a hash of the key.

    Assignments are stable under repartitioning and as the table grows. The test fraction is approximate.
    """
    if not 0 <= test_size <= 1:
        raise ValueError(f"test_size must be a share between 0 and 1, got {test_size}")
    return add_binary_label(
        df, "split", seeded_uniform(key, seed) < test_size, "test", "train"
    )


def training_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return split_df.filter(col("split") == "train")


def held_out_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the test set."""
    return split_df.filter(col("split") == "test")


@dataclass(frozen=True)
class LabelVocabulary:
    """A string column's cardinality, mode (the lowest value on a tie), and labels in encoding order.

    ``values`` is a list or, for high-cardinality columns, a DataFrame of ``value`` and ``code``.
    """

    size: int
    mode: str | None
    values: list[str] | DataFrame


def learn_labels(df: DataFrame, names: Sequence[str]) -> dict[str, LabelVocabulary]:
    """Build each string column's vocabulary in code-point order. Low-cardinality columns share a single scan."""
    if not names:
        return {}
    counts = filter_nulls(value_counts(df, names), "value")
    top_values = top_k(
        counts, "frequency", MAX_INLINE_LABELS + 1, ties="value", by="column_name"
    ).collect()

    def build_vocabulary(name: str) -> LabelVocabulary:
        values_by_rank = {
            row["rank"]: row.value for row in top_values if row.column_name == name
        }
        if len(values_by_rank) <= MAX_INLINE_LABELS:
            return LabelVocabulary(
                len(values_by_rank),
                values_by_rank.get(1),
                sorted(values_by_rank.values()),
            )
        distinct_labels = filter_nulls(distinct_values(df, name), "value").select(
            "value"
        )
        codes = materialize(add_row_numbers(distinct_labels, "value", "code", start=0))
        return LabelVocabulary(codes.count(), values_by_rank[1], codes)

    return {name: build_vocabulary(name) for name in names}


def label_encode(
    df: DataFrame, vocabularies: Mapping[str, LabelVocabulary]
) -> DataFrame:
    """Encode each column's k labels as 0 to k - 1. Unseen values map to k, and nulls stay null."""
    encoded = df
    codes = {}
    for index, (name, vocab) in enumerate(vocabularies.items()):
        value = column(name)
        if isinstance(vocab.values, list):
            # array_position is 1-based and returns 0 for an unseen value, which therefore wraps around to k.
            code = pmod(
                array_position(string_array_literal(vocab.values), value) - 1,
                vocab.size + 1,
            )
        else:
            encoded = lookup_join(
                encoded,
                vocab.values.toDF(name, f"_code_{index}"),
                name,
                "left",
                origin=df,
            )
            code = when(value.isNotNull(), coalesce(f"_code_{index}", lit(vocab.size)))
        codes[name] = code.cast("int")
    return encoded.withColumns(codes).selectExpr(*quote_names(df.columns))


def means_and_ranges(
    df: DataFrame, names: Sequence[str]
) -> dict[str, tuple[float | None, Range]]:
    """Compute the mean and the min/max range of each numeric column."""
    agg_exprs = [
        f"array(avg(double({name})), min({name}), max({name}))"
        for name in quote_names(names)
    ]
    stats = df.selectExpr(*agg_exprs).first() if names else ()
    return {
        name: (mean, None if mean is None else value_range)
        for name, (mean, *value_range) in zip(names, stats)
    }


def minmax_scale(df: DataFrame, ranges: Mapping[str, Range]) -> DataFrame:
    """Scale each column's range to [0, 1] without clipping. A zero width is treated as 1; a missing range gives 0."""

    def scale_column(name: str, value_range: Range) -> Column:
        if value_range is None:
            return lit(0.0)
        low, high = value_range
        return (column(name) - float(low)) / float(high - low or 1)

    return df.withColumns(
        {name: scale_column(name, value_range) for name, value_range in ranges.items()}
    )


def assemble_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the given numeric columns with a single ``features`` array of doubles."""
    return df.withColumn("features", array(*columns(names)).cast("array<double>")).drop(
        *names
    )


@dataclass(frozen=True)
class Preparation:
    """Imputation, encoding and scaling parameters for each feature, fitted on the training set."""

    features: Sequence[str]
    fills: Mapping[str, object]
    labels: Mapping[str, LabelVocabulary]
    ranges: Mapping[str, Range]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Preparation":
        """Fit scaling ranges, mean imputation for numbers, and mode imputation and sorted label codes for strings."""
        string_cols = [
            name for name in columns_of_type(train_df, "string") if name in features
        ]
        numeric_cols = [name for name in features if name not in string_cols]
        jobs = [
            partial(means_and_ranges, train_df, numeric_cols),
            partial(learn_labels, train_df, string_cols),
        ]
        stats, vocabularies = run_in_parallel(train_df.sparkSession, jobs)
        # Imputed values lie within the observed range, so imputation does not widen it.
        stats |= {
            name: (vocab.mode, [0, vocab.size - 1] if vocab.size else None)
            for name, vocab in vocabularies.items()
        }
        fill_values, ranges = (
            {name: stats[name][index] for name in features} for index in (0, 1)
        )
        return cls(list(features), fill_values, vocabularies, ranges)

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute, encode and scale the feature columns, replacing them with the ``features`` array."""
        encoded = label_encode(fill_missing(df, self.fills), self.labels)
        return assemble_features(minmax_scale(encoded, self.ranges), self.features)

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the fitted parameters. The directory must not already contain a saved ``Preparation``."""
        vocabularies = {name: dict(vars(vocab)) for name, vocab in self.labels.items()}
        for index, vocab in enumerate(vocabularies.values()):
            if isinstance(vocab["values"], DataFrame):
                vocab.pop("values").write.parquet(f"{directory}/labels-{index}")
        FileSystem(spark, directory).write_text(
            f"{directory}/preparation.json",
            json.dumps({**vars(self), "labels": vocabularies}),
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Preparation":
        """Load a ``Preparation`` written by ``save``."""
        params = json.loads(
            FileSystem(spark, directory).read_text(f"{directory}/preparation.json")
        )
        vocabularies = params.pop("labels")
        for index, vocab in enumerate(vocabularies.values()):
            if "values" not in vocab:
                vocab["values"] = spark.read.parquet(f"{directory}/labels-{index}")
        return cls(
            labels={
                name: LabelVocabulary(**vocab) for name, vocab in vocabularies.items()
            },
            **params,
        )
