"""Category indexing with distributed vocabularies, which support columns of any cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.quoting import column, quote_identifier
from evenkeel.operators.encode import first_validation_error
from evenkeel.operators.ordering import with_range_bands, with_rank
from evenkeel.operators.roles import feature_roles
from evenkeel.operators.skew import BROADCAST_BYTES, find_hot_keys, salted_join
from evenkeel.runtime import materialize, create_small_df

# Overhead per vocabulary row, excluding the category string.
ENTRY_BYTES = 48


def _unpivot_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[column(name).cast("string") for name in columns]).unpivot(
        [], None, "column_name", "category"
    )


def rank_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's values from 0 by descending frequency, breaking ties in code point order.

    Supports any cardinality. Returns ``column_name``, ``category``, ``n_rows`` and ``category_index``.
    """
    order = [F.desc("n_rows"), F.asc("category")]
    counts = (
        _unpivot_categories(df, columns)
        .dropna()
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n_rows"))
    )
    ranked = with_rank(
        materialize(with_range_bands(counts, ["column_name"], order)),
        ["column_name"],
        order,
    )
    return ranked.select(
        *counts.columns, F.col("rank").cast("int").alias("category_index")
    )


@dataclass(frozen=True)
class Vocabulary:
    """Materialized category ``ranks``, with each column's cardinality and estimated vocabulary size in bytes."""

    ranks: DataFrame
    sizes: Mapping[str, int]
    n_bytes: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Build the vocabulary of ``columns`` from all rows of ``df``."""
        ranks = materialize(rank_categories(df, columns))
        totals = ranks.groupBy("column_name").agg(
            F.count("*"), F.sum(F.octet_length("category") + ENTRY_BYTES)
        )
        sizes = dict.fromkeys(columns, 0)
        n_bytes = dict.fromkeys(columns, 0)
        for name, cardinality, size_bytes in totals.collect():
            sizes[name], n_bytes[name] = cardinality, size_bytes
        return cls(ranks, sizes, n_bytes)

    def indexed(self, df: DataFrame, row_key: Column) -> DataFrame:
        """Add ``<column>_index`` for each column, null for unseen values. Large vocabularies use a salted join."""
        indexed = df
        for name, n_bytes in self.n_bytes.items():
            lookup = self.ranks.filter(F.col("column_name") == name).select(
                F.col("category").cast(df.schema[name].dataType).alias(name),
                F.col("category_index").alias(f"{name}_index"),
            )
            if n_bytes <= BROADCAST_BYTES:
                indexed = indexed.join(F.broadcast(lookup), name, "left")
            else:
                indexed = salted_join(
                    indexed, lookup, find_hot_keys(df, [name]), row_key
                )
        return indexed

    def index(self, name: str) -> Column:
        """Return the index column that ``indexed`` adds for ``name``."""
        return column(f"{name}_index")

    def refusal(self, required: Sequence[str]) -> Column:
        """Return an ``indexed`` row's validation error (a null in ``required`` or an unseen value), null if valid."""
        return first_validation_error(
            required,
            {
                name: f"{quote_identifier(f'{name}_index')} IS NOT NULL"
                for name in self.sizes
            },
        )

    def first_slots(self, columns: Sequence[str]) -> list[int]:
        """Return each column's one-hot offset, followed by the total width. Each column's last category is dropped."""
        return list(
            accumulate((max(self.sizes[name] - 1, 0) for name in columns), initial=0)
        )

    def hot_slots(self, columns: Sequence[str]) -> Column:
        """Return the non-zero one-hot slots of an ``indexed`` row, in ascending order."""
        offsets = zip(columns, self.first_slots(columns))
        slots = [
            F.when(self.index(name) < self.sizes[name] - 1, self.index(name) + start)
            for name, start in offsets
        ]
        return F.array_compact(F.array(*slots))


def describe_feature_slots(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per feature vector ``slot``, with its ``column_name`` and its ``category`` or training range."""
    numeric, categorical = feature_roles(train, features)
    schema = "slot int, column_name string, category string, train_min double, train_max double"
    numeric_slots = [
        (slot, name, None, *bounds)
        for slot, (name, bounds) in enumerate(_numeric_ranges(train, numeric).items())
    ]
    slot_dfs = [create_small_df(train.sparkSession, numeric_slots, schema)]
    if categorical:
        vocabulary = Vocabulary.fit(train, categorical)
        offsets = F.lit(
            [len(numeric) + start for start in vocabulary.first_slots(categorical)]
        )
        column_pos = F.array_position(F.lit(categorical), F.col("column_name")).cast(
            "int"
        )
        slots = vocabulary.ranks.withColumn(
            "slot", offsets[column_pos - 1] + F.col("category_index")
        )
        one_hot_slots = slots.filter(F.col("slot") < offsets[column_pos])
        slot_dfs.append(
            one_hot_slots.selectExpr("slot", "column_name", "category", "NULL", "NULL")
        )
    return reduce(DataFrame.union, slot_dfs)


def novelty_report(
    train: DataFrame, test: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count the nulls, rows with a novel value and distinct novel values for each feature in ``test``.

    A value is novel if it is a category unseen in ``train`` or a number outside the training range.
    """
    numeric, categorical = feature_roles(train, features)
    # Weight test values 1 and train values 0, so a minimum of 0 identifies known values without a join.
    placeholder_rows = [(name, None, 0) for name in features]
    value_dfs = [
        create_small_df(
            test.sparkSession,
            placeholder_rows,
            "column_name string, category string, n int",
        )
    ]
    if categorical:
        value_dfs.append(
            _unpivot_categories(train, categorical).dropna().withColumn("n", F.lit(0))
        )
        value_dfs.append(
            _unpivot_categories(test, categorical).withColumn("n", F.lit(1))
        )
    if numeric:
        out_of_range = [
            F.when(
                ~column(name).cast("double").between(low, high).eqNullSafe(True),
                F.struct(
                    F.lit(name).alias("column_name"),
                    column(name).cast("string").alias("category"),
                ),
            )
            for name, (low, high) in _numeric_ranges(train, numeric).items()
        ]
        value_dfs.append(
            test.select(F.inline(F.array_compact(F.array(*out_of_range))), F.lit(1))
        )
    by_value = reduce(DataFrame.union, value_dfs).groupBy("column_name", "category")
    value_counts = by_value.agg(
        F.sum("n").alias("n_rows"), (F.min("n") == 0).alias("is_known")
    )
    unmatched = value_counts.filter("NOT is_known OR category IS NULL")
    return unmatched.groupBy("column_name").agg(
        F.expr("sum(IF(category IS NULL, n_rows, 0)) AS n_null"),
        F.expr("sum(IF(category IS NULL, 0, n_rows)) AS n_novel_rows"),
        F.count("category").alias("n_novel_values"),
    )


def _numeric_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[float | None]]:
    bounds = [
        F.array(F.min(column(name)), F.max(column(name))).cast("array<double>")
        for name in columns
    ]
    return dict(zip(columns, df.agg(*bounds).first())) if columns else {}
