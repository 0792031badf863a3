"""Encode a table of numeric and categorical columns as labelled feature vectors.

A vector holds the numeric features, min-max scaled on the training rows, followed by one one-hot block per
categorical feature. The layout matches an MLlib pipeline of ``StringIndexer``, ``OneHotEncoder``, ``MinMaxScaler`` and
``VectorAssembler``. Unlike that pipeline, the encoder is fitted in one pass, accepts single-valued columns, and
reports which rows it cannot encode and why instead of failing on the first invalid row.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.quoting import (
    array_literal,
    number_literal,
    quote_identifier,
    text_literal,
)
from evenkeel.operators.roles import Roles, feature_roles
from evenkeel.operators.stage import PersistableStage, declare_param
from evenkeel.runtime import collect_bounded

# Vectors are dense, so this bounds their size. ``operators.vocabulary`` indexes any number of categories.
MAX_CATEGORIES = 100_000
SMALL_VOCABULARY_SIZE = 16
NULL_VALUE = "null_value"
UNSEEN_CATEGORY = "unseen_category"


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows that have a null in any of ``columns``."""
    return df.filter(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
    )


def first_validation_error(
    required_cols: Sequence[str], category_checks: Mapping[str, str]
) -> Column:
    """Return the ``reason`` and ``column_name`` of the first failed check: null checks, then SQL category checks."""
    checks = [
        (f"{quote_identifier(name)} IS NULL", NULL_VALUE, name)
        for name in required_cols
    ]
    checks += [
        (f"NOT ({condition})", UNSEEN_CATEGORY, name)
        for name, condition in category_checks.items()
    ]
    cases = " ".join(
        f"WHEN {condition} THEN {i}" for i, (condition, _, _) in enumerate(checks)
    )
    errors = [{"reason": reason, "column_name": name} for _, reason, name in checks]
    error_type = "struct<reason: string, column_name: string>"
    return F.expr(
        f"get({array_literal(errors, error_type)}, CASE {cases} WHEN true THEN -1 END)"
    )


class TableEncoderModel(PersistableStage, Model):
    """A fitted encoder. All operations are stateless and row-wise, so it also supports streaming DataFrames.

    ``transform`` adds ``features``, and ``label`` if the target is present, and fails on a row that it cannot encode.
    Use ``accepted`` and ``refused`` to split valid and invalid rows beforehand.
    """

    bounds = declare_param(
        "bounds", "[minimum, maximum] of each numeric feature, in vector order"
    )
    vocabularies = declare_param(
        "vocabularies",
        "values of each categorical feature, commonest first, in vector order",
    )
    classes = declare_param("classes", "values of the target, in label order")
    targetCol = declare_param("targetCol", "column to turn into the label, if any")
    keepUnknown = declare_param(
        "keepUnknown",
        "give every value a slot, and encode null and unseen values as all zeros",
    )

    def scaled(self) -> dict[str, Column]:
        """Scale each numeric feature to (x - min) / (max - min), unclipped, or 0.5 if it was constant in training."""
        return {
            name: F.expr(self._scaled(name)) for name in self.getOrDefault("bounds")
        }

    def hot_slots(self) -> Column:
        """Return the active one-hot indices in ascending order, relative to the start of the first one-hot block."""
        indices, offset = [], 0
        for name, width in self._block_widths().items():
            index_by_position = array_literal(
                [-1, *range(offset, offset + width), -1], "int"
            )
            indices.append(f"get({index_by_position}, {self._place(name)})")
            offset += width
        return F.array_remove(_typed_array(indices, "int"), -1)

    def width(self) -> int:
        """Return the length of the feature vector."""
        return len(self.getOrDefault("bounds")) + sum(self._block_widths().values())

    def features(self) -> Column:
        """Return the feature vector as an array of doubles."""
        parts = [
            _typed_array(
                [self._scaled(name) for name in self.getOrDefault("bounds")], "double"
            )
        ]
        for name, width in self._block_widths().items():
            # Slice each one-hot block from a constant array, offset so that its single 1 is at the category's index.
            template = f"concat(array_repeat(0D, {width}), array(1D), array_repeat(0D, {width}))"
            parts.append(
                F.expr(f"slice({template}, {width + 2} - {self._place(name)}, {width})")
            )
        return F.concat(*parts)

    def label(self) -> Column:
        """Return the target's 0-based class index."""
        return F.expr(f"{self._place(self.getOrDefault('targetCol'))} - 1L")

    def require_two_classes(self, target: str) -> None:
        """Raise unless the training rows had exactly two classes. ``target`` is the column name shown in the error."""
        if len(classes := self.getOrDefault("classes")) != 2:
            raise ValueError(
                f"The target {target!r} must have two classes in train, but has {classes[:10]}."
            )

    def refusal(self, df: DataFrame) -> Column:
        """Return a row's validation error as a struct of ``reason`` and ``column_name``, or null if it is valid."""
        numeric, categorical = self._required(df)
        return first_validation_error(
            numeric + categorical, {name: self._is_known(name) for name in categorical}
        )

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the rows that can be encoded."""
        return df.filter(self._is_encodable(df))

    def refused(self, df: DataFrame) -> DataFrame:
        """Return the rows that cannot be encoded, with ``reason`` and ``column_name`` added."""
        invalid_df = df.filter(~self._is_encodable(df)).withColumn(
            "_refusal", self.refusal(df)
        )
        return invalid_df.select("*", "_refusal.*").drop("_refusal")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        error = F.raise_error(
            F.concat(F.lit("Cannot encode a row: "), F.to_json(self.refusal(dataset)))
        )
        outputs = {
            "features": array_to_vector(
                F.when(self._is_encodable(dataset), self.features()).otherwise(error)
            )
        }
        if self.getOrDefault("targetCol") in dataset.columns:
            outputs["label"] = self.label()
        return dataset.withColumns(outputs)

    def _block_widths(self) -> dict[str, int]:
        n_dropped = 0 if self.getOrDefault("keepUnknown") else 1
        return {
            name: max(len(values) - n_dropped, 0)
            for name, values in self.getOrDefault("vocabularies").items()
        }

    def _scaled(self, name: str) -> str:
        low, high = self.getOrDefault("bounds")[name]
        if low is None:
            return "double(NULL)"
        if low == high:
            return "0.5D"
        return f"(double({quote_identifier(name)}) - {number_literal(low)}) / {number_literal(high - low)}"

    def _required(self, df: DataFrame) -> Roles:
        """Return the numeric columns that must be non-null and the categorical columns that must hold a known value."""
        categorical = (
            []
            if self.getOrDefault("keepUnknown")
            else list(self.getOrDefault("vocabularies"))
        )
        target = [name for name in df.columns if name == self.getOrDefault("targetCol")]
        return Roles(list(self.getOrDefault("bounds")), categorical + target)

    def _is_encodable(self, df: DataFrame) -> Column:
        numeric, categorical = self._required(df)
        null_checks = [
            f"{quote_identifier(name)} IS NOT NULL" for name in numeric + categorical
        ]
        return F.expr(
            " AND ".join(["true", *null_checks, *map(self._is_known, categorical)])
        )

    def _is_known(self, name: str) -> str:
        """Build a SQL predicate for vocabulary membership. Spark converts a long IN list into a hash set."""
        if len(self._values(name)) <= SMALL_VOCABULARY_SIZE:
            return f"array_contains({self._vocabulary(name)}, string({quote_identifier(name)}))"
        return f"string({quote_identifier(name)}) IN ({', '.join(map(text_literal, self._values(name)))})"

    def _place(self, name: str) -> str:
        """Build SQL for a value's 1-based vocabulary position, or 0 if it is null or unseen.

        Frequent values come first, so the linear search usually ends early.
        """
        return f"int(coalesce(array_position({self._vocabulary(name)}, string({quote_identifier(name)})), 0))"

    def _vocabulary(self, name: str) -> str:
        return array_literal(self._values(name), "string")

    def _values(self, name: str) -> list[str]:
        return self.getOrDefault("vocabularies").get(name, self.getOrDefault("classes"))


def _typed_array(elements: Sequence[str], type_name: str) -> Column:
    return F.expr(f"CAST(array({', '.join(elements)}) AS array<{type_name}>)")


class TableEncoder(PersistableStage, Estimator):
    """Learns numeric ranges and vocabularies from the rows that have no null feature.

    Labels are indexed from 0 by descending frequency, so the minority class of a binary target is label 1 unless
    ``positive`` is set.
    """

    featureCols = declare_param(
        "featureCols", "columns to encode; their types decide their roles"
    )
    targetCol = TableEncoderModel.targetCol
    keepUnknown = TableEncoderModel.keepUnknown
    positive = declare_param(
        "positive", "value of a two-class target, as text, that must become label 1"
    )
    maxCategories = declare_param(
        "maxCategories",
        "most categories, over all columns, that a vector may be given slots for",
    )
    DEFAULTS = {
        "targetCol": None,
        "keepUnknown": False,
        "positive": None,
        "maxCategories": MAX_CATEGORIES,
    }

    def _fit(self, dataset: DataFrame) -> TableEncoderModel:
        features = self.getOrDefault("featureCols")
        target = self.getOrDefault("targetCol")
        numeric, categorical = feature_roles(dataset, features)
        indexed_cols = categorical + ([target] if target else [])
        stats_df = _compute_feature_stats(
            drop_null_rows(dataset, features), numeric, indexed_cols
        )
        rows = collect_bounded(
            stats_df,
            self.getOrDefault("maxCategories") + len(numeric),
            "slots in a feature vector",
        )

        bounds = {name: [None, None] for name in numeric}
        vocabularies: dict[str, list[str]] = {name: [] for name in indexed_cols}
        for row in sorted(rows, key=lambda row: (-row.n_rows, row.category)):
            if row.position < len(numeric):
                bounds[numeric[row.position]] = [row.low, row.high]
            else:
                vocabularies[indexed_cols[row.position - len(numeric)]].append(
                    row.category
                )
        classes = _label_order(
            vocabularies.pop(target, []), self.getOrDefault("positive")
        )
        return self._copyValues(
            TableEncoderModel(bounds=bounds, vocabularies=vocabularies, classes=classes)
        )


def _compute_feature_stats(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Return one row per numeric column with its min and max, and one row per category with its count."""
    value_exprs = [f"'', double({quote_identifier(name)})" for name in numeric]
    value_exprs += [
        f"string({quote_identifier(name)}), double(NULL)" for name in categorical
    ]
    stack_args = ", ".join(
        f"{position}, {expr}" for position, expr in enumerate(value_exprs)
    )
    return (
        df.selectExpr(
            f"stack({len(value_exprs)}, {stack_args}) AS (position, category, number)"
        )
        .filter(F.col("category").isNotNull())
        .groupBy("position", "category")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
        )
    )


def _label_order(by_frequency: list[str], positive: str | None) -> list[str]:
    if positive is None:
        return by_frequency
    if len(by_frequency) != 2 or positive not in by_frequency:
        raise ValueError(
            f"The target must have two classes, one of them {positive!r}, but has {by_frequency[:10]}."
        )
    return sorted(by_frequency, key=lambda value: value == positive)
