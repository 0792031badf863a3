"""Infer a column's modelling role from its data type."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

NUMERIC = "numeric"
CATEGORICAL = "categorical"


class Roles(NamedTuple):
    """Feature names grouped by role, in input order."""

    numeric: list[str]
    categorical: list[str]


def role_of(field: StructField) -> str:
    """Classify a field as numeric or categorical (string or boolean). Raise ``TypeError`` for any other type."""
    if isinstance(field.dataType, NumericType):
        return NUMERIC
    if isinstance(field.dataType, (StringType, BooleanType)):
        return CATEGORICAL
    raise TypeError(
        f"Column {field.name!r} has type {field.dataType.simpleString()}, which cannot be a feature."
    )


def feature_roles(df: DataFrame, features: Sequence[str]) -> Roles:
    """Split ``features`` into numeric and categorical columns."""
    roles = {name: role_of(df.schema[name]) for name in features}
    return Roles(
        numeric=[name for name in features if roles[name] == NUMERIC],
        categorical=[name for name in features if roles[name] == CATEGORICAL],
    )
