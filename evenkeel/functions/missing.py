"""Missing-value detection for nulls, sentinel strings and non-finite numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from evenkeel.functions.quoting import quote_identifier, text_literal

SENTINEL = "?"


def _missing_predicate_sql(field: StructField, sentinel: str) -> str:
    quoted_name = quote_identifier(field.name)
    if isinstance(field.dataType, StringType):
        return f"{quoted_name} IS NULL OR {quoted_name} = {text_literal(sentinel)}"
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return f"{quoted_name} IS NULL OR isnan({quoted_name}) OR abs({quoted_name}) = double('Infinity')"
    return f"{quoted_name} IS NULL"


def is_missing(field: StructField, sentinel: str = SENTINEL) -> Column:
    """Return true where the field's value is missing. Strings must match the sentinel exactly, without trimming."""
    return F.expr(_missing_predicate_sql(field, sentinel))


def null_if_missing(field: StructField, sentinel: str = SENTINEL) -> Column:
    """Replace the field's missing values with null."""
    return F.expr(
        f"IF({_missing_predicate_sql(field, sentinel)}, NULL, {quote_identifier(field.name)})"
    )
