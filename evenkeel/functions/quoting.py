"""Safe quoting of identifiers and literals for SQL expressions."""

import json
import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quote_identifier(name))


def text_literal(value: str) -> str:
    """Format a string as a SQL literal. Hex encoding needs no escaping, regardless of the session's parser settings."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def number_literal(value: float) -> str:
    """Format a finite number as a SQL double literal with full precision."""
    if not math.isfinite(value):
        raise ValueError(
            f"Found {value} where a finite number is needed; blank such cells as missing first."
        )
    return f"({float(value)!r}D)"


def array_literal(values: Sequence[Any], element_type: str) -> str:
    """Format JSON-serializable values as a SQL array that Spark treats as a single constant, regardless of length."""
    return f"from_json({text_literal(json.dumps(values))}, 'array<{element_type}>')"
