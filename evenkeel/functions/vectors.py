"""Feature vectors and class probabilities, as arrays of doubles or as MLlib vectors."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.quoting import column

DEFAULT_THRESHOLD = 0.5


def dense_array(width: Column, slots: Column, values: Column) -> Column:
    """Expand a sparse vector, whose ``slots`` ascend from 0, to ``width`` doubles.

    Each listed value is appended to the run of zeros before it, so the work follows the listed slots, not the width.
    """

    def zeros(after: Column, before: Column) -> Column:
        return F.array_repeat(F.lit(0.0), before - F.coalesce(after + 1, F.lit(0)))

    runs = F.transform(
        slots,
        lambda slot, i: F.array_append(zeros(F.get(slots, i - 1), slot), values[i]),
    )
    return F.flatten(F.array_append(runs, zeros(F.array_max(slots), width)))


def as_array(frame: DataFrame, name: str) -> Column:
    """The named vector or array column as an array of doubles."""
    if isinstance(frame.schema[name].dataType, VectorUDT):
        return vector_to_array(column(name))
    return column(name).cast("array<double>")


def as_vector(frame: DataFrame, name: str) -> Column:
    """The named vector or array column as an MLlib vector."""
    if isinstance(frame.schema[name].dataType, VectorUDT):
        return column(name)
    return array_to_vector(column(name))


def with_feature_width(frame: DataFrame, width: int) -> DataFrame:
    """Note the length of ``features`` in the schema, as MLlib does, so that no job need find it out."""
    return frame.withMetadata("features", {"ml_attr": {"num_attrs": width}})


def feature_width(frame: DataFrame) -> int:
    """The length of ``features`` as the schema notes it, or else as the first row has it."""
    noted = frame.schema["features"].metadata.get("ml_attr", {}).get("num_attrs")
    return noted or frame.select(F.size(as_array(frame, "features"))).first()[0]


def interpolate(start: Column, end: Column, gap: Column) -> Column:
    """The point that lies the share ``gap`` of the way from ``start`` to ``end``."""
    return F.zip_with(start, end, lambda a, b: a + gap * (b - a))


def positive_probability(probabilities: Column) -> Column:
    """The probability of class 1 from an array of class probabilities, or null where scoring failed."""
    score = F.get(probabilities, 1)
    return F.when(score.between(0.0, 1.0), score)


def predicted_label(
    score: Column, threshold: Column | float = DEFAULT_THRESHOLD
) -> Column:
    """1 where the score is strictly above the threshold, else 0."""
    return (score > threshold).cast("bigint")
