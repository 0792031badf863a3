"""Reproducible train/test splits and cross-validation folds. ``key`` always names a column of unique row ids."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.draws import DEFAULT_SEED, uniform, uniform_index
from evenkeel.functions.quoting import column
from evenkeel.operators.ordering import BAND, uniform_band
from evenkeel.operators.skew import skew_aware_left_join

TRAIN = "train"
TEST = "test"
SPLIT_NAMES = (TRAIN, TEST)
TRAIN_SHARE = 0.8
FOLDS = 5


class Splits(NamedTuple):
    """Train and test DataFrames with the same columns."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Splits":
        """Separate a DataFrame into train and test sets by its ``split`` column."""
        return cls(
            *[df.filter(F.col("split") == name).drop("split") for name in SPLIT_NAMES]
        )

    def together(self) -> DataFrame:
        """Union both sets, keeping duplicates and adding a leading ``split`` column."""
        train, test = (
            df.select(F.lit(name).alias("split"), "*")
            for name, df in zip(SPLIT_NAMES, self)
        )
        return train.unionByName(test)


def _split_name(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(TEST)


def _validate_train_share(train_share: float) -> None:
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}.")


def random_split(
    df: DataFrame, key: str, train_share: float = TRAIN_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column: 'train' with probability ``train_share``, otherwise 'test'. Requires no shuffle."""
    _validate_train_share(train_share)
    return df.withColumn(
        "split", _split_name(uniform("split", column(key), seed=seed) < train_share)
    )


def stratified_split(
    df: DataFrame,
    key: str,
    target: str,
    classes: Sequence[Any],
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Filter to ``classes`` and split each class at ``train_share``, up to sampling error.

    Each row is assigned independently, so a single pass splits all classes.
    """
    return random_split(
        df.filter(column(target).isin(*classes)), key, train_share, seed
    )


def exact_stratified_split(
    df: DataFrame,
    key: str,
    target: str,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column that splits every class, including null, at ``train_share`` to the nearest row.

    Within each class, the rows with the lowest random values go to train. To avoid a full sort, a histogram of those
    values locates the narrow band containing the class's first test row. Only that band is ranked to find the cutoff,
    and every row is then compared with its class's cutoff.
    """
    _validate_train_share(train_share)
    random_value = uniform("split", column(key), seed=seed)
    banded = df.withColumns(
        {
            # Wrap the class in a struct to make the join null-safe.
            "_class": F.struct(column(target).alias("name")),
            "_place": F.struct(random_value.alias("draw"), column(key).alias("key")),
            BAND: uniform_band(random_value, df.count()),
        }
    )
    cutoffs = _find_split_cutoffs(banded.select("_class", BAND, "_place"), train_share)
    joined = skew_aware_left_join(banded, cutoffs, ["_class"], row_key=column(key))
    is_train = F.col("_first_test").isNull() | (F.col("_place") < F.col("_first_test"))
    return joined.select(*map(column, df.columns), _split_name(is_train).alias("split"))


def _find_split_cutoffs(banded: DataFrame, train_share: float) -> DataFrame:
    """Return the sort key of the first test row for each class that has test rows."""
    class_window = Window.partitionBy("_class")
    class_size = F.sum("band_rows").over(class_window)
    rows_before = F.sum("band_rows").over(class_window.orderBy(BAND)) - F.col(
        "band_rows"
    )
    cutoff_bands = (
        banded.groupBy("_class", BAND)
        .agg(F.count("*").alias("band_rows"))
        .withColumn("train_rows", F.floor(class_size * train_share + 0.5) - rows_before)
        .filter(F.col("train_rows").between(0, F.col("band_rows") - 1))
    )
    return (
        skew_aware_left_join(
            banded, cutoff_bands, ["_class", BAND], row_key=F.col("_place")
        )
        .filter(F.col("train_rows").isNotNull())
        .withColumn("row_no", F.row_number().over(class_window.orderBy("_place")))
        .filter(F.col("row_no") == F.col("train_rows") + 1)
        .select("_class", F.col("_place").alias("_first_test"))
    )


def fold_index(key: Column, n_folds: int = FOLDS, seed: int = DEFAULT_SEED) -> Column:
    """Return the fold that ``with_folds`` assigns to rows with this key."""
    return uniform_index(n_folds, "fold", key, seed=seed)


def with_folds(
    df: DataFrame, key: str, n_folds: int = FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``fold`` column, uniformly distributed from 0 to ``n_folds - 1``. Requires no shuffle."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}.")
    return df.withColumn("fold", fold_index(column(key), n_folds, seed))
