"""MLlib binary classifiers configured by family and settings, with deterministic partitioning for reproducible fits."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.draws import DEFAULT_SEED
from evenkeel.functions.quoting import column
from evenkeel.functions.vectors import as_array, as_vector, feature_width
from evenkeel.operators.ordering import BAND, number_rows, with_repeatable_bands
from evenkeel.operators.stage import PersistableStage, declare_param
from evenkeel.runtime import (
    cached,
    run_concurrently,
    materialize,
    reserved_storage,
    create_small_df,
)

Settings = Mapping[str, Any]

FAMILIES = {
    "logistic": LogisticRegression,
    "tree": DecisionTreeClassifier,
    "forest": RandomForestClassifier,
    "boosted": GBTClassifier,
}
# Maps the setting names used in grid tables to MLlib param names.
SETTING_PARAMS = {
    "reg_param": "regParam",
    "elastic_net": "elasticNetParam",
    "threshold": "threshold",
    "max_depth": "maxDepth",
    "max_bins": "maxBins",
    "min_leaf_rows": "minInstancesPerNode",
    "impurity": "impurity",
    "num_trees": "numTrees",
    "feature_subset": "featureSubsetStrategy",
    "subsample_rate": "subsamplingRate",
    "max_iter": "maxIter",
    "step_size": "stepSize",
}

# Hyperparameters for the untuned baselines, the production models and the stacking meta-learner. Unlisted params keep
# MLlib's defaults: no regularization, tolerance 1e-6, gini, 32 bins, at least one row per leaf.
BASELINE_SETTINGS: dict[str, Settings] = {
    "logistic": {"max_iter": 10},
    "tree": {"max_depth": 5},
    "forest": {"max_depth": 5, "num_trees": 20},
}
FINAL_SETTINGS: dict[str, Settings] = {
    "logistic": {"max_iter": 100},
    "tree": {"impurity": "entropy", "max_depth": 15, "max_bins": 128},
    "forest": {
        "num_trees": 50,
        "max_depth": 15,
        "feature_subset": "sqrt",
        "subsample_rate": 0.8,
    },
}
META_SETTINGS: Settings = {"max_iter": 20, "max_depth": 5, "step_size": 0.1}

MAX_PARTITION_ROWS = 500_000
# Each partition sends split statistics for every node of every tree. This overhead dominates in small partitions.
COARSE_PARTITION_ROWS = 200_000
# Above this row count, trees no longer fit in the CPU cache and row order starts to affect performance.
SMALL_DATASET_ROWS = 50_000
# Below this partition count, the loss of parallelism outweighs the savings on split statistics.
SMALL_DATASET_PARTITIONS = 12


def classifier(family: str, settings: Settings, seed: int = DEFAULT_SEED) -> Estimator:
    """Build a seeded MLlib estimator of the given family that reads ``features`` and ``label``."""
    if family not in FAMILIES:
        raise ValueError(
            f"Unknown model family {family!r}; choose from {', '.join(FAMILIES)}."
        )
    params = {SETTING_PARAMS[name]: value for name, value in settings.items()}
    if unsupported := [
        name for name in settings if not hasattr(FAMILIES[family], SETTING_PARAMS[name])
    ]:
        raise ValueError(f"The family {family!r} has no setting {unsupported[0]!r}.")
    if family != "logistic":
        params["seed"] = seed
    if family == "forest":
        # Caching each row's node ID avoids sending the partially built trees to every task at every level.
        params["cacheNodeIds"] = True
    return FAMILIES[family](**params)


def build_classifiers(
    presets: Mapping[str, Settings], seed: int = DEFAULT_SEED
) -> list[Estimator]:
    """Build one estimator per family in ``presets``, preserving order."""
    return [classifier(family, settings, seed) for family, settings in presets.items()]


def with_vectors(df: DataFrame) -> DataFrame:
    """Convert ``features`` to the MLlib vector type that models require."""
    return df.withColumn("features", as_vector(df, "features"))


def _with_compact_vectors(df: DataFrame, width: int) -> DataFrame:
    metadata = {"ml_attr": {"num_attrs": width}}
    dense = df.withColumn(
        "_dense", as_vector(df, "features").alias("_dense", metadata=metadata)
    )
    # The assembler stores each vector in the smaller of its sparse and dense forms.
    return (
        VectorAssembler(inputCols=["_dense"], outputCol="features")
        .transform(dense.drop("features"))
        .drop("_dense")
    )


def _vector_order() -> list[Column]:
    return [F.unwrap_udt("features")[field] for field in ("indices", "values")]


def prepare_scoring_set(df: DataFrame, models: Iterable[Transformer]) -> DataFrame:
    """Convert ``features`` to vectors, like ``with_vectors``, for scoring by ``models``.

    For batch input scored by a random forest, each partition is sorted by feature vector, as in ``training_set``.
    Consecutive rows then traverse mostly the same tree nodes, which saves more than the sort costs. Does not shuffle.
    """
    forests = [
        model for model in models if isinstance(model, RandomForestClassificationModel)
    ]
    if df.isStreaming or not forests:
        return with_vectors(df)
    return _with_compact_vectors(df, forests[0].numFeatures).sortWithinPartitions(
        *_vector_order()
    )


def with_example_ids(examples: DataFrame) -> DataFrame:
    """Return ``examples`` unchanged if they have IDs; otherwise ``features`` and ``label`` with content-based IDs."""
    if "example_id" in examples.columns:
        return examples
    labeled_features = examples.select(
        as_array(examples, "features").alias("features"), "label"
    )
    return materialize(number_rows(labeled_features, "example_id"))


@contextmanager
def training_set(
    examples: DataFrame, coarse: bool = False, ranged: bool = False
) -> Iterator[DataFrame]:
    """Partition examples (``example_id``, ``features``, ``label``) for fitting, and cache them within a ``with`` block.

    MLlib samples by position, so a forest depends on row order. Here partitioning and order are determined only by
    IDs, feature vectors and row count. Above ``SMALL_DATASET_ROWS``, each partition is sorted by feature vector so that
    consecutive rows traverse mostly the same tree nodes. The result is checkpointed, so after an executor failure only
    the lost partitions are reread.

    Every iteration merges a result from each partition, so the partition count grows only with sqrt(n) until
    partitions reach their maximum size. ``coarse`` uses even fewer, which suits fits that are cheap per row or many
    concurrent fits.

    ``ranged`` also range-partitions by feature vector. This materializes one extra copy but speeds up each pass of a
    deep forest. The rows are the same, but a given seed produces different samples.
    """
    n_rows = examples.count()
    if not n_rows:
        raise ValueError("There are no rows to fit a model on.")
    vectorized = _with_compact_vectors(examples, feature_width(examples))
    sort_keys = (
        [*_vector_order(), "example_id"]
        if n_rows > SMALL_DATASET_ROWS
        else ["example_id"]
    )
    n_partitions = _partition_count(
        n_rows, max(50 * math.sqrt(n_rows), COARSE_PARTITION_ROWS if coarse else 0)
    )
    if ranged and n_rows > SMALL_DATASET_ROWS:
        # Use larger partitions: sorted rows are cheap to aggregate, while per-partition statistics have a fixed cost.
        n_partitions = max(
            _partition_count(n_rows, 100 * math.sqrt(n_rows)),
            min(n_partitions, SMALL_DATASET_PARTITIONS),
        )
        banded = with_repeatable_bands(
            materialize(vectorized), F.struct(*sort_keys), n_rows, n_partitions
        )
        partitioned = banded.repartitionById(n_partitions, F.col(BAND)).drop(BAND)
    else:
        partitioned = vectorized.repartition(n_partitions, "example_id")
    with cached(materialize(partitioned.sortWithinPartitions(*sort_keys))) as train_df:
        yield train_df


def _partition_count(n_rows: int, rows_per_partition: float) -> int:
    return math.ceil(n_rows / min(rows_per_partition, MAX_PARTITION_ROWS))


def fit_within_memory(estimator: Estimator, train_df: DataFrame) -> Transformer:
    """Fit on a ``training_set``, or a subset of one, once concurrent fits leave enough executor storage memory.

    Every MLlib fit caches its own copy of the data. Copies that do not fit in memory together evict each other,
    and are then read from disk or recomputed in every iteration.
    """
    width = train_df.schema["features"].metadata["ml_attr"]["num_attrs"]
    n_bytes = train_df.agg(F.sum(_cached_row_bytes(estimator, width))).first()[0] or 0
    with reserved_storage(train_df.sparkSession, n_bytes):
        return estimator.copy().fit(train_df)


def _cached_row_bytes(estimator: Estimator, width: int) -> Column:
    """Estimate the number of bytes a fit caches per row.

    Trees store a bin index per feature. Forests add a sample count and three levels of node IDs per tree, and boosting
    adds three iterations of errors. Logistic regression packs rows into matrices that hold only the stored values,
    their indices and the labels. Other models cache the vectors, which if sparse are about as large as the bin indices.
    """
    if isinstance(estimator, LogisticRegression):
        return 16 + 12 * F.size(F.unwrap_udt("features")["values"])
    binned_bytes = 100 + 4 * width
    if isinstance(estimator, RandomForestClassifier):
        return F.lit(binned_bytes + 4 * (16 + 4 * estimator.getNumTrees()))
    return F.lit(
        binned_bytes + 200 if isinstance(estimator, GBTClassifier) else binned_bytes
    )


def fit_all(estimators: Sequence[Estimator], examples: DataFrame) -> list[Transformer]:
    """Fit estimators concurrently on a shared ``training_set`` of the examples."""
    return fit_all_with_training_set(estimators, examples)[0]


def fit_all_with_training_set(
    estimators: Sequence[Estimator], examples: DataFrame, ranged: bool = False
) -> tuple[list[Transformer], DataFrame]:
    """Like ``fit_all``, but also return the materialized training set, which can be scored without re-encoding."""
    all_logistic = all(
        isinstance(estimator, LogisticRegression) for estimator in estimators
    )
    with training_set(
        examples, coarse=all_logistic, ranged=ranged and not all_logistic
    ) as train_df:
        fit_tasks = [
            partial(fit_within_memory, estimator, train_df) for estimator in estimators
        ]
        return run_concurrently(train_df.sparkSession, fit_tasks), train_df


def fit_one(estimator: Estimator, examples: DataFrame) -> Transformer:
    """Fit one estimator on a ``training_set`` of the examples."""
    return fit_all([estimator], examples)[0]


class PositiveProbability(PersistableStage, Transformer):
    """Adds a classifier's positive-class probability and optionally drops its outputs so classifiers can be chained."""

    probabilityCol = declare_param(
        "probabilityCol", "the classifier's vector of class probabilities"
    )
    dropCols = declare_param("dropCols", "columns that are not needed any more")
    outputCol = declare_param(
        "outputCol", "output column for the probability of label 1"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability_col = self.getOrDefault("probabilityCol")
        # Trees trained without positive examples output no probability for label 1.
        score = F.coalesce(
            F.get(vector_to_array(column(probability_col)), 1), F.lit(0.0)
        )
        scored = dataset.withColumn(self.getOrDefault("outputCol"), score)
        return scored.drop(*self.getOrDefault("dropCols"))


def build_scoring_pipeline(models: Mapping[str, Transformer]) -> PipelineModel:
    """Chain fitted classifiers so each adds a positive-class probability column named after it, avoiding a join."""
    stages = []
    for name, model in models.items():
        output_cols = [
            (
                model.getOrDefault(f"{output}Col")
                if model.hasParam(f"{output}Col")
                else output
            )
            for output in ("probability", "rawPrediction", "prediction")
        ]
        stages += [
            model,
            PositiveProbability(
                probabilityCol=output_cols[0], dropCols=output_cols, outputCol=name
            ),
        ]
    return PipelineModel(stages)


def with_scores(df: DataFrame, models: Mapping[str, Transformer]) -> DataFrame:
    """Replace ``features`` with one positive-class probability column per model, named after the model."""
    return build_scoring_pipeline(models).transform(with_vectors(df)).drop("features")


def model_settings(spark: SparkSession, models: Mapping[str, Transformer]) -> DataFrame:
    """Return each fitted model's params, including defaults, as ``model_name``, ``param`` and ``value`` strings."""
    rows = [
        (name, param.name, str(value))
        for name, model in models.items()
        for param, value in model.extractParamMap().items()
    ]
    return create_small_df(
        spark, sorted(rows), "model_name string, param string, value string"
    )
