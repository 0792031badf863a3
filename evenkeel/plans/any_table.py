"""Schema-agnostic workflows that infer feature roles from column types."""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from evenkeel.functions.draws import DEFAULT_SEED
from evenkeel.functions.missing import SENTINEL
from evenkeel.functions.quoting import column
from evenkeel.operators.classifiers import (
    FINAL_SETTINGS,
    classifier,
    fit_one,
    with_scores,
)
from evenkeel.operators.encode import TableEncoder
from evenkeel.operators.impute import ClusterImputer
from evenkeel.operators.metrics import QUALITY_COLUMNS
from evenkeel.operators.ordering import number_rows
from evenkeel.operators.profile import nullify_missing
from evenkeel.operators.roles import feature_roles
from evenkeel.operators.smote import balanced_examples
from evenkeel.operators.split import TRAIN_SHARE, Splits, random_split
from evenkeel.plans.features import encoded_examples
from evenkeel.plans.training import ROW_ID, fit_and_report, with_row_ids
from evenkeel.runtime import materialize

# Names of the columns added during training. All names that start with an underscore are also reserved.
RESERVED_NAMES = ("split", "reason", "column_name", "copy_no", ROW_ID)


def classify_table(
    table: DataFrame,
    key: str,
    target: str,
    *,
    positive: str | None = None,
    estimator: Estimator | None = None,
    sentinel: str = SENTINEL,
    train_share: float = TRAIN_SHARE,
    recall: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split, impute, encode, balance, fit and score. All stages are fitted on the training set only.

    All columns except ``key`` and the binary ``target`` are features, numeric or categorical by type. An unsupported
    type raises a ``TypeError`` that names the column. The default classifier is unregularized logistic regression.

    Returns ``key``, ``target``, ``split`` and ``score``, the probability of the ``positive`` class (the minority class
    by default). The score is null for rows that still have a missing value or have a category unseen in training.
    """
    input_cols = [name for name in table.columns if name not in (key, target)]
    feature_roles(table, input_cols)
    # Use internal column names to avoid collisions between input columns and those the job adds.
    features = [f"feature_{i}" for i in range(len(input_cols))]
    df = table.select(*map(column, [key, target, *input_cols])).toDF(
        "key", "target", *features
    )
    if isinstance(table.schema[key].dataType, IntegralType):
        df = df.withColumn("row_id", F.col("key").cast("bigint"))
    else:
        df = number_rows(df, "row_id")
    df = materialize(
        random_split(nullify_missing(df, features, sentinel), "key", train_share, seed)
    )

    imputer = ClusterImputer(featureCols=features, fillAll=True).fit(
        Splits.of(df).train
    )
    imputed = materialize(imputer.transform(df))
    train = Splits.of(imputed).train.filter(F.col("target").isNotNull())
    encoder = TableEncoder(
        featureCols=features, targetCol="target", positive=positive
    ).fit(train)
    encoder.require_two_classes(target)
    balanced = balanced_examples(
        encoded_examples(encoder, train, "row_id"), seed=seed, recall=recall
    )
    model = fit_one(
        estimator or classifier("logistic", FINAL_SETTINGS["logistic"]), balanced
    )

    # Rename the target so the encoder does not validate it and rows are scored regardless of their class.
    unlabelled = imputed.withColumnRenamed("target", "outcome")
    passthrough_cols = ["key", "outcome", "split"]
    encoded = encoder.accepted(unlabelled).select(
        *passthrough_cols, encoder.features().alias("features")
    )
    scored = with_scores(encoded, {"score": model})
    unscored = encoder.refused(unlabelled).select(*passthrough_cols)
    return scored.unionByName(unscored, allowMissingColumns=True).toDF(
        key, target, "split", "score"
    )


def train_on_tables(
    splits: Splits,
    target: str,
    output: str,
    *,
    recall: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit three classifiers and their stacked ensemble on tables without a key column.

    All columns except ``target`` are features. Writes the same outputs as ``training.fit_and_report``. Non-finite
    numbers are rejected like nulls, and a column with a reserved name appears in the quarantine as ``input <name>``.

    Returns quality metrics per ``model_name`` and ``split``, with the split's row counts: ``n_refused``,
    ``n_accepted`` and ``n_positive`` (accepted rows in the minority class).
    """
    input_cols = splits.train.columns
    numeric = feature_roles(
        splits.train, [name for name in input_cols if name != target]
    ).numeric
    aliases = {
        name: (
            f"input {name}"
            if name.lower() in RESERVED_NAMES or name[0] == "_"
            else name
        )
        for name in input_cols
    }
    renamed_cols = [column(name).alias(new_name) for name, new_name in aliases.items()]
    keyed_splits = with_row_ids(
        Splits(*[nullify_missing(df, numeric).select(renamed_cols) for df in splits])
    )
    features = [aliases[name] for name in input_cols if name != target]
    report, encoder = fit_and_report(
        keyed_splits, features, aliases[target], output, recall=recall, seed=seed
    )

    is_accepted = encoder.refusal(keyed_splits.train).isNull()
    split_counts = (
        keyed_splits.together()
        .groupBy("split")
        .agg(
            F.count_if(~is_accepted).alias("n_refused"),
            F.count_if(is_accepted).alias("n_accepted"),
            F.count_if(is_accepted & (encoder.label() == 1)).alias("n_positive"),
        )
    )
    return report.join(split_counts, "split").select(
        "model_name", *split_counts.columns, *QUALITY_COLUMNS
    )
