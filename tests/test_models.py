import numpy as np
import pytest

from evenkeel.operators.classifiers import (
    classifier,
    fit_one,
    model_settings,
    with_scores,
)
from evenkeel.operators.metrics import evaluate
from evenkeel.operators.split import with_folds
from evenkeel.sources.tables import read_examples
from tests.helpers import (
    create_examples_df,
    reference_logistic_weights,
    read_vectors,
)


def validate_and_split_scores(scored_df, data_dir, score_col="score"):
    """Validate scores, predictions and labels, then return the train and test rows in source table order."""
    scored_pdf, splits = scored_df.toPandas(), []
    assert (
        scored_pdf[score_col].between(0, 1).all()
        and (scored_pdf.prediction == (scored_pdf[score_col] > 0.5)).all()
    )
    for split in ("train", "test"):
        ids, _, labels = read_vectors(data_dir, f"{split}_vectors")
        split_pdf = scored_pdf[scored_pdf.split == split].set_index("example_id")
        assert len(split_pdf) == len(ids) and list(split_pdf.label[ids]) == list(labels)
        splits.append(split_pdf.loc[ids])
    return splits


def log_loss(labels, scores):
    return -np.mean(np.log(np.where(labels == 1, scores, 1 - scores)))


def reference_logistic_scores(vectors, labels):
    *weights, intercept = reference_logistic_weights(vectors, labels)
    return 1 / (1 + np.exp(-vectors @ weights - intercept))


def test_random_forest_scores_are_independent_of_partitioning(spark, data_dir):
    examples_df = read_examples(spark, data_dir)
    scores = []
    for n_partitions in (1, 7):
        forest = fit_one(
            classifier("forest", {"num_trees": 3}),
            examples_df.repartition(n_partitions),
        )
        scores.append(sorted(with_scores(examples_df, {"score": forest}).collect()))
    assert scores[0] == scores[1]
    assert ("forest", "numTrees", "3") in model_settings(
        spark, {"forest": forest}
    ).collect()


@pytest.mark.parametrize("family", ["logistic", "tree", "forest", "boosted"])
def test_classifier_handles_training_set_without_positive_labels(spark, family):
    examples_df = create_examples_df(spark, range(4), np.eye(4), [0] * 4)
    model = fit_one(
        classifier(family, {"max_iter": 2} if family == "boosted" else {}), examples_df
    )
    assert all(
        row.score < 0.5 for row in with_scores(examples_df, {"score": model}).collect()
    )
