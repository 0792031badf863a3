"""Table assertions and naive reference implementations for testing the optimised algorithms."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(element) for element in value])
    return (
        (0, 0)
        if value is None
        else (1, round(value, 7) if isinstance(value, float) else value)
    )


def _values_equal(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets of tuples, comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert _values_equal(left, right), f"{left} != {right}"


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings within a ``with`` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_pandas(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def read_vectors(data_dir, table_name="train_vectors"):
    """Read a table of sparse vectors and return its ids, dense vectors and labels."""
    pdf = read_pandas(data_dir, table_name)
    vectors = np.zeros((len(pdf), pdf.width[0]))
    for row, (indices, values) in enumerate(zip(pdf.slots, pdf.vals)):
        vectors[row, indices] = values
    return pdf.example_id.to_numpy(), vectors, pdf.income_index.to_numpy().astype(int)


def create_examples_df(spark, ids, vectors, labels):
    columns = {
        "example_id": pa.array(ids, pa.int64()),
        "features": pa.array(
            np.asarray(vectors, float).tolist(), pa.list_(pa.float64())
        ),
        "label": pa.array(labels, pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def reference_neighbors(ids, vectors, k=5):
    """Find each id's ``k`` nearest neighbors by brute force, excluding itself, as (id, distance) pairs."""
    ids = np.asarray(ids)
    vectors = np.asarray(vectors, float)
    neighbors = {}
    for query_id, vector in zip(ids.tolist(), vectors):
        squared_distances = ((vectors - vector) ** 2).sum(axis=1)
        order = np.lexsort((ids, squared_distances.round(9)))
        order = order[ids[order] != query_id][:k]
        neighbors[query_id] = list(
            zip(ids[order].tolist(), np.sqrt(squared_distances[order]).tolist())
        )
    return neighbors


def assert_synthetic_rows(synthetic_pdf, ids, vectors, n_expected, k=5):
    """Assert that ``synthetic_pdf`` holds ``n_expected`` valid SMOTE rows for the class with these ids and vectors."""
    vectors_by_id = dict(zip(ids, np.asarray(vectors, float)))
    neighbors_by_id = reference_neighbors(ids, vectors, k)
    assert sorted(synthetic_pdf.row_no) == list(range(1, n_expected + 1))
    for row in synthetic_pdf.itertuples():
        parent = vectors_by_id[row.parent_id]
        neighbor = vectors_by_id[row.neighbor_id]
        assert row.neighbor_id in dict(neighbors_by_id[row.parent_id])
        assert 0 <= row.gap < 1
        assert (
            np.abs(row.features - (parent + row.gap * (neighbor - parent))).max()
            < 1e-12
        )
    samples_per_parent = synthetic_pdf.parent_id.value_counts().reindex(
        ids, fill_value=0
    )
    assert samples_per_parent.max() - samples_per_parent.min() <= 1


def reference_auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    negative_scores = scores[labels == 0]
    concordance_rates = [
        (score > negative_scores).mean() + (score == negative_scores).mean() / 2
        for score in scores[labels == 1]
    ]
    return float(np.mean(concordance_rates))


def reference_logistic_weights(vectors, labels):
    """Fit unregularised logistic regression to convergence and return its weights, with the intercept last."""
    design_matrix = np.column_stack([vectors, np.ones(len(vectors))])
    weights = np.zeros(vectors.shape[1] + 1)
    for _ in range(20):
        scores = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = design_matrix.T @ (
            design_matrix * (scores * (1 - scores))[:, None]
        ) + 1e-8 * np.eye(len(weights))
        weights += np.linalg.solve(hessian, design_matrix.T @ (labels - scores))
    return weights


def reference_mode(values):
    counts = Counter(value for value in values if not pd.isna(value))
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def reference_distances(pdf, numeric_cols, categorical_cols, centroids):
    """Compute the k-prototypes distance from each row to each centroid, ignoring missing values.

    Each centroid is a dict of column values plus ``gamma``.
    """
    distance_columns = []
    for centroid in centroids:
        distances = np.zeros(len(pdf))
        for name in numeric_cols:
            distances += np.nan_to_num(
                (pdf[name].to_numpy(float) - centroid[name]) ** 2
            )
        for name in categorical_cols:
            distances += (
                centroid["gamma"]
                * (pdf[name].notna() & (pdf[name] != centroid[name])).to_numpy()
            )
        distance_columns.append(distances)
    return np.column_stack(distance_columns)


def reference_update_centres(
    pdf, numeric_cols, categorical_cols, centroids, assignments
):
    """Update each centroid to its cluster's means and modes, keeping the old value where a column has no data."""
    updated_centroids = []
    for cluster_id, centroid in enumerate(centroids):
        cluster_pdf = pdf[assignments == cluster_id]
        values = {name: cluster_pdf[name].mean() for name in numeric_cols}
        values |= {name: reference_mode(cluster_pdf[name]) for name in categorical_cols}
        updated_centroids.append(
            centroid
            | {name: value for name, value in values.items() if not pd.isna(value)}
        )
    return updated_centroids


def reference_refine(pdf, numeric_cols, categorical_cols, centroids, iterations=100):
    """Run k-prototypes until convergence or the iteration limit. Return the centroids with ``n_rows`` and ``cost``."""
    for _ in range(iterations):
        assignments = reference_distances(
            pdf, numeric_cols, categorical_cols, centroids
        ).argmin(axis=1)
        previous_centroids, centroids = centroids, reference_update_centres(
            pdf, numeric_cols, categorical_cols, centroids, assignments
        )
        if centroids == previous_centroids:
            break
    distances = reference_distances(pdf, numeric_cols, categorical_cols, centroids)
    costs_by_cluster = [
        distances[distances.argmin(axis=1) == cluster_id, cluster_id]
        for cluster_id in range(len(centroids))
    ]
    return [
        centroid | {"n_rows": len(costs), "cost": costs.sum()}
        for centroid, costs in zip(centroids, costs_by_cluster)
    ]


def assert_converged(pdf, numeric_cols, categorical_cols, centroids):
    """Assert that cluster sizes and costs are correct and that one more iteration would have a negligible effect."""
    for centroid, expected in zip(
        centroids,
        reference_refine(pdf, numeric_cols, categorical_cols, centroids, iterations=0),
    ):
        assert centroid["n_rows"] == expected["n_rows"] > 0
        assert centroid["cost"] == pytest.approx(expected["cost"], rel=1e-9)
    distances = reference_distances(pdf, numeric_cols, categorical_cols, centroids)
    updated_centroids = reference_update_centres(
        pdf, numeric_cols, categorical_cols, centroids, distances.argmin(axis=1)
    )
    updated_distances = reference_distances(
        pdf, numeric_cols, categorical_cols, updated_centroids
    )
    assert (
        distances.argmin(axis=1) != updated_distances.argmin(axis=1)
    ).mean() <= 0.002
    assert updated_distances.min(axis=1).sum() >= 0.998 * distances.min(axis=1).sum()


def assert_imputed(
    input_pdf, imputed_pdf, numeric_cols, categorical_cols, n_clusters=5
):
    """Assert that ``imputed_pdf`` is ``input_pdf`` with missing values imputed from the modes of converged clusters.

    Both must have the same row order, and missing values in ``input_pdf`` must be NaN.
    """
    complete_cols = [
        [name for name in names if input_pdf[name].notna().all()]
        for names in (numeric_cols, categorical_cols)
    ]
    gamma = (
        np.mean([input_pdf[name].std(ddof=0) for name in complete_cols[0]]) / 2
        if complete_cols[0]
        else 1.0
    )
    assignments = imputed_pdf.cluster_id.to_numpy()
    assert sorted(set(assignments)) == list(range(n_clusters))
    centroids = reference_update_centres(
        input_pdf, *complete_cols, [{"gamma": gamma}] * n_clusters, assignments
    )
    assert (
        reference_distances(input_pdf, *complete_cols, centroids).argmin(axis=1)
        == assignments
    ).mean() >= 0.998
    for name in [*numeric_cols, *categorical_cols]:
        modes = [
            reference_mode(input_pdf[name][assignments == cluster_id])
            for cluster_id in range(n_clusters)
        ]
        expected = [
            modes[cluster_id] if pd.isna(value) else value
            for value, cluster_id in zip(input_pdf[name], assignments)
        ]
        assert [
            None if pd.isna(value) else value for value in imputed_pdf[name]
        ] == expected


def assert_consistent_metrics(report_pdf):
    """Assert that the confusion matrix counts sum to ``n_rows`` and match the reported accuracy and weighted F1."""
    for row in report_pdf.itertuples():
        f1_0, f1_1 = (
            2 * n_correct / max(2 * n_correct + row.fp + row.fn, 1)
            for n_correct in (row.tn, row.tp)
        )
        assert row.tp + row.fp + row.fn + row.tn == row.n_rows
        assert row.accuracy == pytest.approx((row.tp + row.tn) / row.n_rows)
        assert row.weighted_f1 == pytest.approx(
            (f1_0 * (row.tn + row.fp) + f1_1 * (row.tp + row.fn)) / row.n_rows
        )
