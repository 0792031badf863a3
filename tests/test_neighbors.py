import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from evenkeel.functions.draws import uniform
from evenkeel.kernels import nearest as kernel
from evenkeel.operators import neighbors, skew
from evenkeel.operators.neighbors import nearest_neighbors, neighbor_pairs
from evenkeel.queries import balancing
from evenkeel.sources.tables import read_examples
from tests.helpers import (
    assert_same_rows,
    create_examples_df,
    reference_neighbors,
    read_vectors,
)


def reference_neighbor_pairs(ids, vectors, k=5):
    knn = reference_neighbors(ids, vectors, k)
    return [
        (query_id, rank, *neighbor)
        for query_id in knn
        for rank, neighbor in enumerate(knn[query_id], 1)
    ]


def assert_exact_neighbors(spark, vectors, labels=None, k=5):
    vectors = np.asarray(vectors, float)
    labels = np.zeros(len(vectors), int) if labels is None else np.asarray(labels)
    ids = np.random.default_rng(1).permutation(len(vectors)) * 2**33 - 2**40
    class_masks = [labels == label for label in set(labels)]
    expected = [
        pair
        for mask in class_masks
        for pair in reference_neighbor_pairs(ids[mask], vectors[mask], k)
    ]
    neighbors_df = nearest_neighbors(create_examples_df(spark, ids, vectors, labels), k)
    assert_same_rows(neighbor_pairs(neighbors_df).collect(), expected)


def test_neighbors_match_hand_computed_example(spark):
    examples_df = create_examples_df(
        spark, [1, 2, 3, 4], [(0, 0), (1, 0), (0, 1), (5, 5)], [1] * 4
    )
    actual = dict(
        nearest_neighbors(examples_df, 2)
        .select("example_id", "neighbors.neighbor_id")
        .collect()
    )
    assert actual == {1: [2, 3], 2: [1, 3], 3: [1, 2], 4: [2, 3]}


@pytest.mark.parametrize("folder", ["data_dir", "damaged_dir"])
def test_minority_neighbors_match_brute_force_search(spark, request, folder):
    folder = request.getfixturevalue(folder)
    ids, vectors, labels = read_vectors(folder)
    expected = reference_neighbor_pairs(ids[labels == 1], vectors[labels == 1])
    assert_same_rows(balancing.minority_neighbors(spark, folder).collect(), expected)


def test_search_is_exact_with_recursively_split_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK_BYTES", 100 * 4 * 8)
    monkeypatch.setattr(neighbors, "SAMPLE_BYTES", 100 * 4 * 8)
    rng = np.random.default_rng(2)
    assert_exact_neighbors(
        spark,
        rng.normal(size=(1500, 4)),
        rng.choice([-5, 0, 9], 1500, p=[0.8, 0.19, 0.01]),
    )


def test_search_is_exact_with_many_small_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK_BYTES", 80 * 3 * 8)
    assert_exact_neighbors(
        spark, np.random.default_rng(3).lognormal(sigma=3, size=(1000, 3)), k=20
    )


def test_search_is_exact_with_distance_ties_and_duplicates(spark):
    assert_exact_neighbors(
        spark, np.random.default_rng(4).integers(3, size=(2500, 6)) / 10 + 1000
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_search_is_exact_with_heavily_duplicated_vector(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    vectors = np.random.default_rng(5).normal(size=(1800, 3))
    vectors[::3] = 0.0
    vectors[3::30] = -0.0
    vectors[6::60] = 1e-7
    assert_exact_neighbors(spark, vectors)


def test_search_handles_classes_smaller_than_k(spark):
    assert_exact_neighbors(spark, np.arange(12).reshape(6, 2), [0, 1, 1, 2, 2, 2])


def test_empty_input_returns_no_neighbors(spark, empty_dir):
    assert balancing.minority_neighbors(spark, empty_dir).collect() == []
    assert balancing.minority_neighbors_approx(spark, empty_dir).collect() == []


def test_vectors_of_different_lengths_are_rejected(spark):
    ragged_df = spark.createDataFrame(
        [(1, [1.0], 0), (2, [1.0, 2.0], 0)], ["example_id", "features", "label"]
    )
    with pytest.raises(ValueError, match="same length"):
        nearest_neighbors(ragged_df)


@pytest.mark.parametrize("kind", ["census", "dense"])
@pytest.mark.slow
def test_approximate_search_meets_recall_target_and_is_deterministic(
    spark, data_dir, monkeypatch, kind
):
    ids, vectors, _ = read_vectors(data_dir)
    if kind == "dense":
        vectors = np.random.default_rng(6).normal(size=(len(ids), 12))
    monkeypatch.setattr(neighbors, "BLOCK_BYTES", 600 * vectors.shape[1] * 8)
    examples_df = create_examples_df(spark, ids, vectors, [0] * len(ids))
    approx = sorted(
        neighbor_pairs(nearest_neighbors(examples_df, recall=0.95)).collect()
    )
    exact = sorted(reference_neighbor_pairs(ids, vectors))
    by_id = dict(zip(ids, vectors))
    kth_distances = {query_id: distance for query_id, _, _, distance in exact}

    assert [pair[:2] for pair in approx] == [pair[:2] for pair in exact]
    assert len(
        {
            (query_id, other_id)
            for query_id, _, other_id, _ in approx
            if query_id != other_id
        }
    ) == len(exact)
    assert np.allclose(
        [pair[3] for pair in approx],
        [np.linalg.norm(by_id[a] - by_id[b]) for a, _, b, _ in approx],
    )
    assert (
        0.94
        <= np.mean(
            [
                distance <= kth_distances[query_id] + 1e-9
                for query_id, _, _, distance in approx
            ]
        )
        < 1
    )
    assert (
        sorted(
            neighbor_pairs(
                nearest_neighbors(examples_df.repartition(3), recall=0.95)
            ).collect()
        )
        == approx
    )


@pytest.fixture
def visits(monkeypatch):
    """Record (total cell visits, max visits per vector) for each search. The max skips heavily duplicated vectors."""
    counts = []
    original_visitors = neighbors._Index.visitors

    def counting_visitors(index, queries_df):
        visits_df = original_visitors(index, queries_df)
        pdf = visits_df.select("site", "max_visits").toPandas()
        counts.append(
            (
                len(pdf),
                pdf[pdf.max_visits == pdf.max_visits.min()].site.value_counts().max(),
            )
        )
        return visits_df

    monkeypatch.setattr(neighbors._Index, "visitors", counting_visitors)
    return counts


@pytest.mark.slow
def test_approximate_queries_prune_blocks_and_maintain_recall(spark, large_dir, visits):
    ids, vectors, labels = read_vectors(large_dir)
    ids, vectors = ids[labels == 1], vectors[labels == 1]
    sq_norms = (vectors**2).sum(axis=1)
    index_by_id = {example_id: i for i, example_id in enumerate(ids)}
    kth_scores = [
        np.partition(sq_norms - 2 * chunk @ vectors.T, 5)[:, 5]
        for chunk in np.array_split(vectors, 100)
    ]
    kth_sq_distances = np.concatenate(kth_scores) + sq_norms + 1e-9

    def recall(query_ids, neighbor_ids):
        query_idx = query_ids.map(index_by_id)
        neighbor_idx = neighbor_ids.map(index_by_id)
        assert (query_idx != neighbor_idx).all()
        return np.mean(
            ((vectors[query_idx] - vectors[neighbor_idx]) ** 2).sum(axis=1)
            <= kth_sq_distances[query_idx]
        )

    pairs = balancing.minority_neighbors_approx(spark, large_dir).toPandas()
    assert (
        len(pairs) == 5 * len(ids)
        and 0.9 <= recall(pairs.example_id, pairs.neighbor_id) < 1
    )
    (_, max_exact_visits), (_, max_approx_visits) = visits
    assert max_approx_visits < max_exact_visits
    synthetic = balancing.smote_approx(spark, large_dir).drop("features").toPandas()
    assert (
        len(synthetic) == len(labels) - 2 * len(ids)
        and 0.85 <= recall(synthetic.parent_id, synthetic.neighbor_id) < 1
    )


@pytest.mark.slow
def test_visits_per_census_vector_grow_sublinearly_with_row_count(
    spark, large_dir, monkeypatch, visits
):
    monkeypatch.setattr(neighbors, "BLOCK_BYTES", 200 * 84 * 8)
    monkeypatch.setattr(neighbors, "SAMPLE_BYTES", 200 * 84 * 8)
    examples_df = read_examples(spark, large_dir).where("label = 0")
    visits_per_vector = []
    for fraction in (1 / 16, 8 / 16):
        n_rows = nearest_neighbors(
            examples_df.where(uniform("subset", "example_id") < fraction)
        ).count()
        visits_per_vector.append(visits[-1][0] / n_rows)
    assert visits_per_vector[1] < 3 * visits_per_vector[0]


def test_visit_limit_applies_across_split_cells(spark, monkeypatch, visits):
    monkeypatch.setattr(neighbors, "BLOCK_BYTES", 100 * 8 * 8)
    monkeypatch.setattr(neighbors, "SAMPLE_BYTES", 50 * 8 * 8)
    vectors = np.random.default_rng(7).normal(size=(1500, 8))
    approx = neighbor_pairs(
        nearest_neighbors(
            create_examples_df(spark, range(1500), vectors, [0] * 1500), recall=0.9
        )
    )
    exact = {
        (query_id, other_id)
        for query_id, _, other_id, _ in reference_neighbor_pairs(range(1500), vectors)
    }
    assert len(
        exact & {(query_id, other_id) for query_id, _, other_id, _ in approx.collect()}
    ) >= 0.9 * len(exact)
    (_, max_exact_visits), (_, max_approx_visits) = visits
    assert max_approx_visits < max_exact_visits / 2


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_search_peak_memory_stays_below_query_batch_size():
    vectors = np.random.default_rng(8).random((50_000, 100))
    sites = np.arange(len(vectors))
    features = pa.FixedSizeListArray.from_arrays(vectors.ravel(), 100)
    queries = pa.table(
        {
            "site": sites,
            "visit_no": sites,
            "features": features,
            "reach": np.full(len(sites), np.inf),
        }
    )
    candidates = pa.table({"ids": [[0], [1], [2]], "features": features[:3]})
    result, peak = measure_peak_memory(
        lambda: kernel.search_away(1, queries, candidates)
    )
    expected = np.argmin(
        [((vectors - candidate) ** 2).sum(axis=1) for candidate in vectors[:3]], axis=0
    )
    assert [nearest["id"] for [nearest] in result["nearest"].to_pylist()] == list(
        expected
    )
    assert peak < vectors.nbytes


def test_box_tree_radius_query_does_not_copy_vectors():
    vectors = np.random.default_rng(9).random((20_000, 100))
    tree = kernel.BoxTree({})
    tree.enclose({0: (np.full(100, 0.2), np.full(100, 0.7))})
    [(_, rows, sq_dists)], peak = measure_peak_memory(
        lambda: list(tree.within(vectors, np.full(len(vectors), np.inf)))
    )
    assert len(rows) == len(vectors) and np.allclose(
        sq_dists, ((vectors - vectors.clip(0.2, 0.7)) ** 2).sum(axis=1)
    )
    assert peak < vectors.nbytes / 4


def test_salting_is_planned_from_sample_and_unsampled_cells_are_still_searched(
    spark, monkeypatch
):
    probed_rows = spark.sparkContext.accumulator(0)
    original_probe = kernel.probe

    def counting_probe(trees, batches):
        for batch in batches:
            probed_rows.add(len(batch))
            yield from original_probe(trees, [batch])

    monkeypatch.setattr(kernel, "probe", counting_probe)
    assert_exact_neighbors(spark, np.random.default_rng(10).normal(size=(2000, 3)))
    assert 2000 <= probed_rows.value < 2100
