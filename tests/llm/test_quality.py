import random
from collections import Counter

import numpy as np
import pytest

from evenkeel.llm import queries
from evenkeel.llm.quality import drop_low_quality, evaluate_quality
from evenkeel.llm.robust import (
    chi_square_cdf,
    chi_square_quantile,
    fit_mcd,
    with_distance,
)
from evenkeel.runtime import create_small_df
from tests.helpers import read_pandas
from tests.llm.corpora import (
    create_documents_df,
    create_empty_documents_df,
    reference_words,
    generate_text,
    read_texts,
)


def reference_quality_counts(text):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeated = len(
        {
            start + k
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_chi_square_matches_tabulated_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_cdf(3.841, 1) == pytest.approx(0.95, abs=1e-4)


def test_mcd_ignores_outlier_cluster_and_converges_to_fixed_point(spark):
    rng = np.random.default_rng(5)
    inliers = rng.normal(size=(800, 3)) @ np.array(
        [[1, 0.9, 0], [0, 0.3, 0.2], [0, 0, 1]]
    )
    samples = np.vstack([inliers, rng.normal([4, -4, 0], 0.3, (200, 3))])
    points_by_scope = {"a": samples, "b": samples[:, ::-1] * 3 + 50}
    rows = [
        (n, scope, *point)
        for scope, points in points_by_scope.items()
        for n, point in enumerate(points.tolist())
    ]
    points_df = create_small_df(
        spark, rows, "doc_id bigint, scope string, x0 double, x1 double, x2 double"
    )
    distances_pdf = (
        with_distance(points_df, fit_mcd(points_df, [1e-3] * 3), 3)
        .orderBy("doc_id")
        .toPandas()
    )
    for scope, points in points_by_scope.items():
        distances = distances_pdf.squared_distance[
            distances_pdf.scope == scope
        ].to_numpy()
        assert (
            distances[800:].min() > 100
            and np.mean(distances[:800] < chi_square_quantile(0.99, 3)) > 0.98
        )
        subset = points[np.argsort(distances)[:750]]
        covariance = (
            np.cov(subset.T, bias=True)
            * 0.75
            / chi_square_cdf(chi_square_quantile(0.75, 3), 5)
        )
        centred = points - subset.mean(axis=0)
        assert distances == pytest.approx(
            (centred @ np.linalg.inv(covariance) * centred).sum(axis=1),
            rel=0.1,
            abs=0.1,
        )


def test_counts_match_reference_and_verdicts_match_labels(spark, data_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    assert {doc_id: row[1:7] for doc_id, row in rows_by_id.items()} == {
        doc_id: reference_quality_counts(text)
        for doc_id, text in read_texts(data_dir).items()
    }
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labels = read_pandas(data_dir, "labels")
    for quality, group in labels.groupby("quality"):
        assert (
            np.mean(
                [
                    rows_by_id[doc_id].kept == quality
                    for doc_id in group.doc_id
                    if not rows_by_id[doc_id].base_failed
                ]
            )
            > 0.97
        )


def test_quality_is_evaluated_per_source_and_handles_edge_cases(spark):
    rng = random.Random(2)
    edge_cases = [
        None,
        "",
        " \n\t",
        "a\n\n\na\na \n \n",
        "a " * 9,
        "😀 <b>\x0b\xa0c",
        generate_text("long", 60_000),
    ]
    edge_cases += [" ".join(rng.choices("ab\n", k=150)) for _ in range(5)]
    texts_by_source = {
        "quiet": [generate_text(n, 100 + n) for n in range(60)]
        + [generate_text("copied", 120).upper()] * 100,
        None: [generate_text(n, 100 + n).upper() for n in range(100, 135)]
        + [generate_text("odd one", 120)],
        "few": edge_cases,
    }
    texts, sources = zip(
        *[
            (text, source)
            for source, source_texts in texts_by_source.items()
            for text in source_texts
        ]
    )
    docs = create_documents_df(
        spark,
        [*texts, texts[0]],
        ids=[*range(len(texts)), 0],
        sources=[*sources, "quiet"],
    )
    verdicts_df = evaluate_quality(docs)
    duplicate_row, *rows = verdicts_df.orderBy("doc_id").collect()
    assert duplicate_row == rows[0]
    assert [row[1:7] for row in rows] == [
        reference_quality_counts(text) for text in texts
    ]
    assert [row.kept for row in rows[:196]] == [True] * 60 + [False] * 100 + [
        True
    ] * 35 + [False]
    assert all((row.distance is None) == row.base_failed for row in rows)
    filtered_df = drop_low_quality(docs, verdicts_df)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 1 + sum(
        row.kept for row in rows
    )


def test_keeps_documents_when_sample_is_too_small_to_fit(spark):
    assert evaluate_quality(
        create_documents_df(spark, [generate_text(1, 50).upper()])
    ).first()[-2:] == (True, None)
    assert evaluate_quality(create_empty_documents_df(spark)).count() == 0
