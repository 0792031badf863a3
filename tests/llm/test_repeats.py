import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from evenkeel.llm import queries, queries_sql
from evenkeel.llm.kernels.recompression import find_landmarks
from evenkeel.llm.kernels.words import TokenizedTexts
from evenkeel.llm.repeats import remove_repeats
from tests.helpers import assert_same_table, run_sql
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    create_empty_documents_df,
    reference_words,
    generate_text,
)


def reference_removed_positions(texts, width):
    tokenized = [reference_words(text) for text in texts]
    windows_by_doc = [
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        for words in tokenized
    ]
    window_counts = Counter(window for windows in windows_by_doc for window in windows)
    return [
        {
            start + k
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for k in range(width)
        }
        for windows in windows_by_doc
    ]


def test_repeated_passages_match_reference_sql(spark, data_dir):
    expected = run_sql(queries_sql.WORDS_OUTSIDE_REPEATS, data_dir)
    assert_same_table(queries.repeated_passages(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("width", [3, 12, 35])
def test_identical_windows_share_landmark_regardless_of_context(width):
    rng = random.Random(width)
    passages = [rng.choices("aab" + "cdefgh"[: n % 7], k=50) for n in range(30)]
    sequence = [
        word
        for _ in range(600)
        for word in rng.choice(passages)[rng.randint(0, 9) : rng.randint(40, 50)]
    ]
    tokenized = TokenizedTexts(pa.array([" ".join(sequence)]))
    starts = tokenized.windows(width)[0]
    landmarks_by_window = defaultdict(set)
    for start, landmark_id, position in zip(
        starts, *find_landmarks(tokenized.names(), starts, width)
    ):
        landmarks_by_window[tuple(sequence[start : start + width])].add(
            (landmark_id, position - start)
        )
    assert len(landmarks_by_window) < len(starts) and all(
        len(landmarks) == 1 for landmarks in landmarks_by_window.values()
    )


def test_landmarks_are_sparse_relative_to_windows():
    tokenized = TokenizedTexts(pa.array([generate_text(1, 20_000)]))
    assert (
        len(set(find_landmarks(tokenized.names(), tokenized.windows(35)[0], 35)[0]))
        < 20_000 / 5
    )


@pytest.mark.parametrize("width", [9, 35])
def test_remove_repeats_matches_brute_force_on_edge_cases(spark, width):
    rng = random.Random(width)
    passage = generate_text("passage", width)
    short_passage = generate_text("short", width - 1)
    texts = [
        None,
        "",
        " \n",
        "a " * width,
        "b " * (width + 1),
        "c d " * width,
        short_passage,
        short_passage,
        "x" * 100_000,
    ]
    texts += [
        f"{generate_text(1, 60)}\n{passage}\t{generate_text(2, 5)}",
        f" {passage} ",
    ]
    texts += [f"{generate_text(3, 100_000)} {passage}", passage.upper()]
    texts += [apply_random_edits(generate_text(4, 400), n, n) for n in range(6)] + [
        " ".join(rng.choices("pq", k=200)) for _ in range(9)
    ]
    texts += [f"{'y' * 40}{n} {short_passage}" for n in range(2)] + [
        generate_text(5, 50)
    ] * 2
    ids = [*range(len(texts) - 1), len(texts) - 2]
    rows = (
        remove_repeats(create_documents_df(spark, texts, ids).repartition(5), width)
        .orderBy("doc_id")
        .collect()
    )
    for row, text, removed_positions in zip(
        rows, texts, reference_removed_positions(texts, width), strict=True
    ):
        assert (row.n_words, row.n_removed) == (
            len(reference_words(text)),
            len(removed_positions),
        )
        assert {
            position for span in row.removed for position in range(*span)
        } == removed_positions
        assert reference_words(row.text) == [
            word
            for position, word in enumerate(reference_words(text))
            if position not in removed_positions
        ]
        assert removed_positions or row.text == (text or "")


def test_remove_repeats_handles_empty_table_and_null_text(spark):
    assert remove_repeats(create_empty_documents_df(spark)).count() == 0
    assert remove_repeats(create_documents_df(spark, [None])).collect() == [
        (0, "", 0, 0, [])
    ]
