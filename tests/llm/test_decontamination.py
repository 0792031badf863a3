import re
import string
from collections import Counter

import pyarrow as pa
from pyspark import TaskContext

from evenkeel.llm import decontamination, queries
from evenkeel.llm.decontamination import drop_contaminated, find_contamination
from evenkeel.llm.kernels import cgk
from evenkeel.runtime import create_small_df
from tests.helpers import session_settings
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    create_empty_documents_df,
    generate_text,
    read_texts,
    with_conflicting_columns,
)


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id bigint, text string")
    )


def split_normalized_words(text):
    return re.sub(f"[{re.escape(string.punctuation)}]", " ", text.lower()).split()


def reference_edit_distance(item, text):
    """Return the minimum word-level edit distance between ``item`` and any contiguous span of ``text``."""
    words = split_normalized_words(text)
    costs = [0] * (len(words) + 1)
    for item_word in split_normalized_words(item):
        prev_costs, costs = costs, [costs[0] + 1]
        for i, word in enumerate(words):
            costs.append(
                min(
                    prev_costs[i] + (word != item_word),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return min(costs)


def test_finds_all_verbatim_leaks_without_false_positives(spark, data_dir):
    texts = read_texts(data_dir)
    items = read_texts(data_dir, "benchmark")
    rows = queries.benchmark_leaks(spark, data_dir).collect()
    verbatim_pairs = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    assert verbatim_pairs and verbatim_pairs <= {row[:2] for row in rows}
    assert all(
        row.edits
        == reference_edit_distance(items[row.item_id], texts[row.doc_id])
        <= 0.15 * row.item_words
        for row in rows
    )


def test_recall_at_max_edit_distance(spark):
    items = [
        generate_text(f"item {n}", n_words)
        for n, n_words in enumerate([8, 14, 20, 27, 34, 47, 60, 64, 65, 200] * 2)
    ]
    texts = []
    for n in range(400):
        item = items[n % 20]
        n_edits = len(item.split()) * (15 if n < 300 else 40) // 100
        texts.append(
            f"{generate_text(n, n % 70)} {apply_random_edits(item, n_edits, n)} {generate_text(-n, n % 3 * 9)}"
        )
    expected = {
        (n, n % 20, reference_edit_distance(items[n % 20], text))
        for n, text in enumerate(texts)
    }
    expected = {
        row for row in expected if 100 * row[2] <= 15 * len(items[row[1]].split())
    }
    matches_df = find_contamination(
        create_documents_df(spark, texts), create_benchmark_df(spark, enumerate(items))
    )
    actual = {(row.doc_id, row.item_id, row.edits) for row in matches_df.collect()}
    assert (
        len(expected) >= 300
        and actual <= expected
        and len(actual) >= 0.95 * len(expected)
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = generate_text("item", 30)
    halves = " ".join(item.split()[:15]), " ".join(item.split()[15:])
    texts = [
        None,
        "",
        item,
        item,
        f"“ {item.upper().replace(' ', ',\n')}!",
        f"{generate_text(1, 100_000)} {item}",
        *halves,
    ]
    docs_df = create_documents_df(spark, texts, ids=[0, 1, 2, 2, 3, 4, 5, 6]).coalesce(
        1
    )
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (None, item + "?"),
            (2, None),
            (3, ""),
            (4, halves[0][:9]),
        ],
    )
    matches_df = find_contamination(docs_df, benchmark_df)
    end_word_by_doc = {2: 30, 3: 31, 4: 100_030}
    expected = [
        (doc_id, item_id, 30, 0, end_word)
        for doc_id, end_word in end_word_by_doc.items()
        for item_id in (None, 1)
    ]
    assert matches_df.orderBy("doc_id", "item_id").collect() == expected
    clean_df = drop_contaminated(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [0, 1, 5, 6]


def test_long_item_produces_few_candidate_regions(spark, monkeypatch):
    hit_counts = []
    original_items_hit = decontamination._items_hit

    def spy_items_hit(*args):
        hits_df = original_items_hit(*args)
        hit_counts.append(hits_df.count())
        return hits_df

    monkeypatch.setattr(decontamination, "_items_hit", spy_items_hit)
    long_item = generate_text("long", 10_000)
    short_item = generate_text("short", 60)
    edited_item = " ".join(
        "other" if i % 20 == 7 else word for i, word in enumerate(long_item.split())
    )
    texts = [
        f"{generate_text(1, 9000)} {long_item} {generate_text(2, 50)}",
        edited_item,
        long_item[: len(long_item) // 2],
        f"{generate_text(3, 30_000)} {short_item}",
    ]
    matches_df = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, [(1, long_item), (2, short_item)]),
    )
    assert sorted(matches_df.collect()) == [
        (0, 1, 10_000, 0, 19_000),
        (1, 1, 10_000, 500, 10_000),
        (3, 2, 60, 0, 30_060),
    ]
    assert hit_counts[0] <= 10


def test_hot_item_verification_is_balanced_across_tasks(spark, many_bands, monkeypatch):
    def emit_partition_id(batches):
        for batch in batches:
            match_columns = {
                "edits": [0] * len(batch),
                "end_word": [TaskContext.get().partitionId()] * len(batch),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "item": batch["item"], **match_columns}
            )

    monkeypatch.setattr(cgk, "closest_matches", emit_partition_id)
    item = generate_text("item", 30)
    docs_df = create_documents_df(
        spark, [f"{generate_text(n, 20)} {item}" for n in range(800)]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows_per_task = Counter(
            row.end_word
            for row in find_contamination(
                docs_df, create_benchmark_df(spark, [(1, item)])
            ).collect()
        )
    assert rows_per_task.total() == 800 and max(rows_per_task.values()) < 800 / 8 * 1.5


def test_empty_inputs_produce_no_matches(spark):
    assert (
        find_contamination(
            create_empty_documents_df(spark),
            create_benchmark_df(spark, [(1, generate_text(1, 20))]),
        ).count()
        == 0
    )
    assert (
        find_contamination(
            create_documents_df(spark, [generate_text(1, 20)]),
            create_benchmark_df(spark, []),
        ).count()
        == 0
    )
