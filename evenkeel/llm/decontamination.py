"""Benchmark decontamination under edit distance, using CGK embedding and sampling.

The CGK random walk (Chakraborty, Goldenberg and Koucký, 2016) turns a small edit distance into a small Hamming
distance, for which sampling a few positions is a locality-sensitive hash (Zhang and Zhang, 2017). Benchmark items and
item-sized windows of all documents are embedded and sampled in the same way, then equi-joined on the LSH keys. Each
candidate is verified by computing the exact edit distance.

The corpus is scanned once and never shuffled. Scan tasks receive only two bounded-size bitmaps, which filter out
non-matching windows before the join, so the benchmark itself may be of any size. An item may have leaked into a large
fraction of the corpus, so every join on an LSH key or an item is salted to handle skew.
"""

import math
from collections import defaultdict
from collections.abc import Iterable
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.corpus import (
    materialize_to_parquet,
    text_or_empty,
    select_texts,
    tidy,
    exclude_docs,
)
from evenkeel.llm.kernels import cgk
from evenkeel.operators.skew import find_hot_keys, salted_join
from evenkeel.runtime import collect_bounded

REGION_SCHEMA = (
    "doc_id bigint, first bigint, end bigint, keys array<bigint>, words array<bigint>"
)
REGION_KEY_COLUMNS = ["doc_id", "first", "end"]
MAX_ITEM_LENGTHS = 1_000_000
MAX_BITMAP_BITS = 2**28
BITS_PER_ENTRY = 128
MAX_WALKS = 512
TRIALS = 1000


@tidy
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = 15,
    recall: float = 0.95,
    min_words: int = 8,
) -> DataFrame:
    """Find the (``doc_id``, ``item_id``) pairs where the document contains an exact or fuzzy match of the item.

    Words are compared in lowercase, with ASCII punctuation treated as whitespace. A match may differ by word
    insertions, deletions or substitutions up to ``edit_percent`` of the item's ``item_words``. The result includes the
    closest match's ``edits`` and ``end_word``. There are no false positives. Exact matches are always found, and those
    with the maximum number of edits, placed at random, are found with a probability of at least ``recall``.

    Edge cases: items with fewer than ``min_words`` words, including null or empty ones, are skipped because they would
    match ordinary prose. Null or empty text matches nothing. Duplicate rows in either table are reported once, and
    items with identical words are each reported under their own id, even if it is null.
    """
    spark = docs.sparkSession
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    benchmark_items = benchmark.select("item_id", text_or_empty().alias("text"))
    benchmark_items = benchmark_items.mapInArrow(
        cgk.item_words, f"item_id {id_type}, words array<bigint>"
    )
    benchmark_items = materialize_to_parquet(
        benchmark_items.filter(F.size("words") >= max(min_words, 1)).withColumn(
            "item", F.xxhash64("words")
        )
    )
    distinct_items = materialize_to_parquet(
        benchmark_items.select("item", "words").distinct()
    )
    lengths = collect_bounded(
        distinct_items.select(F.size("words")).distinct(),
        MAX_ITEM_LENGTHS,
        "item lengths",
    )
    params_by_length = plan_search_params(
        [length for (length,) in lengths], edit_percent, recall
    )
    compute_signatures = partial(cgk.item_signatures, shapes=params_by_length)
    signatures = materialize_to_parquet(
        distinct_items.mapInArrow(
            compute_signatures, "item bigint, keys array<bigint>, pairs array<bigint>"
        )
    )

    bitmaps = spark.sparkContext.broadcast(
        (_build_bitmap(signatures, "pairs"), _build_bitmap(signatures, "keys"))
    )
    find_regions = partial(
        cgk.suspect_regions, shapes=set(params_by_length.values()), bitmaps=bitmaps
    )
    regions = materialize_to_parquet(
        select_texts(docs).mapInArrow(find_regions, REGION_SCHEMA)
    )
    candidates = materialize_to_parquet(_items_hit(regions, signatures))

    join_on_item = partial(
        salted_join,
        frequent=find_hot_keys(candidates, ["item"]),
        row_key=F.col("doc_id"),
        how="inner",
    )
    best_matches = (
        join_on_item(
            candidates.join(regions.drop("keys"), REGION_KEY_COLUMNS),
            distinct_items.withColumnRenamed("words", "item_words"),
        )
        .mapInArrow(
            cgk.closest_matches,
            "doc_id bigint, item bigint, edits bigint, end_word bigint",
        )
        .groupBy("doc_id", "item")
        .agg(F.min(F.struct("edits", "end_word")).alias("best"))
    )
    item_ids = benchmark_items.select(
        "item", "item_id", F.size("words").cast("bigint").alias("item_words")
    ).distinct()
    matches = join_on_item(best_matches, item_ids).select(
        "doc_id", "item_id", "item_words", "best.*"
    )
    return matches.filter(100 * F.col("edits") <= edit_percent * F.col("item_words"))


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the documents listed in the ``matches`` from ``find_contamination``, preserving all columns."""
    return exclude_docs(docs, matches)


def plan_search_params(
    item_lengths: Iterable[int], edit_percent: int, recall: float
) -> dict[int, cgk.SearchParams]:
    """Choose search parameters per passage length. Lengths are bucketed in 25% steps, with one pass per bucket."""
    widths = [1]
    while widths[-1] < cgk.MAX_WINDOW:
        widths.append(math.ceil(widths[-1] * 1.25))
    lengths_by_width = defaultdict(list)
    for n_words in item_lengths:
        for length in {end - start for start, end in cgk.passage_bounds(n_words)}:
            lengths_by_width[max(width for width in widths if width <= length)].append(
                (length, n_words)
            )

    params_by_length = {}
    for width, bucket in lengths_by_width.items():
        edits_by_length = {length: length * edit_percent // 100 for length, _ in bucket}
        max_length = max(edits_by_length)
        max_match_length = (
            max(n_words for _, n_words in bucket) * (100 + edit_percent) // 100
        )
        min_bigrams = min(
            length - 1 - 2 * max_edits for length, max_edits in edits_by_length.items()
        )
        n_walks = walks_for_recall(
            width, max_length, edits_by_length[max_length], recall
        )
        params_by_length |= dict.fromkeys(
            edits_by_length,
            cgk.SearchParams(width, max_length, min_bigrams, max_match_length, n_walks),
        )
    return params_by_length


@cache
def walks_for_recall(width: int, length: int, edits: int, recall: float) -> int:
    """Estimate the number of walks needed to reach ``recall`` by simulating random edits to random passages.

    The embedding's theoretical bounds are too conservative to be useful. The simulation only counts the window at the
    start of each edited copy, so the actual search, which tries every offset, achieves higher recall.
    """
    rng = np.random.RandomState([width, length, edits])
    passages = rng.randint(1, 2**64, (TRIALS, length), np.uint64)
    edited_passages = rng.randint(1, 2**64, (TRIALS, length), np.uint64)
    for passage, edited in zip(passages, edited_passages, strict=True):
        words = list(passage)
        for pos in sorted(rng.choice(length, edits, replace=False), reverse=True):
            n_deleted, n_inserted = ((1, 1), (1, 0), (0, 1))[rng.randint(3)]
            words[pos : pos + n_deleted] = rng.randint(1, 2**64, n_inserted, np.uint64)
        edited[: len(words)] = words[:length]

    starts, n_walks = np.arange(TRIALS) * length, 1
    while n_walks <= MAX_WALKS:
        keys = [
            cgk.compute_lsh_keys(side.ravel(), starts, starts + length, width, n_walks)
            for side in (passages, edited_passages)
        ]
        if (keys[0] == keys[1]).any(axis=1).mean() >= recall:
            return n_walks
        n_walks = math.ceil(n_walks * 1.5)
    raise ValueError(
        f"{MAX_WALKS} walks do not reach a recall of {recall} at {edits} edits in {length} words."
    )


def _items_hit(regions: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return the distinct pairs of region (``REGION_KEY_COLUMNS``) and ``item`` that share an LSH key."""
    key = F.explode("keys").alias("key")
    region_keys = regions.select(*REGION_KEY_COLUMNS, key)
    item_keys = signatures.select("item", key)
    candidates = salted_join(
        region_keys,
        item_keys,
        find_hot_keys(region_keys, ["key"]),
        F.col("doc_id"),
        "inner",
    )
    return candidates.select(*REGION_KEY_COLUMNS, "item").distinct()


def _build_bitmap(signatures: DataFrame, name: str) -> np.ndarray:
    """Build a bitmap with a bit set for each hash in array column ``name``. Saturation only affects performance."""
    n_entries = signatures.agg(F.sum(F.size(name))).first()[0] or 1
    n_bits = min(2 ** (n_entries * BITS_PER_ENTRY).bit_length(), MAX_BITMAP_BITS)
    bit_positions = signatures.select(F.explode(name).alias("hash")).selectExpr(
        f"hash & {n_bits - 1} AS bit"
    )
    nonzero_blocks = (
        bit_positions.groupBy(F.expr("bit div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return bitmap
