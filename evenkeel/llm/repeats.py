"""Substring deduplication by recompression (Jeż, 2015).

Recompression repeatedly replaces runs and pairs of symbols with new symbols, so identical passages get the same parse
except near their boundaries. Each symbol is a hash of its content. Symbols are therefore consistent across tasks
without a shared dictionary, and all rounds run in a single stage.

The highest symbol inside a window is its *landmark*. Identical windows have identical landmarks, and adjacent windows
usually share one, so far fewer landmarks than windows are shuffled. If a landmark occurs once in the corpus, all its
windows are unique. Only windows with duplicate landmarks are verified, by hashing them in full and counting the hashes.

Both counts look for *unique* keys. This takes one aggregation and no join back on the key, so even a passage repeated
in a third of the corpus is partially aggregated within each task and causes no skew.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.corpus import materialize_to_parquet, select_texts
from evenkeel.llm.kernels.recompression import (
    cut_windows,
    landmark_stretches,
    named_windows,
)

SPAN_SCHEMA = "times bigint, doc_id bigint, first int, n_windows int"
RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>"


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace, and windows are compared by 96-bit hash without normalization. Duplicates are
    detected on the input text, and all occurrences are removed, including the first. Returns ``doc_id``, the remaining
    ``text`` with its whitespace preserved, the input's ``n_words``, ``n_removed`` and the ``removed`` word ranges.

    Edge cases: nothing is removed from texts shorter than a window, including null or empty ones. Duplicate rows count
    as duplicate text: each is returned with all its windows removed. Long texts are not truncated.
    """
    if window < 3:
        raise ValueError("A window needs at least three words.")
    texts = select_texts(docs)
    landmarks = texts.mapInArrow(
        partial(landmark_stretches, width=window), f"name bigint, {SPAN_SCHEMA}"
    )
    by_text_hash = texts.groupBy(F.unhex(F.sha2("text", 256)))
    canonical_docs = by_text_hash.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    doc_metadata = materialize_to_parquet(
        canonical_docs.select("doc_id", "copies").join(
            _find_unique_spans(landmarks, ["name"]), "doc_id", "left"
        )
    )

    # Both passes reuse the same shuffle of the texts. Identical texts are hashed once, weighted by their copy count.
    annotated_texts = texts.join(doc_metadata, "doc_id", "left")
    windows = annotated_texts.filter(F.col("copies").isNotNull()).mapInArrow(
        partial(named_windows, width=window),
        f"name bigint, checksum int, {SPAN_SCHEMA}",
    )
    verified_spans = _find_unique_spans(
        windows, ["name", "checksum"]
    ).withColumnRenamed("cleared", "verified")
    unique_spans = F.flatten(F.array_compact(F.array("cleared", "verified"))).alias(
        "cleared"
    )
    texts_with_spans = annotated_texts.join(verified_spans, "doc_id", "left").select(
        "doc_id", "text", unique_spans
    )
    return texts_with_spans.mapInArrow(
        partial(cut_windows, width=window), RESULT_SCHEMA
    )


def _find_unique_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each document, collect the spans whose key occurs only once in the corpus into ``cleared``."""
    span_aggs = [F.min(name).alias(name) for name in ("doc_id", "first", "n_windows")]
    return (
        spans.groupBy(*keys)
        .agg(F.sum("times").alias("times"), *span_aggs)
        .filter("times = 1")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "n_windows")).alias("cleared"))
    )
