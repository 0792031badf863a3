"""Quality rules: fixed limits on length and repetition, then robust outlier rejection per language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.quoting import column
from evenkeel.llm.corpus import (
    WORD_PATTERN,
    materialize_to_parquet,
    select_texts,
    exclude_docs,
    split_words,
)
from evenkeel.llm.robust import chi_square_quantile, fit_mcd, with_distance
from evenkeel.operators.skew import skew_aware_left_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Maps each feature expression, transformed to be roughly normal, to a floor on its standard deviation.
# Without these floors, one symbol would make a document an outlier in a source where most documents have none.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_non_letters / word_chars))": 0.08,
    "log1p(n_distinct_words) / log1p(n_words)": 0.03,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
}


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with word, character and line counts. Words are delimited by ASCII whitespace.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by any eight-word window that occurs more
    than once in the text.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = texts.withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    ).withColumn("joined", F.concat_ws("", words))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length("joined"),
        "n_symbols": F.regexp_count("joined", F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count("joined", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("joined", F.lit(r"\P{L}")),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
    }
    passthrough_cols = [name for name in texts.columns if name != "text"]
    return _with_repeats(tokenized).select(
        *passthrough_cols,
        *[value.cast("bigint").alias(name) for name, value in counts.items()],
    )


def evaluate_quality(
    docs: DataFrame,
    language: str = "lang",
    source: str = "source",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    confidence: float = 0.9999,
    support: float = 0.75,
    min_group_size: int = 30,
) -> DataFrame:
    """Return each document's ``COUNT_COLUMNS``, ``base_failed`` and ``kept`` flags, and Mahalanobis ``distance``.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them in repeated windows. The rest are scored against the minimum covariance determinant (MCD) estimate for their
    language and source, and kept unless they exceed the ``confidence`` quantile of a normal population.

    Estimates are fitted on deduplicated ``FEATURES`` vectors, so duplicates cannot dominate the fit. A source with
    fewer than ``min_group_size`` distinct vectors falls back to the estimate for its language. If the language also
    has too few, the distance is null and the document is kept.

    Edge cases: a null language or source forms its own group. A text without words fails the base rules. Duplicate
    rows each get the same verdict.
    """
    group_cols = [column(language).alias("language"), column(source).alias("source")]
    scope_keys = [
        F.to_json(F.struct(*group_cols[:depth]), {"ignoreNullFields": "false"})
        for depth in (1, 2)
    ]
    text_stats = materialize_to_parquet(
        text_statistics(
            select_texts(
                docs, scope_keys[0].alias("wide"), scope_keys[1].alias("narrow")
            )
        )
    )

    too_short = F.col("n_words") < max(min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    feature_cols = {
        f"x{i}": F.when(~F.col("base_failed"), F.expr(feature))
        for i, feature in enumerate(FEATURES)
    }
    doc_features = text_stats.withColumn(
        "base_failed", too_short | too_repetitive
    ).withColumns(feature_cols)
    grouped_by_vector = doc_features.filter("NOT base_failed").groupBy(
        "wide", "narrow", *feature_cols
    )
    distinct_vectors = materialize_to_parquet(
        grouped_by_vector.agg(F.min("doc_id").alias("doc_id"))
    )

    scope = (
        F.when(F.count("*") >= min_group_size, F.col("narrow"))
        .otherwise(F.col("wide"))
        .alias("scope")
    )
    scope_lookup = materialize_to_parquet(
        distinct_vectors.groupBy("wide", "narrow").agg(scope, F.count("*").alias("n"))
    )
    estimates = fit_mcd(
        materialize_to_parquet(
            _points_by_scope(distinct_vectors, scope_lookup, min_group_size)
        ),
        list(FEATURES.values()),
        support,
    )

    scoped_features = skew_aware_left_join(
        doc_features,
        scope_lookup.select("narrow", "scope"),
        ["narrow"],
        F.col("doc_id"),
    )
    is_outlier = F.coalesce(
        F.col("squared_distance") > chi_square_quantile(confidence, len(FEATURES)),
        F.lit(False),
    )
    return with_distance(scoped_features, estimates, len(FEATURES)).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & ~is_outlier).alias("kept"),
        F.round(F.sqrt("squared_distance"), 6).alias("distance"),
    )


def drop_low_quality(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` rejected by the ``verdicts`` from ``evaluate_quality``, preserving all columns."""
    return exclude_docs(docs, verdicts.filter("NOT kept"))


def _points_by_scope(
    distinct_vectors: DataFrame, scope_lookup: DataFrame, min_group_size: int
) -> DataFrame:
    """Assign each vector to the scopes to be fitted: its source if large, and its language if any source is small."""
    languages = scope_lookup.groupBy("wide").agg(
        F.sum("n").alias("total"), F.min("n").alias("least")
    )
    languages = languages.filter(
        (F.col("total") >= min_group_size) & (F.col("least") < min_group_size)
    )
    required_scopes = (
        scope_lookup.filter(F.col("n") >= min_group_size)
        .select("scope")
        .union(languages.select("wide"))
    )
    points = distinct_vectors.withColumn(
        "scope", F.explode(F.array("wide", "narrow"))
    ).drop("wide", "narrow")
    flagged_points = skew_aware_left_join(
        points,
        required_scopes.withColumn("needed", F.lit(True)),
        ["scope"],
        F.col("doc_id"),
    )
    return flagged_points.filter("needed").drop("needed")


def _with_repeats(tokenized: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start positions of windows that occur more than once, or null if there are none.

    A cheap hash check rules out most texts. Only the rest have their window strings built and sorted.
    """
    words, windows = F.col("words"), F.col("windows")
    n_windows = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(1), n_windows)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    def matches_neighbor(window: Column, i: Column) -> Column:
        return (window["text"] == F.get(windows, i - 1)["text"]) | (
            window["text"] == F.get(windows, i + 1)["text"]
        )

    has_duplicate_hash = F.when(
        n_windows > 1, F.size(F.array_distinct(hashes)) < n_windows
    )
    with_sorted_windows = tokenized.withColumn(
        "windows",
        F.when(has_duplicate_hash, F.sort_array(F.transform(starts, build_window))),
    )
    return with_sorted_windows.withColumn(
        "repeats", F.sort_array(F.filter(windows, matches_neighbor)["start"])
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at sorted ``starts``, clipping each at the next start to avoid overlap."""
    clipped_lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.coalesce(
        F.aggregate(clipped_lengths, F.lit(0), lambda acc, x: acc + x), F.lit(0)
    )
