"""An exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

Similar documents are grouped, and the matrix records which tokens (hashed shingles) each group contains. A document's
match count in a group's row is an upper bound on its overlap with every member, so only groups whose bound reaches the
threshold become candidates for exact comparison.

A matrix of all tokens would be as large as the corpus, so it indexes only each set's *prefix*: the first
``1 - threshold + margin`` of its tokens under any global ordering. The prefixes of two linked sets share at least
``margin`` times the size of the larger set. This prefix filter has no false negatives, and is applied twice:

1. In hash order, against the union of the whole corpus. This prunes most documents before their sets are materialized.
2. Rarest token first, against each group. Boilerplate sorts last, so it does not make unrelated documents candidates.

A large cluster of near duplicates turns its tokens and its group into hot keys, so every join on either is salted.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.quoting import column
from evenkeel.llm.components import connected_components
from evenkeel.llm.corpus import (
    broadcast_if_small,
    materialize_to_parquet,
    select_texts,
    tidy,
    exclude_docs,
)
from evenkeel.llm.kernels.shingles import compare_blocks, shingle_sets
from evenkeel.operators.skew import (
    hot_keys_from_counts,
    skew_aware_left_join,
    salted_join,
)

MARGIN = Fraction(1, 10)
TOKEN_SET_SCHEMA = "size bigint, digest binary, tokens array<bigint>"
# Each member counts as at least this many tokens when sizing blocks, which bounds the width of a block's bit matrix.
MIN_MEMBER_TOKENS = 256


@tidy
def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_tokens: int = 2**18,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and number of linked documents, ``n_links``.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with A-Z lowercased. Two documents
    are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest ``doc_id`` in the
    connected component. Identical sets are deduplicated before comparison. A group's members and its query documents
    are split into blocks of about ``block_tokens``, so the work per task is bounded regardless of group size, and pairs
    are never materialized.

    Members of a large group that are close to its consensus set provably form a clique, so their links are counted
    without pairwise comparison. If ``count_links`` is false, ``n_links`` is omitted and comparisons are instead skipped
    within the larger set of members linked to the group's pivot. The components are the same either way.

    Edge cases: a text shorter than ``shingle_words`` has a single shingle of all its words. A null or wordless text has
    no shingles and no links. Duplicate rows are treated like any other copy, and each appears in the output.
    """
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    if not 0 < min_jaccard <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie above 0 and at most at 1, and a shingle needs a word."
        )
    margin = min(MARGIN, min_jaccard)
    prefix_fraction = 1 - min_jaccard + margin

    texts = select_texts(docs)
    shingle_fn = partial(shingle_sets, width=shingle_words)
    prefiltered = _prefilter_candidates(
        texts.mapInArrow(
            partial(shingle_fn, share=prefix_fraction),
            f"doc_id bigint, {TOKEN_SET_SCHEMA}",
        ),
        prefix_fraction,
        margin,
    )
    candidates = broadcast_if_small(
        prefiltered.filter("is_hopeful").select("doc_id", "copies")
    )
    candidate_texts = texts.join(candidates, "doc_id").dropDuplicates(["doc_id"])
    token_sets = materialize_to_parquet(
        candidate_texts.mapInArrow(
            partial(shingle_fn, share=Fraction(1)),
            f"doc_id bigint, copies bigint, {TOKEN_SET_SCHEMA}",
        )
    )
    links = _find_similarity_links(
        token_sets, min_jaccard, margin, count_links, block_tokens
    )

    classes_by_digest = _build_similarity_classes(
        prefiltered.filter("copies IS NOT NULL"), links
    )
    classes = skew_aware_left_join(
        prefiltered.select("doc_id", "size", "digest"),
        classes_by_digest,
        ["digest"],
        F.col("doc_id"),
    )
    return classes.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to the row with the smallest id in each of the ``similarity_classes``, with all columns."""
    duplicates = materialize_to_parquet(
        classes.groupBy("doc_id", "component_id")
        .count()
        .filter("doc_id != component_id OR count > 1")
    )
    unique_docs = exclude_docs(docs, duplicates)
    repeated_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    rows = docs.select("doc_id", F.struct(*map(column, docs.columns)).alias("row"))
    rows = rows.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return unique_docs.union(
        rows.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def _ceil_size_fraction(share: Fraction) -> Column:
    """Compute ``ceil(share * size)`` from the ``size`` column using integer arithmetic."""
    return F.expr(
        f"(size * {share.numerator} + {share.denominator - 1}) div {share.denominator}"
    )


def _build_postings(token_sets: DataFrame, *columns: str) -> DataFrame:
    return token_sets.select(*columns, F.explode("tokens").alias("token"))


def _document_frequencies(token_sets: DataFrame) -> DataFrame:
    return (
        _build_postings(token_sets, "doc_id")
        .groupBy("token")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("first"))
    )


@tidy
def _prefilter_candidates(
    sketches: DataFrame, prefix_fraction: Fraction, margin: Fraction
) -> DataFrame:
    """Return each document's ``size`` and ``digest``, plus ``copies`` for the smallest id with each distinct set.

    That document is flagged as a candidate (``is_hopeful``) if enough of its prefix tokens also occur in other sets.
    Counting its unshared tokens instead of the shared ones avoids a join on token.
    """
    sketches = materialize_to_parquet(sketches)
    dedup_aggs = [F.min("doc_id").alias("original"), F.count("*").alias("copies")]
    representatives = materialize_to_parquet(
        sketches.filter("size > 0").groupBy("digest").agg(*dedup_aggs)
    )
    annotated = skew_aware_left_join(
        sketches, representatives.filter("copies > 1"), ["digest"], F.col("doc_id")
    )
    unshared_tokens = _document_frequencies(
        annotated.filter("original IS NULL OR original = doc_id")
    ).filter("holders = 1")
    has_min_overlap = _ceil_size_fraction(prefix_fraction) - F.coalesce(
        "count", F.lit(0)
    ) >= _ceil_size_fraction(margin)
    return (
        sketches.join(
            representatives.selectExpr("original AS doc_id", "copies"), "doc_id", "left"
        )
        .join(
            unshared_tokens.groupBy(F.col("first").alias("doc_id")).count(),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            "size",
            "digest",
            "copies",
            (F.col("copies").isNotNull() & has_min_overlap).alias("is_hopeful"),
        )
    )


def _group_by_prefix_tokens(
    shared_postings: DataFrame, prefix_fraction: Fraction, margin: Fraction
) -> DataFrame:
    """Return each set's ``group`` and its rarest-first prefix ``tokens``, excluding tokens unique to that set.

    The group is the smallest ``doc_id`` containing the most frequent of these tokens, which is usually the same for
    near duplicates. A poor grouping affects performance but not correctness.
    """
    ranked = (
        shared_postings.repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "token", "first"))).alias(
                "ranked"
            )
        )
    )
    prefix_length = (
        _ceil_size_fraction(prefix_fraction) - (F.col("size") - F.size("ranked"))
    ).cast("int")
    return ranked.filter(prefix_length >= _ceil_size_fraction(margin)).select(
        "doc_id",
        "size",
        F.element_at("ranked.first", prefix_length).alias("group"),
        F.slice("ranked.token", 1, prefix_length).alias("tokens"),
    )


def _find_similarity_links(
    token_sets: DataFrame,
    threshold: Fraction,
    margin: Fraction,
    count_links: bool,
    block_tokens: int,
) -> DataFrame:
    """Return links as rows of ``doc_id``, ``other`` and ``n_links``, in the format of ``compare_blocks``."""
    shared_tokens = materialize_to_parquet(
        _document_frequencies(token_sets).filter("holders > 1")
    )
    hot_tokens = hot_keys_from_counts(shared_tokens.select("token", "holders"))
    shared_postings = salted_join(
        _build_postings(token_sets, "doc_id", "size"),
        shared_tokens,
        hot_tokens,
        F.col("doc_id"),
        "inner",
    )
    prefixes = materialize_to_parquet(
        _group_by_prefix_tokens(shared_postings, 1 - threshold + margin, margin)
    )

    large_groups = _find_large_groups(prefixes, token_sets, block_tokens)
    if large_groups is None:
        known_links = None
        prefixes = prefixes.withColumn("pivot", F.lit(None).cast("bigint"))
    else:
        known_links = materialize_to_parquet(
            _find_cliques(large_groups, threshold)
            if count_links
            else _find_pivot_links(large_groups, threshold)
        )
        prefixes = materialize_to_parquet(
            prefixes.join(known_links.drop("n_links"), "doc_id", "left")
        )
    members = prefixes.withColumn("group", F.struct("group", "pivot"))
    queries = materialize_to_parquet(
        _find_candidate_groups(members, hot_tokens, threshold, margin)
    )
    tile_assignments = materialize_to_parquet(
        _assign_tiles(members, queries, block_tokens)
    )
    verified_links = materialize_to_parquet(
        tile_assignments.join(token_sets.select("doc_id", "copies", "tokens"), "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "is_query")
        .mapInArrow(
            partial(compare_blocks, threshold=threshold),
            "doc_id bigint, other bigint, n_links bigint",
        )
    )
    return verified_links if known_links is None else verified_links.union(known_links)


def _n_blocks(block_tokens: int, condition: Column) -> Column:
    return F.ceil(
        F.sum(F.when(condition, F.greatest("size", F.lit(MIN_MEMBER_TOKENS))))
        / block_tokens
    )


def _find_large_groups(
    prefixes: DataFrame, token_sets: DataFrame, block_tokens: int
) -> DataFrame | None:
    """Return the token sets of multi-block groups with ``n_members`` and ``pivot``, or None if there are none.

    The pivot is the member with the smallest proportion of unshared tokens.
    """
    pivot = F.max_by(
        "doc_id", F.struct(F.size("tokens") / F.col("size"), "doc_id")
    ).alias("pivot")
    is_large = (_n_blocks(block_tokens, F.lit(True)) > 1).alias("is_large")
    pivots = materialize_to_parquet(
        prefixes.groupBy("group")
        .agg(pivot, F.count("*").alias("n_members"), is_large)
        .filter("is_large")
    )
    if pivots.isEmpty():
        return None
    members = (
        skew_aware_left_join(prefixes, pivots, ["group"], F.col("doc_id"))
        .select("doc_id", "pivot", "n_members")
        .dropna()
    )
    return token_sets.join(
        broadcast_if_small(materialize_to_parquet(members)), "doc_id"
    )


def _with_centre_overlap(large_groups: DataFrame, centres: DataFrame) -> DataFrame:
    """Add ``overlap``, the number of tokens each member shares with its group's ``centre``."""
    overlap = F.size(F.array_intersect("tokens", "centre")).cast("bigint")
    return skew_aware_left_join(
        large_groups, centres, ["pivot"], F.col("doc_id")
    ).withColumn("overlap", overlap)


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= size_sum * threshold.numerator
    )


def _find_pivot_links(large_groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the members linked to their ``pivot``. ``n_links`` counts only that link, not those between members."""
    members = _with_centre_overlap(
        large_groups,
        large_groups.filter("doc_id = pivot").selectExpr("pivot", "tokens AS centre"),
    )
    linked_members = members.filter(
        _meets_jaccard_threshold(
            F.col("overlap"), F.col("size") + F.size("centre"), threshold
        )
    )
    return linked_members.select("doc_id", "pivot", F.lit(1).alias("n_links"))


def _find_cliques(large_groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return members that provably form a clique, with its smallest id as ``pivot`` and their ``n_links`` within it.

    The centre C holds the tokens found in a majority of members, so it is at most twice the average member's size. Two
    sets A and B share at least ``overlap(A, C) + overlap(B, C) - |C|`` tokens. The threshold test is linear in overlap
    and sizes, so any two sets pass it if each passes against itself using that lower bound.
    """
    token_counts = (
        _build_postings(large_groups, "pivot", "n_members")
        .groupBy("pivot", "n_members", "token")
        .count()
    )
    centres = (
        token_counts.filter("2 * count > n_members")
        .groupBy("pivot")
        .agg(F.collect_list("token").alias("centre"))
    )
    in_clique = _meets_jaccard_threshold(
        2 * F.col("overlap") - F.size("centre"), 2 * F.col("size"), threshold
    )
    clique_members = materialize_to_parquet(
        _with_centre_overlap(large_groups, centres)
        .filter(in_clique)
        .select("doc_id", "copies", "pivot")
    )
    totals = clique_members.groupBy("pivot").agg(
        F.min("doc_id").alias("first"), F.sum("copies").alias("total")
    )
    members_with_totals = skew_aware_left_join(
        clique_members, totals, ["pivot"], F.col("doc_id")
    )
    return members_with_totals.selectExpr(
        "doc_id", "first AS pivot", "total - copies AS n_links"
    )


def _find_candidate_groups(
    members: DataFrame, hot_tokens: DataFrame, threshold: Fraction, margin: Fraction
) -> DataFrame:
    """Pair each set with every ``group`` whose matrix row matches enough of the set's prefix tokens.

    The larger set of a pair is the query, so a matrix cell counts only if its size range allows a smaller match.
    """
    cell_aggs = [
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.min("doc_id").alias("first"),
    ]
    postings = _build_postings(members, "doc_id", "size", "group")
    matrix = postings.groupBy("token", "group").agg(*cell_aggs)
    matches = salted_join(
        postings.withColumnRenamed("group", "home"),
        matrix,
        hot_tokens,
        F.col("doc_id"),
        "inner",
    )
    has_smaller = F.expr("smallest < size OR smallest = size AND first < doc_id")
    in_size_range = has_smaller & (F.col("largest") >= _ceil_size_fraction(threshold))
    already_linked = (F.col("home") == F.col("group")) & F.col("home.pivot").isNotNull()
    overlap_bounds = (
        matches.filter(in_size_range & ~already_linked)
        .groupBy("doc_id", "size", "group")
        .count()
    )
    return overlap_bounds.filter(F.col("count") >= _ceil_size_fraction(margin)).drop(
        "count"
    )


def _assign_tiles(
    members: DataFrame, queries: DataFrame, block_tokens: int
) -> DataFrame:
    """Assign documents to the tiles of candidate groups. A ``tile`` pairs a block of members with a lane of queries."""
    is_query = F.col("is_query")
    group_docs = queries.withColumn("is_query", F.lit(True)).union(
        members.select(*queries.columns, F.lit(False))
    )
    grid_aggs = [
        _n_blocks(block_tokens, ~is_query).alias("n_blocks"),
        _n_blocks(block_tokens, is_query).alias("n_lanes"),
    ]
    candidate_groups = materialize_to_parquet(
        group_docs.groupBy("group")
        .agg(*grid_aggs, F.count("*").alias("n_visitors"))
        .filter("n_lanes > 0")
    )

    def assign_buckets(count_col: str, is_hash_partitioned: Column) -> Column:
        hash_bucket = F.array(F.pmod(F.xxhash64("doc_id"), count_col))
        return F.explode(
            F.when(is_hash_partitioned, hash_bucket).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    return (
        salted_join(
            group_docs,
            candidate_groups,
            hot_keys_from_counts(candidate_groups.select("group", "n_visitors")),
            F.col("doc_id"),
            "inner",
        )
        .withColumn("block", assign_buckets("n_blocks", ~is_query))
        .withColumn("lane", assign_buckets("n_lanes", is_query))
        .select("doc_id", F.struct("group", "block", "lane").alias("tile"), is_query)
    )


def _build_similarity_classes(
    representatives: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``component_id`` and ``n_links`` by ``digest`` for every set that has a duplicate or a link."""
    roots = connected_components(links.select("doc_id", "other")).withColumnRenamed(
        "node", "doc_id"
    )
    links_and_roots = links.select("doc_id", "n_links").unionByName(
        roots, allowMissingColumns=True
    )
    link_stats = links_and_roots.groupBy("doc_id").agg(
        F.sum("n_links").alias("n_links"), F.min("root").alias("root")
    )
    classes = representatives.join(link_stats, "doc_id", "left").select(
        "digest",
        F.coalesce("root", "doc_id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return materialize_to_parquet(classes.filter("n_links > 0").distinct())
