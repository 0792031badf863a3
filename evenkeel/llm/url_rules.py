"""URL filtering by hashed host-suffix/path-prefix expressions.

Matching hosts by suffix and paths by prefix is turned into an equi-join by expanding each URL into the host suffixes
and path prefixes that a rule could match. The join key is the first four bytes of the SHA-256 digest, and each
candidate match is verified against the full digest.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.quoting import column, quote_identifier
from evenkeel.llm.corpus import text_or_empty
from evenkeel.operators.skew import skew_aware_left_join
from evenkeel.runtime import collect_bounded

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
MAX_RULE_SHAPES = 100_000


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    key: str = "page_id",
    url: str = "url",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return each page's ``key``, ``host``, ``path``, best matching ``rule`` (or null) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``), and may be of any size. A rule matches
    its host and all subdomains if its path is a prefix of the URL's. Precedence goes to the longest rule, then the
    longest host, then ``block``. If no rule matches, the verdict is ``default``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs from
    the end of the host up to ``?`` or ``#``.

    Edge cases: a null URL, or one without ``://``, has an empty host and path. Duplicate rows are reported once, and a
    null key is treated as a regular key. A rule with a null path matches every path; one with no host or no valid
    verdict is ignored.
    """
    rules = _filter_valid_rules(rules)
    rule_shapes = rules.select(
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")
    ).distinct()
    rule_shapes = collect_bounded(
        rule_shapes,
        MAX_RULE_SHAPES,
        "combinations of host depth and path length in the rules",
    )
    host_depths, path_lengths = (
        F.lit(sorted({shape[i] for shape in rule_shapes}) or [0]) for i in (0, 1)
    )

    host, path = (
        F.regexp_extract(
            text_or_empty(quote_identifier(url)), HOST_AND_PATH_PATTERN, group
        )
        for group in (1, 2)
    )
    suffixes = F.transform(
        host_depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    prefixes = F.transform(path_lengths, lambda length: F.left("path", length))
    url_hashes = (
        pages.select(
            column(key).alias("page"),
            _ascii_lower(host).alias("host"),
            path.alias("path"),
        )
        .withColumn("suffix", F.explode(F.array_distinct(suffixes)))
        .withColumn("prefix", F.explode(F.array_distinct(prefixes)))
        .select(
            "page",
            "host",
            "path",
            _digest(F.concat("suffix", "prefix")).alias("digest"),
        )
        .withColumn("short", F.substring("digest", 1, prefix_bytes))
    )
    candidates = skew_aware_left_join(
        url_hashes, _group_by_hash_prefix(rules, prefix_bytes), ["short"], F.col("page")
    )
    matched_rules = F.filter("rules", lambda rule: rule["digest"] == F.col("digest"))
    best_matches = candidates.groupBy("page", "host", "path").agg(
        F.max(F.array_max(matched_rules["precedence"])).alias("winner")
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return best_matches.select(
        F.col("page").alias(key), "host", "path", "winner.rule", verdict
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Return the distinct rules that have a valid verdict and whose text splits unambiguously into host and path."""
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    is_well_formed = F.col("host").rlike(r"\A[^/]+\z") & F.col("path").rlike(
        r"\A(/|\z)"
    )
    return rules.filter(
        is_well_formed & F.col("verdict").isin("allow", "block")
    ).distinct()


def _group_by_hash_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Group rules by hash prefix, collecting each rule's full digest and precedence sort key."""
    rule_text = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule_text).alias("length"),
        F.length("host").alias("host"),
        rule_text.alias("rule"),
        "verdict",
    )
    hashed_rules = rules.select(
        _digest(rule_text).alias("digest"), precedence.alias("precedence")
    )
    hash_prefix = F.substring("digest", 1, prefix_bytes).alias("short")
    return hashed_rules.groupBy(hash_prefix).agg(
        F.collect_list(F.struct("digest", "precedence")).alias("rules")
    )
