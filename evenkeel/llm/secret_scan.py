"""Secret scanning by ownership frequency.

Patterns alone cannot distinguish a leaked credential from a tutorial's example key. Corpus frequency can: examples
appear in many owners' repositories, while a real credential is confined to its owner's. Each candidate is hashed and
classified by the number of distinct repositories and owners it appears under. The scan never outputs plaintext values.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.quoting import column
from evenkeel.llm.corpus import (
    drop_null_doc_ids,
    broadcast_if_small,
    materialize_to_parquet,
    select_texts,
)
from evenkeel.operators.skew import skew_aware_left_join


class Detector(NamedTuple):
    """A regex for one kind of secret. ``group`` captures the value and must end where the match ends."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", r"[0-9a-f]{32,}"),
)
# Too prone to false positives to report on a match alone: tokens with a well-known vendor prefix, passwords inside
# URLs, and long mixed-case strings with digits.
LOOSE_DETECTORS = (
    Detector(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza)[\w-]{20,}",
    ),
    Detector("url", r"://[^\s/:@]+:([^\s/@]{6,})(?=@)", 1),
    Detector(
        "opaque",
        r"(?<![\w+])(?=[\w+]{24})(?=[\w+]*[0-9])(?=[\w+]*[a-z])(?=[\w+]*[A-Z])[\w+]+",
    ),
)
# Keywords and sequential digits that indicate a placeholder value.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxxx|12345678"
)
MIN_DISTINCT_CHARS = 5
BLOCK_CHARS = 256


def find_candidates(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    detectors: tuple[Detector, ...] = BASE_DETECTORS + LOOSE_DETECTORS,
) -> DataFrame:
    """Return each detector's leftmost, non-overlapping matches whose value meets its minimum length.

    The columns are ``doc_id``, ``owner``, ``repository``, ``kind``, the value's ``start`` and ``end`` (code points,
    end exclusive), its ``value_sha256``, a heuristic flag for whether it is a ``plausible`` credential, and
    ``match_start``, the offset of the full match including any prefix, such as the variable name in an assignment.
    """
    ownership_cols = [
        column(owner).cast("string").alias("owner"),
        column(repository).cast("string").alias("repository"),
    ]
    matches = select_texts(docs, *ownership_cols).select(
        "*",
        *[
            _extract_matches(detector).alias(f"matches_{i}")
            for i, detector in enumerate(detectors)
        ],
    )
    offset_deltas = F.concat(
        *[
            _match_offset_deltas(detector, F.col(f"matches_{i}"))
            for i, detector in enumerate(detectors)
        ]
    )
    value = F.col("value")
    candidates = matches.select(
        "doc_id", "owner", "repository", F.inline_outer(offset_deltas)
    ).filter(F.col("kind").isNotNull())
    candidates = candidates.withColumns(
        {
            "length": F.length(value),
            "value_sha256": F.sha2(value, 256),
            "plausible": (
                F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARS
            )
            & ~value.rlike(PLACEHOLDER_PATTERN),
        }
    )
    partition_cols = ["doc_id", "owner", "repository", "kind"]
    return (
        candidates.drop("value")
        .repartition("doc_id")
        .distinct()
        .withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy(*partition_cols).orderBy("number")
            ),
        )
        .filter(F.col("length") >= F.col("min_length"))
        .withColumns(
            {
                "start": F.col("end") - F.col("length"),
                "match_start": F.col("end") - F.col("match_length"),
            }
        )
        .select(
            *partition_cols, "start", "end", "value_sha256", "plausible", "match_start"
        )
    )


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 5,
    example_repositories: int = 10,
) -> DataFrame:
    """Find candidate secrets and classify each by how many owners and repositories contain its value.

    The columns are ``doc_id``, ``kind``, ``start``, ``end``, ``value_sha256``, ``n_owners``, ``n_repositories``,
    ``verdict`` and ``match_start``. A value is an ``example`` if it appears under at least ``example_owners`` owners in
    at least ``example_repositories`` repositories. Otherwise it is ``live``, unless it looks like a ``placeholder``.
    By default each document is treated as a separate repository, owned by its source.

    Edge cases: null owners count as one owner, and an owner's null repositories as one repository. Duplicate rows
    count once. An empty text has no candidates.
    """
    candidates = materialize_to_parquet(find_candidates(docs, owner, repository))
    # Aggregate in stages to avoid skew from values that appear in a large fraction of the corpus.
    value_locations = candidates.select(
        "value_sha256", "owner", "repository"
    ).distinct()
    ownership_counts = (
        value_locations.groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    is_example = (F.col("n_owners") >= example_owners) & (
        F.col("n_repositories") >= example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("plausible"), "live")
        .otherwise("placeholder")
    )
    findings = skew_aware_left_join(
        candidates, ownership_counts, ["value_sha256"], F.col("doc_id")
    ).withColumn("verdict", verdict)
    return findings.select(
        "doc_id",
        "kind",
        "start",
        "end",
        "value_sha256",
        "n_owners",
        "n_repositories",
        "verdict",
        "match_start",
    )


def redact_secrets(
    docs: DataFrame,
    findings: DataFrame,
    mask: str = "<SECRET>",
    length: str = "n_chars",
) -> DataFrame:
    """Replace the ``live`` findings from ``scan_secrets`` with ``mask``, merging overlapping spans.

    The column named by ``length`` is updated if present. All columns are preserved, and rows without a live finding
    are unchanged, even if their text is null. Runtime is linear in text length, regardless of the number of findings.
    """
    doc_gaps = broadcast_if_small(
        materialize_to_parquet(
            _gaps_between(findings.filter(F.col("verdict") == "live"))
        )
    )
    text = F.col("row.text")
    unmasked_segments = F.array_append(
        _extract_span_texts(text, F.col("gaps")), F.substr(text, F.col("last_end") + 1)
    )
    redacted_row = F.col("row").withField("text", F.col("redacted"))
    if length in docs.columns:
        redacted_row = redacted_row.withField(
            length, F.length("redacted").cast(docs.schema[length].dataType)
        )
    return (
        drop_null_doc_ids(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(doc_gaps, "doc_id", "left")
        .withColumn(
            "redacted",
            F.when(F.col("gaps").isNotNull(), F.array_join(unmasked_segments, mask)),
        )
        .select(
            F.when(F.col("redacted").isNull(), F.col("row"))
            .otherwise(redacted_row)
            .alias("row")
        )
        .select("row.*")
    )


def _gaps_between(spans: DataFrame) -> DataFrame:
    """For each document, return the ``gaps`` before each group of overlapping spans and the maximum end, ``last_end``."""
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("start")
    covered_end = F.col("covered")
    gap = F.when(
        start >= covered_end, F.struct(covered_end.alias("start"), start.alias("end"))
    )
    return (
        spans.withColumn(
            "covered", F.coalesce(F.max("end").over(preceding_rows), F.lit(0))
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(gap)).alias("gaps"),
            F.max("end").alias("last_end"),
        )
    )


def _extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract each span's text. Indexing into UTF-8 requires a scan, so each span reads only the blocks it overlaps."""

    def extract_span(blocks: Column, span: Column) -> Column:
        first_block, last_block = (
            F.floor(span[bound] / BLOCK_CHARS).cast("int") for bound in ("start", "end")
        )
        block_text = F.concat_ws(
            "", F.slice(blocks, first_block + 1, last_block - first_block + 1)
        )
        return F.substring(
            block_text, span["start"] % BLOCK_CHARS + 1, span["end"] - span["start"]
        )

    # Pass the blocks as a lambda argument so Spark does not split the text again for every span.
    wrapped_blocks = F.array(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), 0)
    )
    return F.flatten(
        F.transform(
            wrapped_blocks,
            lambda blocks: F.transform(spans, lambda span: extract_span(blocks, span)),
        )
    )


def _extract_matches(detector: Detector) -> Column:
    return F.regexp_extract_all("text", F.lit(detector.pattern), 0)


def _match_offset_deltas(detector: Detector, matches: Column) -> Column:
    """Return each match's value and its end offset relative to the end of the previous match.

    Spark has no function for the positions of all matches, but splitting on the same pattern gives the gaps.
    """
    gaps = F.split("text", detector.pattern)
    values = F.regexp_extract_all("text", F.lit(detector.pattern), detector.group)
    segments = F.arrays_zip(
        gaps.alias("gap"), matches.alias("match"), values.alias("value")
    )

    def build_match_struct(segment: Column, index: Column) -> Column:
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.min_length).alias("min_length"),
            index.alias("number"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            F.length(segment["match"]).alias("match_length"),
            segment["value"].alias("value"),
        )

    return F.when(
        F.size(matches) > 0,
        F.transform(F.slice(segments, 1, F.size(matches)), build_match_struct),
    ).otherwise(F.array())
