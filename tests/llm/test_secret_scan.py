"""Tests for secret scanning and redaction. All credentials in this module are fake."""

import hashlib
import random
import re

from evenkeel.llm import queries
from evenkeel.llm.secret_scan import BLOCK_CHARS, redact_secrets, scan_secrets
from evenkeel.runtime import create_small_df
from tests.llm.corpora import create_documents_df, create_empty_documents_df, read_texts

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def generate_fake_hex(seed):
    return hashlib.sha1(str(seed).encode()).hexdigest()


def reference_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_base_spans_match_reference_regex_search(spark, tiny_dir, tmp_path):
    rng = random.Random(3)
    fragments = ["TOKEN", "api_key", "passwd", "=", ": ", '"', " ", "\n", "😀", "é"]
    fragments += ["AKIA", "QQ77QQ77", "abc", "0f" * 8, "ſecret"]
    texts = [
        None,
        "",
        " x" * 200_000 + " secret=abcdefgh",
        *read_texts(tiny_dir).values(),
    ]
    texts += ["".join(rng.choices(fragments, k=120)) for _ in range(150)]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    assert len(rows) == len(texts) and all(
        sum(row[i] for row in rows) > 20 for i in (1, 2, 3)
    )
    for row, text in zip(rows, texts):
        spans = reference_spans(text)
        assert row[1:4] == tuple(
            sum(span.startswith(rule[0]) for span in spans) for rule in REFERENCE_RULES
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    create_documents_df(spark, [f'😀 token = "{generate_fake_hex(1)}"']).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (row,) = queries.secret_spans(spark, str(tmp_path)).collect()
    assert row.spans == "assign:2:51,hex:11:51"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    texts = (
        [generate_fake_hex("tutorial")] * 12
        + [generate_fake_hex("own")] * 12
        + ["password = your_password_here"]
    )
    sources = [f"owner{n % 6}" for n in range(12)] + [None] * 13
    docs = create_documents_df(spark, texts, sources=sources)
    rows = sorted(scan_secrets(docs.union(docs)).collect())
    actual = [(row.n_owners, row.n_repositories, row.verdict) for row in rows]
    assert actual == [(6, 12, "example")] * 12 + [(1, 12, "live")] * 12 + [
        (1, 1, "placeholder")
    ]


def test_redacts_only_live_credentials(spark):
    cases = {
        None: None,
        "": "",
        f'é token = "{generate_fake_hex(1)}" 😀 {generate_fake_hex(2)}': 'é token = "<SECRET>" 😀 <SECRET>',
        "ghp_"
        + "Qw7" * 6
        + "Zk9x then db://ann:plum42pie@host": "<SECRET> then db://ann:<SECRET>@host",
        f"secret=x-{generate_fake_hex(3)}-y.": "secret=<SECRET>",
        "token: xxxxxxxxxx": "token: xxxxxxxxxx",
    }
    docs = create_documents_df(spark, list(cases))
    redacted_df = redact_secrets(docs, scan_secrets(docs))
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_redaction_handles_block_boundaries_and_overlapping_spans(spark):
    text = "".join(random.Random(5).choices("aé漢😀\n", k=4 * BLOCK_CHARS))
    block_size = BLOCK_CHARS
    cases = [
        ([(0, 4 * block_size)], "#"),
        (
            [(block_size - 1, block_size), (block_size, block_size + 1)],
            f"{text[: block_size - 1]}##{text[block_size + 1 :]}",
        ),
        (
            [(1, 2 * block_size), (5, 9), (5, 9), (block_size, 2 * block_size + 1)],
            f"{text[0]}#{text[2 * block_size + 1 :]}",
        ),
        (
            [(0, 3), (3 * block_size + 7, 4 * block_size)],
            f"#{text[3 : 3 * block_size + 7]}#",
        ),
    ]
    rows = [
        (doc_id, *span, "live")
        for doc_id, (spans, _) in enumerate(cases)
        for span in spans
    ]
    findings_df = create_small_df(
        spark, rows, "doc_id bigint, start bigint, end bigint, verdict string"
    )
    redacted_df = redact_secrets(
        create_documents_df(spark, [text] * len(cases)), findings_df, mask="#"
    )
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        expected for _, expected in cases
    ]


def test_redacts_every_secret_in_large_document(spark):
    docs = create_documents_df(
        spark, ["".join(f"é{n} {generate_fake_hex(n)}\n" for n in range(60_000))]
    )
    (row,) = redact_secrets(docs, scan_secrets(docs)).collect()
    assert row.text.splitlines() == [f"é{n} <SECRET>" for n in range(60_000)]


def test_redaction_handles_empty_table(spark):
    assert (
        redact_secrets(
            create_empty_documents_df(spark),
            scan_secrets(create_empty_documents_df(spark)),
        ).count()
        == 0
    )
