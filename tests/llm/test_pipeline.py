from pathlib import Path

import pytest

import corpus_pipeline
from evenkeel.llm.corpus import materialize_to_parquet
from evenkeel.operators import skew
from evenkeel.runtime import get_shared_dir, create_small_df
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    create_empty_documents_df,
    generate_text,
)

# Dummy value for testing, not a real credential.
FAKE_CREDENTIAL = "token=plumpieforteatime"


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_small_df(
        spark, [(1, generate_text("item", 30))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, folder):
    clean_texts = [generate_text(n, 150 + n) for n in range(50)]
    edge_cases = [
        None,
        "",
        generate_text(50, 150).replace(" ", " ### "),
        clean_texts[0],
        apply_random_edits(clean_texts[1], 2, 1),
    ]
    edge_cases += [
        f"{generate_text(51, 150)} {generate_text('item', 30)}",
        f"{generate_text(52, 150)} {FAKE_CREDENTIAL}",
        generate_text(53, 20_000),
        clean_texts[2],
    ]
    docs = create_documents_df(
        spark, clean_texts + edge_cases, ids=[*range(58), 2]
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    schema = docs.dtypes
    dropped_by_stage = {}
    remaining_ids = set(range(58))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, folder))
        rows = docs.orderBy("doc_id").collect()
        assert docs.dtypes == schema
        dropped_by_stage[name], remaining_ids = remaining_ids - {
            row.doc_id for row in rows
        }, {row.doc_id for row in rows}
    assert list(dropped_by_stage.values()) == [{50, 51, 52}, {53, 54}, {55}, set()]
    assert [row.text for row in rows] == [
        *clean_texts,
        f"{generate_text(52, 150)} token=<SECRET>",
        generate_text(53, 20_000),
    ]
    assert all(row.n_chars == len(row.text) for row in rows)
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {chunk.doc_id for chunk in chunks} == remaining_ids and all(
        len(chunk.ids) == chunk.length for chunk in chunks
    )


def test_run_removes_intermediate_tables_and_preserves_input(spark, folder):
    create_documents_df(
        spark,
        [generate_text(1, 100), generate_text(2, 100), generate_text(2, 100), None],
    ).write.parquet(f"{folder}/documents.parquet")
    shared_dir = Path(get_shared_dir(spark))
    before = set(shared_dir.glob("evenkeel-table-*"))
    assert {chunk.doc_id for chunk in corpus_pipeline.run(spark, folder).collect()} == {
        0,
        1,
    }
    after = set(shared_dir.glob("evenkeel-table-*"))
    assert before < after and len(after - before) == 1
    assert spark.read.parquet(f"{folder}/documents.parquet").count() == 5


def test_pipeline_handles_empty_corpus(spark, folder):
    create_empty_documents_df(spark).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.main([folder, f"{folder}/sequences"])
    result = spark.read.parquet(f"{folder}/sequences")
    assert result.count() == 0 and result.columns == [
        "sequence_id",
        "ids",
        "doc_ids",
        "offsets",
    ]


def test_stages_filter_and_redact_with_broadcast_disabled(spark, folder, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    texts = [
        generate_text(1, 200),
        generate_text(1, 200),
        apply_random_edits(generate_text(1, 200), 2, 1),
        generate_text("item", 30),
    ]
    texts += [
        f"{generate_text(2, 150)} {FAKE_CREDENTIAL}",
        generate_text(3, 150).upper(),
        *[generate_text(n, 150 + n) for n in range(10, 45)],
    ]
    docs = create_documents_df(spark, texts)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, folder))
    rows = docs.orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == [0, 4, *range(6, 41)] and rows[
        1
    ].text.endswith("token=<SECRET>")
