import zlib
from bisect import bisect_left
from collections import Counter

import pytest

from evenkeel.llm import queries
from evenkeel.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.corpora import create_documents_df, create_empty_documents_df, read_texts


def keys(spark, n_rows):
    return spark.range(n_rows).selectExpr("id AS doc_id", "xxhash64(id) AS position")


def assert_contiguous(rows):
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    return shard_sizes


def test_shard_manifest_is_balanced_and_complete(spark, data_dir):
    rows = queries.ring_shards(spark, data_dir).collect()
    encoded = {doc_id: text.encode() for doc_id, text in read_texts(data_dir).items()}
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    shard_sizes = assert_contiguous(rows)
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_assignment_probes_ring_clockwise_and_skips_only_full_shards(spark):
    rows = assign_shards(keys(spark, 2000), 5, slack=0.05, virtual_nodes=3).collect()
    shard_sizes, (ring_positions, ring_shards) = assert_contiguous(rows), zip(
        *build_hash_ring(5, 3)
    )
    assert max(shard_sizes.values()) == 420 and any(row.hops for row in rows)
    for row in rows:
        *skipped_shards, assigned_shard = [
            ring_shards[(bisect_left(ring_positions, row.position) + hop) % 15]
            for hop in range(row.hops + 1)
        ]
        assert assigned_shard == row.shard and all(
            shard_sizes[shard] == 420 for shard in skipped_shards
        )


def test_adding_shard_reassigns_few_rows_and_repartitioning_reassigns_none(spark):
    def collect_assignments(df, n_shards):
        return dict(assign_shards(df, n_shards).select("doc_id", "shard").collect())

    before = collect_assignments(keys(spark, 20_000), 8)
    after = collect_assignments(keys(spark, 20_000), 9)
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 1.5 * 20_000 / 9
    assert collect_assignments(keys(spark, 20_000).repartition(7), 8) == before


def test_sharding_handles_edge_cases_and_hot_key(spark, tmp_path):
    texts = [None, "", "x" * 500_000, *["same"] * 30]
    docs = create_documents_df(
        spark, texts, ids=[0, 1, 2, *[3] * 10, *range(4, 24)]
    ).selectExpr("*", "'old' AS Shard")
    sharded_df = assign_shards(docs, 4, key="text")
    assert sharded_df.columns == [*docs.columns[:-1], "shard", "slot", "hops"]
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(assert_contiguous(rows).values()) == [8, 8, 8, 9]
    assert Counter(row.text for row in rows) == Counter(texts)
    assert assign_shards(create_empty_documents_df(spark), 4).count() == 0
    with pytest.raises(ValueError):
        assign_shards(docs, 0)
