"""Tests for balancing shards by byte size and writing shard files."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from flowsieve.llm.sharding import ShardingConfig, shard_documents, write_shards
from tests.comparison import get_physical_plan
from tests.llm.corpora import collect_by_key, make_documents, with_conflicting_columns

SHARDING = ShardingConfig(shards=7)


@pytest.fixture(scope="module")
def texts():
    """Generate texts, a third of which are duplicates of a single text."""
    rng = random.Random(9)
    return [
        f"{n} " + "é" * rng.randint(0, 40) if n % 3 else "copy" * 10
        for n in range(30_000)
    ]


def collect_shards(rows):
    """Group rows by shard in slot order, asserting that the slots are contiguous."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shard_sizes_are_within_tolerance_when_duplicates_span_shards(spark, texts):
    shards = collect_shards(
        shard_documents(make_documents(spark, texts), SHARDING).collect()
    )
    sizes = [
        sum(len(row.text.encode()) + 16 for row in shards[shard]) for shard in range(7)
    ]
    assert sum(map(len, shards.values())) == len(texts)
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, rel=2 * SHARDING.tolerance)


def test_sharding_is_independent_of_input_partitioning_and_part_size(spark, texts):
    documents = make_documents(spark, texts)
    small_parts_df = shard_documents(
        documents.repartition(3), replace(SHARDING, part_bytes=30_000)
    )
    assert small_parts_df.rdd.getNumPartitions() > 50
    assert collect_by_key(small_parts_df) == collect_by_key(
        shard_documents(documents, SHARDING)
    )


def test_sharding_uses_single_shuffle(spark, texts):
    plan = get_physical_plan(
        shard_documents(make_documents(spark, texts[:100]), SHARDING)
    )
    assert plan.count(") Exchange") == 1


def test_shard_files_contain_all_texts_in_slot_order(spark, texts, tmp_path):
    config = replace(SHARDING, part_bytes=100_000)
    write_shards(make_documents(spark, texts), config, str(tmp_path / "shards"))
    written_texts = {}
    for shard in range(7):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_texts |= {row["doc_id"]: row["text"] for row in rows}
    assert written_texts == dict(enumerate(texts))


def test_handles_edge_case_rows(spark):
    texts = [None, "", "x" * 2_000_000, "twice", "twice", "no id"]
    ids = [0, 1, 2, 3, 3, None]
    documents = with_conflicting_columns(make_documents(spark, texts, ids))
    sharded_df = shard_documents(documents, ShardingConfig(shards=40))
    rows = sharded_df.collect()
    assert sorted(sharded_df.columns) == sorted(documents.columns)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(zip(ids, texts))
    assert {(row.key, row.part, row.input_row) for row in rows} == {("extra",) * 3}
    assert set(collect_shards(rows)) <= set(range(40))
    assert len({row.shard for row in rows if row.doc_id == 3}) == 1
