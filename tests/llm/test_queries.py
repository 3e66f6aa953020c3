"""Test the built-in queries and the pipeline on sample and empty tables."""

import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowsieve.llm import queries, statements
from flowsieve.llm.__main__ import main
from flowsieve.llm.tables import read_table
from tests.comparison import assert_same_table, get_physical_plan
from tests.llm.corpora import DOCUMENTS_SCHEMA, collect_by_key, with_conflicting_columns

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")

NATIVE_QUERIES = [
    queries.source_mix,
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.shard_contents,
]
PYTHON_QUERIES = [
    queries.toxicity_scores,
    queries.quality_scores,
    queries.repeated_passages,
    queries.near_duplicate_classes,
    queries.page_languages,
    queries.nearest_vectors,
]
SQL_BY_QUERY = {
    queries.repeated_passages: statements.REPEATED_PASSAGES_SQL,
    queries.url_verdicts: statements.URL_VERDICTS_SQL,
    queries.nearest_vectors: statements.NEAREST_VECTORS_SQL,
}


@pytest.fixture(scope="module")
def empty_corpus(sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in TABLES:
        schema = pq.read_schema(Path(sample_dir, f"{table}.parquet"))
        pq.write_table(schema.empty_table(), corpus_dir / f"{table}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_same_table(
            query(spark, sample_dir),
            connection.sql(SQL_BY_QUERY[query]).to_arrow_table(),
        )


@pytest.mark.parametrize(
    "query", [*NATIVE_QUERIES, *PYTHON_QUERIES, corpus_pipeline.run]
)
def test_empty_tables_produce_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_runs_entirely_in_jvm(spark, sample_dir, settled_plans, query):
    final_plan = get_physical_plan(query(spark, sample_dir))
    assert settled_plans
    for plan in [*settled_plans, final_plan]:
        assert not re.findall(r".*(?:Python|Pandas|Arrow|Cartesian|NestedLoop).*", plan)


def test_cli_writes_result_and_reports_missing_table(
    spark, sample_dir, tmp_path, capsys
):
    main(
        ["nearest_vectors", "--data", sample_dir, "--output", str(tmp_path / "matches")]
    )
    assert set(pq.read_table(tmp_path / "matches")["rank"].to_pylist()) == {
        1,
        2,
        3,
        4,
        5,
    }
    with pytest.raises(SystemExit, match="1"):
        main(["source_mix", "--data", str(tmp_path)])
    assert "documents.parquet" in capsys.readouterr().err


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir)
    rows = scores.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion = Counter((row.predicted, row.toxic) for row in rows if row.held_out)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.9
    )


def test_page_language_matches_url_path(spark, sample_dir):
    predictions = queries.page_languages(spark, sample_dir)
    pages = predictions.join(
        read_table(spark, sample_dir, "pages"), "page_id"
    ).collect()
    assert all(page.language == page.url.split("/")[3] for page in pages)


def test_sharding_preserves_all_texts(spark, sample_dir):
    manifest = collect_by_key(queries.shard_contents(spark, sample_dir))
    documents = read_table(spark, sample_dir, "documents").collect()
    texts = {row.doc_id: row.text.encode() for row in documents}
    assert {doc_id: (row.size, row.text_crc32) for doc_id, row in manifest.items()} == {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.shard for row in manifest.values()} == set(range(40))


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    documents = read_table(spark, sample_dir, "documents")
    labels = collect_by_key(read_table(spark, sample_dir, "labels"))
    benchmark_texts = [
        row.text for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    edge_case_df = spark.createDataFrame(
        [(-1, None, None, None, None), (None, "", "en", "", 0)], DOCUMENTS_SCHEMA
    )
    docs = with_conflicting_columns(
        documents.union(documents.where("doc_id < 20")).union(edge_case_df)
    )
    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, sample_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results[name] = Counter((row.doc_id, row.text) for row in docs.collect())

    filtered, deduplicated, decontaminated, mixed, sharded = results.values()
    retained_ids = {doc_id for doc_id, _ in filtered}
    assert (
        sum((doc_id in retained_ids) != row.quality for doc_id, row in labels.items())
        <= 4
    )
    assert not retained_ids & {-1, None}
    assert deduplicated < filtered
    assert len({text for _, text in deduplicated}) == deduplicated.total()
    assert set(decontaminated) <= {
        row
        for row in deduplicated
        if not any(text in row[1] for text in benchmark_texts)
    }
    assert len(decontaminated) > 0.95 * len(deduplicated)
    assert set(mixed) < set(decontaminated)
    assert set(mixed.values()) == {1, 2}
    assert sharded == mixed


def test_pipeline_fills_all_shards_with_contiguous_slots(spark, sample_dir):
    shards = corpus_pipeline.run(spark, sample_dir).groupBy("shard")
    counts = shards.agg(
        F.count("*"), F.count_distinct("slot"), F.max("slot") + 1
    ).collect()
    assert len(counts) == 40
    assert all(n_rows == n_slots == slot_end for _, n_rows, n_slots, slot_end in counts)
