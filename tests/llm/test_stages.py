"""Test that a checkpointed run reports output sizes per stage and resumes without rerunning completed stages."""

import pytest

from flowsieve.errors import ConfigurationError
from flowsieve.llm.stages import REPORT_FILE, run_stages
from tests.builders import collect_tuples
from tests.faults import Stopped, stop_at_write
from tests.llm.corpora import make_documents

STEPS = {
    "present": lambda docs: docs.where("text IS NOT NULL"),
    "filled": lambda docs: docs.where("text != ''"),
    "dealt": lambda docs: docs.selectExpr("*", "int(doc_id % 2) AS shard"),
}


@pytest.fixture
def corpus(spark, tmp_path):
    documents = make_documents(spark, [None, "", "one", "zwölf"])
    documents.write.parquet(str(tmp_path / "corpus" / "documents.parquet"))
    return tmp_path / "corpus"


@pytest.fixture
def calls():
    return []


@pytest.fixture
def run(spark, tmp_path, calls):
    def make_spy_stage(name):
        def stage(session, docs, data_dir):
            calls.append(name)
            return STEPS[name](docs)

        return name, stage

    def run_and_get_sizes(corpus_dir):
        stages = list(map(make_spy_stage, STEPS))
        reports = run_stages(
            spark, stages, str(corpus_dir), str(tmp_path / "out"), ["shard"]
        )
        return [(report["documents"], report["text_bytes"]) for report in reports]

    return run_and_get_sizes


def test_run_resumes_from_interrupted_stage(spark, run, corpus, calls, tmp_path):
    with stop_at_write("2-filled", after=True), pytest.raises(Stopped):
        run(corpus)
    assert run(corpus) == run(corpus) == [(3, 9), (2, 9), (2, 9)]
    assert calls == ["present", "filled", "filled", "dealt"]
    shard_df = spark.read.parquet(str(tmp_path / "out" / "3-dealt" / "shard=1"))
    assert collect_tuples(shard_df, "doc_id", "text") == [(3, "zwölf")]


def test_reruns_incomplete_stage_and_downstream_stages(run, corpus, calls, tmp_path):
    initial_sizes = run(corpus)
    (tmp_path / "out" / "2-filled" / REPORT_FILE).unlink()
    assert run(corpus) == initial_sizes
    assert calls == [*STEPS, "filled", "dealt"]
    (superseded_dir,) = (tmp_path / "out" / "_superseded").iterdir()
    assert sorted(stage_dir.name for stage_dir in superseded_dir.iterdir()) == [
        "2-filled",
        "3-dealt",
    ]


def test_empty_corpus_runs_and_its_output_is_not_reused_for_other_input(
    spark, run, corpus
):
    empty_dir = corpus.with_name("empty")
    make_documents(spark, []).write.parquet(str(empty_dir / "documents.parquet"))
    assert run(empty_dir) == [(0, 0)] * len(STEPS)
    with pytest.raises(ConfigurationError, match="empty"):
        run(corpus)
