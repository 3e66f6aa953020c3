"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output, and the corpus directory, from which it
may read labels or benchmark items. All stages except the last preserve the document schema. Each
stage's output is materialized as Parquet and read back to avoid recomputation.

`run` returns the shards as a DataFrame. As a script, `corpus_pipeline.py --data <folder> --output
<folder>` persists each stage's output, reports what each retained, and resumes an interrupted run.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsieve.errors import FlowsieveError
from flowsieve.llm import recipe
from flowsieve.llm.decontamination import drop_contaminated
from flowsieve.llm.frames import materialize_and_release_shuffle
from flowsieve.llm.mixing import mix_documents
from flowsieve.llm.near_duplicates import drop_near_duplicates
from flowsieve.llm.quality import drop_low_quality
from flowsieve.llm.sharding import shard_documents
from flowsieve.llm.stages import run_stages
from flowsieve.llm.tables import read_table
from flowsieve.runtime import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Remove the documents that the co-trained quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, corpus_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Remove the documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, corpus_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target share of words."""
    return mix_documents(docs, recipe.MIXTURE, recipe.MIX_BUDGET)


def shard(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Assign each row of the training mix a shard and a position within it."""
    return shard_documents(docs, recipe.SHARDING)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on a corpus directory and return the sharded training mix."""
    docs = read_table(spark, corpus_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release_shuffle(stage(spark, docs, corpus_dir)).frame
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run and persist the stages missing from the output, then print all reports as JSON."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training shards."
    )
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="gets a subfolder for each stage"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        reports = run_stages(spark, STAGES, args.data, args.output, folder_by=["shard"])
    except FlowsieveError as error:
        parser.exit(1, f"{error}\n")
    print(json.dumps(reports, indent=2))


if __name__ == "__main__":
    main()
