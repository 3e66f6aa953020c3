"""Run pipeline stages in sequence, persisting each output so an interrupted run can resume."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsieve import files
from flowsieve.errors import ConfigurationError
from flowsieve.llm.tables import read_table
from flowsieve.runtime import observe_row_count, short_lived_spools

# A stage takes the session, the previous stage's output documents, and the corpus directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

REPORT_FILE = "_report.json"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
    folder_by: Sequence[str] = (),
) -> list[dict]:
    """Apply `stages` to a corpus, writing each result to `<output_dir>/<number>-<name>`.

    The final output is partitioned by the `folder_by` columns. Returns one report per stage with
    its output `documents` and `text_bytes` counts, collected during the write.

    A stage is complete once its report is written. A rerun resumes at the first incomplete stage
    and moves any existing output of that and later stages to `_superseded`. Results from a different
    corpus directory are rejected, but changes to the tables or stage settings are not detected.
    """
    corpus_path = files.qualify_path(spark, data_dir)
    dir_names = [f"{number}-{name}" for number, (name, _) in enumerate(stages, start=1)]
    stage_dirs = [f"{output_dir}/{name}" for name in dir_names]
    docs = read_table(spark, data_dir, "documents")
    reports = _read_completed_reports(spark, stage_dirs)
    if any(report["corpus"] != corpus_path for report in reports):
        raise ConfigurationError(
            f"{output_dir} holds the results of {reports[0]['corpus']}"
        )
    files.move_to_superseded(spark, output_dir, *dir_names[len(reports) :])

    for index in range(len(reports), len(stages)):
        name, stage = stages[index]
        if index:
            docs = spark.read.parquet(stage_dirs[index - 1])
        with short_lived_spools(spark):
            is_last = index == len(stages) - 1
            metrics = _write_stage_output(
                stage(spark, docs, data_dir),
                stage_dirs[index],
                folder_by if is_last else (),
            )
        reports.append({"stage": name, "corpus": corpus_path, **metrics})
        files.write_text(
            spark, f"{stage_dirs[index]}/{REPORT_FILE}", json.dumps(reports[-1])
        )
    return reports


def _read_completed_reports(
    spark: SparkSession, stage_dirs: Sequence[str]
) -> list[dict]:
    """Read stage reports in order, stopping at the first missing or truncated one."""
    reports = []
    for stage_dir in stage_dirs:
        try:
            reports.append(
                json.loads(files.read_text(spark, f"{stage_dir}/{REPORT_FILE}"))
            )
        except json.JSONDecodeError:
            break
    return reports


def _write_stage_output(
    docs: DataFrame, stage_dir: str, folder_by: Sequence[str]
) -> dict[str, int]:
    docs, get_doc_count = observe_row_count(docs)
    docs, get_text_bytes = observe_row_count(docs, "sum(octet_length(text))")
    docs.write.parquet(stage_dir, partitionBy=list(folder_by), compression="zstd")
    return {"documents": get_doc_count(), "text_bytes": get_text_bytes()}
