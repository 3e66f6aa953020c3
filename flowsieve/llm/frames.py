"""Materialization and join helpers for DataFrames with large text columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.runtime import Saved, spool

PACKED_ROW_COLUMN = "input_row"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_release_shuffle(df: DataFrame) -> Saved:
    """Materialize `df` and have Spark release its shuffle files immediately.

    Otherwise they remain until garbage collection, and a job's peak disk usage is the sum of its
    steps rather than the largest of them.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return spool(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def pack_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack each row into a struct so that `extra_columns` can be added without name collisions."""
    return rows.select(
        F.struct("*").alias(PACKED_ROW_COLUMN),
        *(column.alias(name) for name, column in extra_columns.items())
    )


def unpack_rows(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the packed columns and append `result_columns`, replacing any of the same name."""
    input_columns = [
        name
        for name in rows.schema[PACKED_ROW_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *(F.col(PACKED_ROW_COLUMN)[name].alias(name) for name in input_columns),
        *result_columns
    )


def exclude_doc_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is in `ids`, using a null-safe anti join.

    The ids are counted first and broadcast if there are few enough, to avoid shuffling the text.
    """
    excluded_ids_df = materialize_and_release_shuffle(ids.select("doc_id")).lookup
    return documents.join(
        excluded_ids_df,
        documents["doc_id"].eqNullSafe(excluded_ids_df["doc_id"]),
        "anti",
    )


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one (doc_id, label) row per document whose 0/1 labels in `column` all agree."""
    valid_df = labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(F.avg(column).alias("label"))
        .where("label IN (0, 1)")
    )
    return consistent_df.select("doc_id", F.col("label").cast("int"))
