"""Read corpus tables, each stored as a Parquet file or directory named `<table>.parquet`.

| Table | Columns |
| --- | --- |
| `documents` | doc_id, text, lang, source, n_chars |
| `labels` | doc_id, quality, toxic; 0 or 1, for a subset of the documents |
| `benchmark` | item_id, text |
| `pages` | page_id, url, html |
| `embeddings` | vec_id, embedding |
"""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.sources.inputs import input_path, require_source


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(require_source(spark, input_path(data_dir, table)))
