"""Save and load fitted models as JSON files of named arrays on any Spark-supported file system."""

import json
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from flowsieve import files
from flowsieve.errors import MissingInputError


def save_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, np.ndarray]
) -> None:
    """Write the arrays as JSON, preserving dtypes and full precision."""
    payload = {
        name: [array.dtype.str, array.tolist()] for name, array in arrays.items()
    }
    files.write_text(spark, path, json.dumps(payload))


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load arrays written by `save_arrays`. Raises if the file is missing or truncated."""
    try:
        payload = json.loads(files.read_text(spark, path))
    except json.JSONDecodeError as error:
        raise MissingInputError(f"no complete model at {path}") from error
    return {name: np.array(values, dtype) for name, (dtype, values) in payload.items()}
