"""Draw deterministic samples of an exact size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.numbers import seeded_hash


def exact_sample(
    df: DataFrame,
    size: int,
    seed: int,
    key_cols: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Return a uniform sample of exactly `size` rows, or all rows if there are at most `size`.

    Selects the rows with the lowest key hashes, so row order and partitioning do not matter.
    A plain top-k would merge `size` rows from every task, so rows are pre-filtered by hash to
    about 2 * size + 100. The probability that too few rows remain is below 1e-20.
    """
    row_count = df.count() if row_count is None else row_count
    if row_count <= size:
        return df
    fraction = min(1.0, (2 * size + 100) / row_count)
    return (
        df.withColumn("draw", seeded_hash(seed, *key_cols))
        .where(F.col("draw") <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy("draw", *key_cols)
        .limit(size)
        .drop("draw")
    )
