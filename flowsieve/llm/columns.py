"""Column expressions shared by several operators. All of them run in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by spaces, tabs, line breaks and form feeds.
WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, aliased to `text`. Null becomes an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def word_count(column: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(column, F.lit(WORD)), F.lit(0)).cast("long")


def array_literal(values: Sequence[int] | Sequence[bytes]) -> Column:
    """Build an array literal of long or binary values with a single JVM call."""
    literals = (
        f"X'{value.hex()}'" if isinstance(value, bytes) else f"{value}L"
        for value in values
    )
    return F.expr(f"array({', '.join(literals)})")


def range_index(key: Column, boundaries: Sequence[int] | Sequence[bytes]) -> Column:
    """Count the ascending `boundaries` that are at most `key`, using binary search."""
    if not boundaries:
        return F.lit(0)
    boundary_array = array_literal(boundaries)
    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: acc
        + F.when(F.get(boundary_array, acc + step - 1) <= key, step).otherwise(0),
    )
