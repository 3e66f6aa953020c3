"""Filter rows by key membership without shuffling them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.runtime import Saved, checkpoint

# Each bitmap row covers 2 ** RANGE_BITS consecutive ids, one bit per id, in 64-bit words.
RANGE_BITS = 9
_WORDS = 2**RANGE_BITS // 64


class KeySet(NamedTuple):
    """A set of join keys, used as the build side of a join.

    Ids too numerous to broadcast are packed into exact bitmaps, which fit up to half a billion ids
    in one broadcast. A shuffle join is used only if neither form can be broadcast.
    """

    keys: Saved
    columns: list[str]
    is_packed: bool = False

    @classmethod
    def of(cls, source: Saved, columns: Sequence[str]) -> "KeySet":
        """Build a key set from the given `columns` of `source`."""
        unpacked = cls(Saved(source.frame.select(*columns), source.rows), list(columns))
        if source.is_small or [dtype for _, dtype in unpacked.keys.frame.dtypes] != [
            "bigint"
        ]:
            return unpacked
        id_range, word_index, bit_mask = _bitmap_position_exprs(columns[0])
        words = (
            F.expr(f"bit_or(if({word_index} = {i}, {bit_mask}, 0L))")
            for i in range(_WORDS)
        )
        grouped_by_range = unpacked.keys.frame.groupBy(F.expr(id_range).alias("_range"))
        bitmaps = checkpoint(grouped_by_range.agg(F.array(*words).alias("_words")))
        return cls(bitmaps, unpacked.columns, True) if bitmaps.is_small else unpacked

    @property
    def is_small(self) -> bool:
        """Whether the keys can be broadcast, so that filtering needs no shuffle."""
        return self.keys.is_small

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is in the set."""
        return self._pick(df, True)

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is null or not in the set."""
        return self._pick(df, False)

    def _pick(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        if self.is_packed:
            id_range, word_index, bit_mask = _bitmap_position_exprs(self.columns[0])
            joined_df = df.join(
                self.keys.lookup, F.expr(f"{id_range} = _range"), "left"
            )
            filtered_df = joined_df.where(
                F.expr(f"coalesce(_words[{word_index}] & {bit_mask}, 0) != 0")
                == keep_matches
            )
        else:
            filtered_df = df.join(
                self.keys.lookup, self.columns, "semi" if keep_matches else "anti"
            )
        return filtered_df.select(df.columns)


def _bitmap_position_exprs(column: str) -> tuple[str, str, str]:
    """Return SQL expressions for an id's range, word index within that range, and bit mask."""
    return (
        f"shiftright({column}, {RANGE_BITS})",
        f"int(shiftright({column}, 6) & {_WORDS - 1})",
        f"shiftleft(1L, int({column} & 63))",
    )
