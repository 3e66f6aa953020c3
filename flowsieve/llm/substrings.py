"""Remove repeated passages using anchor n-grams sampled with a difference cover.

A difference cover is a set of residues modulo a period whose differences take every value. For any
two copies of a passage, some offset smaller than the period therefore puts both at a cover position
(Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array Construction and Checking", 2003). An
anchor is the word n-gram at such a position, short enough to end inside the window. The steps are:

1. Compare only anchor hashes across the corpus: 5 of every 21 positions by default.
2. Expand each repeated anchor, left and right, to all candidate windows that contain it.
3. Compare the full candidate windows by a 96-bit hash and remove the repeated ones.

Neither comparison generates pairs. Windows are pre-aggregated before the shuffle, and only the few
unique ones are joined back to their texts, so a passage shared by many documents stays cheap.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.errors import ConfigurationError
from flowsieve.graph.batches import CHUNK_ROWS, rechunk_batches
from flowsieve.llm.arrays import concat_ranges
from flowsieve.llm.frames import materialize_and_release_shuffle
from flowsieve.llm.words import Words, ngram_hashes, mix64, chunk_text_batches
from flowsieve.runtime import Saved, broadcast_if_small, spread

# Perfect difference sets, keyed by period. Each is a minimum-size cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Join key that identifies a text, even if document IDs are null or duplicated.
_TEXT_KEY = ["owner", "checksum"]
_POSITION_SCHEMA = "owner long, checksum int, position int"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed_spans array<struct<start: int, end: int>>"
)


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the corpus.

    Words are not normalized. Repeats are detected on the original input, including within one text,
    and all occurrences are removed. Returns for each row of `documents` (doc_id, text): `doc_id`,
    the remaining `text` with its whitespace preserved, `n_words` before removal, `n_removed`, and
    `removed_spans` as word positions from `start` (inclusive) to `end` (exclusive).

    A null text stays null and has no words. Texts shorter than the window are unchanged. Duplicate
    rows count as repeats, null IDs pass through, and other columns are ignored.
    """
    if window < 1:
        raise ConfigurationError("a window must have at least one word")
    # Anchors span at least a third of the window to keep chance matches rare.
    period = max(
        period for period in DIFFERENCE_COVERS if period <= max(1, 2 * window / 3)
    )
    texts = spread(documents.select(F.col("doc_id").cast("long"), "text")).withColumns(
        {"owner": F.coalesce("doc_id", F.lit(0)), "checksum": F.hash("text")}
    )
    anchors = texts.mapInArrow(
        lambda batches: _salt_repeated_anchors(
            _hash_anchors(batches, period, window - period + 1)
        ),
        f"{_POSITION_SCHEMA}, hash long, salt int",
    )
    candidate_spans = _merge_spans(_find_repeated_anchors(anchors), 1 - period, period)
    windows = _with_spans(texts, candidate_spans, "inner").mapInArrow(
        lambda batches: _hash_windows(batches, window),
        f"{_POSITION_SCHEMA}, hash long, second_hash int",
    )
    unique_spans = _merge_spans(_find_unique_windows(windows), 0, 1)
    all_spans = Saved(
        candidate_spans.frame.union(unique_spans.frame),
        candidate_spans.rows + unique_spans.rows,
    )
    return _with_spans(texts, all_spans, "left").mapInArrow(
        lambda batches: (
            _remove_covered_spans(chunk, window)
            for chunk in chunk_text_batches(batches)
        ),
        _RESULT_SCHEMA,
    )


def _find_repeated_anchors(anchors: DataFrame) -> DataFrame:
    """Return the positions of anchors that occur more than once."""
    occurrences = F.count("*").over(Window.partitionBy("hash", "salt"))
    anchor_counts = anchors.withColumn("occurrences", occurrences)
    return anchor_counts.where("salt > 0 OR occurrences > 1").select(
        *_TEXT_KEY, "position"
    )


def _find_unique_windows(windows: DataFrame) -> DataFrame:
    """Return the positions of windows that occur exactly once."""
    position_cols = [*_TEXT_KEY, "position"]
    return (
        windows.groupBy("hash", "second_hash")
        .agg(
            F.count("*").alias("occurrences"),
            *(F.max(name).alias(name) for name in position_cols),
        )
        .where("occurrences = 1")
        .select(position_cols)
    )


def _merge_spans(positions: DataFrame, offset: int, length: int) -> Saved:
    """Merge overlapping or adjacent spans of size `length` starting at each position + `offset`."""
    text_window = Window.partitionBy(*_TEXT_KEY).orderBy("position")
    position = F.col("position")
    prev_position = F.lag(position).over(text_window)
    next_position = F.lead(position).over(text_window)
    boundaries = positions.withColumns(
        {
            "opens": F.coalesce(position - prev_position > length, F.lit(True)),
            "closes": F.coalesce(next_position - position > length, F.lit(True)),
        }
    ).where("opens OR closes")
    return materialize_and_release_shuffle(
        boundaries.withColumn(
            "last", F.when(F.col("closes"), position).otherwise(next_position)
        )
        .where("opens")
        .selectExpr(
            *_TEXT_KEY,
            f"position + {offset} AS start",
            f"last + {offset + length} AS end",
        )
    )


def _with_spans(texts: DataFrame, spans: Saved, how: str) -> DataFrame:
    """Join each text to a sorted array of its spans, whose size is bounded by the text length."""
    spans_by_text = spans.frame.groupBy(*_TEXT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    return texts.join(broadcast_if_small(spans_by_text, spans.rows), _TEXT_KEY, how)


def _build_position_batch(
    chunk: pa.RecordBatch, words: Words, word_indices: np.ndarray, **hashes
) -> pa.RecordBatch:
    row_indices = words.owners[word_indices]
    keys = {name: chunk[name].to_numpy()[row_indices] for name in _TEXT_KEY}
    positions = (word_indices - words.firsts[row_indices]).astype(np.int32)
    return pa.record_batch(keys | {"position": positions} | hashes)


def _hash_anchors(
    batches: Iterable[pa.RecordBatch], period: int, width: int
) -> Iterator[pa.RecordBatch]:
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    for chunk in chunk_text_batches(batches):
        words = Words.of(chunk["text"])
        positions = words.positions()
        in_bounds = positions + width <= words.counts[words.owners]
        anchor_starts = np.flatnonzero(in_cover[positions % period] & in_bounds)
        hashes = ngram_hashes(words.hashes(), width)[anchor_starts]
        yield _build_position_batch(
            chunk, words, anchor_starts, hash=hashes.view(np.int64)
        )


def _hash_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        words = Words.of(chunk["text"])
        row_indices, starts, ends = _flatten_spans(chunk)
        starts = starts.clip(0)
        ends = np.minimum(ends, words.counts[row_indices] - window + 1)
        window_starts = concat_ranges(
            words.firsts[row_indices] + starts, (ends - starts).clip(0)
        )
        hashes = words.hashes()
        yield _build_position_batch(
            chunk,
            words,
            window_starts,
            hash=ngram_hashes(hashes, window)[window_starts].view(np.int64),
            second_hash=ngram_hashes(mix64(~hashes), window)[window_starts].astype(
                np.int32
            ),
        )


def _salt_repeated_anchors(
    anchors: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign a positive `salt` to all but the first two occurrences of a hash in each chunk.

    Salted rows are known duplicates and need not be co-located. This limits skew: even a passage
    that makes up a third of the corpus sends only two rows per chunk to the same task.
    """
    for table in rechunk_batches(anchors, CHUNK_ROWS):
        hashes = table["hash"].to_numpy()
        order = np.argsort(hashes, kind="stable")
        is_group_start = np.diff(hashes[order], prepend=0) != 0
        ranks = np.arange(len(order), dtype=np.int32)
        salt = np.empty_like(ranks)
        salt[order] = (ranks - np.maximum.accumulate(ranks * is_group_start) - 1).clip(
            0
        )
        yield from table.append_column("salt", pa.array(salt)).to_batches()


def _flatten_spans(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span in a chunk."""
    spans = chunk["spans"].flatten()
    counts = chunk["spans"].value_lengths().fill_null(0).to_numpy()
    row_indices = np.repeat(np.arange(chunk.num_rows), counts)
    return row_indices, spans.field("start").to_numpy(), spans.field("end").to_numpy()


def _find_covered_spans(
    chunk: pa.RecordBatch, words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every word span covered by repeated windows.

    The `spans` column holds the candidate window spans with the unique window spans nested inside.
    Sorting all boundaries and pairing them up thus gives the ranges where repeated windows start.
    """
    row_indices, *bounds = _flatten_spans(chunk)
    window_counts = (words.counts[row_indices] - window + 1).clip(0)
    sorted_bounds = np.sort(
        np.clip(bounds, 0, window_counts) + words.firsts[row_indices], axis=None
    )
    lower = sorted_bounds[0::2]
    upper = sorted_bounds[1::2]
    starts = lower[lower < upper]
    ends = upper[lower < upper] + window - 1
    row_indices = words.owners[starts]
    is_start = (starts > np.roll(ends, 1)) | (np.diff(row_indices, prepend=-1) > 0)
    row_offsets = words.firsts[row_indices[is_start]]
    return (
        row_indices[is_start],
        starts[is_start] - row_offsets,
        ends[np.roll(is_start, -1)] - row_offsets,
    )


def _remove_covered_spans(chunk: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Remove each covered span and its trailing whitespace."""
    words = Words.of(chunk["text"])
    row_indices, starts, ends = _find_covered_spans(chunk, words, window)
    text_ends = words.borders[1:] - 1
    word_starts = np.append(words.starts, len(words.raw))
    span_offsets = word_starts[words.firsts[row_indices] + starts]
    span_bytes = (
        np.minimum(
            word_starts[words.firsts[row_indices] + ends], text_ends[row_indices]
        )
        - span_offsets
    )
    keep_mask = np.ones(len(words.raw), bool)
    keep_mask[concat_ranges(span_offsets, span_bytes)] = keep_mask[text_ends] = False

    sum_per_text = partial(np.bincount, row_indices, minlength=chunk.num_rows)
    sizes = text_ends - words.borders[:-1] - sum_per_text(span_bytes).astype(int)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    data = np.frombuffer(words.raw, np.uint8)[keep_mask]
    validity_bitmap = chunk["text"].is_valid().buffers()[1]
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "text": pa.StringArray.from_buffers(
                chunk.num_rows,
                pa.py_buffer(offsets),
                pa.py_buffer(data),
                validity_bitmap,
            ),
            "n_words": words.counts,
            "n_removed": sum_per_text(ends - starts).astype(np.int64),
            "removed_spans": pa.ListArray.from_arrays(
                np.append(0, sum_per_text().cumsum()).astype(np.int32),
                pa.StructArray.from_arrays(
                    list(np.int32([starts, ends])), ["start", "end"]
                ),
            ),
        }
    )
