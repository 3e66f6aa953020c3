"""Detect benchmark contamination in a corpus using spaced seeds, tolerating token substitutions.

A spaced seed is a mask that selects some positions in a token window and ignores the others (Ma,
Tromp and Li, "PatternHunter", 2002). Both sides are hashed under every mask at every position, and
joined on the hash. A hit aligns a document with a benchmark item, and the aligned tokens are then
compared one by one. Everything is a DataFrame expression.

Corpus hashes are prefiltered with a size-bounded Bloom filter of the benchmark hashes. So even
for a benchmark too large to broadcast, only candidate hits are shuffled, without their text.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.errors import ConfigurationError
from flowsieve.llm.frames import materialize_and_release_shuffle, exclude_doc_ids
from flowsieve.runtime import Saved, broadcast_if_small, spread

# The Unicode blocks of Chinese and Japanese ideographs, which are written without spaces.
_IDEOGRAPHS = r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"

# Tokens are lowercased runs of letters, marks and digits, so punctuation cannot hide a match. Each
# ideograph is its own token. Listing a-z first lets most characters skip the Unicode class checks.
TOKEN = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_IDEOGRAPHS}]]]+|[{_IDEOGRAPHS}]"

# Items are split into overlapping segments with this many window start positions, which bounds
# the number of tokens per hit.
SEGMENT_STARTS = 64

# The Bloom filter has one 64-bit word for every few seeds, capped so that it can be broadcast.
SEEDS_PER_WORD = 2
MAX_FILTER_WORDS = 1 << 20

# Composite key that identifies a text, even if doc ids are null or duplicated.
_TEXT_KEY = ["owner", "checksum"]


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Defines an overlap as `window` aligned tokens with at most `substitutions` mismatches.

    The `masks` must be lossless: wherever the substitutions fall, some mask placement avoids them.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ConfigurationError(
                    f"the masks miss substitutions at positions {mismatch_positions}"
                )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find overlaps between `documents` (doc_id, text) and `benchmark` items (item_id, text).

    Returns one row per alignment that contains an overlap: `doc_id`, `item_id`, the document's
    token span from `start` (inclusive) to `end` (exclusive), and its count of `matching` tokens.

    An item shorter than the window must match exactly and in full. One shorter than the shortest
    mask is ignored as too common a phrase, and null or empty texts never match. Duplicate rows
    give one result, null ids pass through, and other columns are ignored.
    """
    segments = materialize_and_release_shuffle(_segment_benchmark(benchmark, config))
    seeds = materialize_and_release_shuffle(
        _generate_spaced_seeds(segments.frame, config).select(
            "seed", "segment", "position", "length"
        )
    )
    texts = spread(documents.select("doc_id", "text")).withColumns(
        {"owner": F.xxhash64("doc_id"), "checksum": F.xxhash64("text")}
    )
    candidates_df = _apply_bloom_filter(
        _generate_spaced_seeds(texts.select(*_TEXT_KEY, _tokenize()), config), seeds
    )
    hits_df = candidates_df.join(
        seeds.lookup.withColumnRenamed("position", "offset"), "seed"
    )

    # Hits on one diagonal give identical rows, so they are deduplicated before the shuffle.
    diagonal = F.expr("struct(segment, length, position - offset AS shift) AS diagonal")
    diagonals = materialize_and_release_shuffle(
        hits_df.select(*_TEXT_KEY, diagonal).distinct()
    )
    return _verify_alignments(_align_tokens(texts, diagonals), segments, config)


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag and overlapping item count (`n_items`).

    `item_id`, `start`, `end` and `matching` describe the overlap with the most matching tokens, and
    are null for clean documents. Rows with the same id, including null, get the same result.
    """
    best_overlap = F.max(F.struct("matching", "item_id", "start", "end"))
    overlaps_by_doc = materialize_and_release_shuffle(
        find_overlaps(documents, benchmark, config)
        .groupBy(F.col("doc_id").alias("found_id"), "item_id")
        .agg(best_overlap.alias("best"))
        .groupBy("found_id")
        .agg(F.count("*").alias("n_items"), F.max("best").alias("best"))
    )
    return (
        documents.select("doc_id")
        .join(overlaps_by_doc.lookup, F.expr("doc_id <=> found_id"), "left")
        .selectExpr(
            "doc_id",
            "best IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            *(f"best.{name}" for name in ("item_id", "start", "end", "matching")),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    overlaps_df = find_overlaps(documents, benchmark, config)
    return exclude_doc_ids(documents, overlaps_df.select("doc_id").distinct())


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(TOKEN), 0).alias("tokens")


def _segment_benchmark(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Split items into overlapping segments so that every window is fully contained in one."""
    items_df = (
        benchmark.select("item_id", _tokenize()).where("size(tokens) > 0").distinct()
    )
    last_start = F.greatest(F.size("tokens") - config.window, F.lit(0))
    starts = F.explode(F.sequence(F.lit(0), last_start, F.lit(SEGMENT_STARTS)))
    segment_tokens = F.slice(
        "tokens", F.col("first") + 1, SEGMENT_STARTS + config.window - 1
    )
    return items_df.withColumn("first", starts).select(
        F.xxhash64("item_id", segment_tokens).alias("segment"),
        "item_id",
        segment_tokens.alias("tokens"),
        F.size(segment_tokens).alias("length"),
    )


def _generate_spaced_seeds(texts: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return one row per mask and `position` where it fits, with the hash of the selected tokens.

    Avoiding lambdas keeps this within whole-stage codegen, where rows only reference the token
    array; otherwise each row would carry a copy of the whole text.
    """
    position = F.col("position")
    num_tokens = F.size("tokens")
    seeds = []
    for mask_index, mask in enumerate(config.masks):
        selected_tokens = (
            F.get("tokens", position + offset) for offset in _mask_offsets(mask)
        )
        seeds.append(
            F.when(
                position + len(mask) <= num_tokens,
                F.xxhash64(F.lit(mask_index), *selected_tokens),
            )
        )
    positions_df = texts.withColumn(
        "position", F.explode(F.sequence(F.lit(0), num_tokens))
    )
    return positions_df.withColumn("seed", F.explode(F.array(*seeds))).where(
        "seed IS NOT NULL"
    )


def _apply_bloom_filter(candidates_df: DataFrame, seeds: Saved) -> DataFrame:
    """Keep candidates whose `seed` may be in `seeds`. Each seed sets three bits of one word."""
    num_words = min(MAX_FILTER_WORDS, 1 << (seeds.rows // SEEDS_PER_WORD).bit_length())
    word_index = f"seed & {num_words - 1}"
    bit_mask = " | ".join(
        f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in (32, 40, 48)
    )
    bloom_filter_df = seeds.frame.groupBy(F.expr(f"{word_index} AS word")).agg(
        F.expr(f"bit_or({bit_mask}) AS bits")
    )
    might_contain = F.expr(f"({word_index}) = word AND (({bit_mask}) & ~bits) = 0")
    return candidates_df.join(F.broadcast(bloom_filter_df), might_contain, "semi")


def _align_tokens(texts: DataFrame, diagonals: Saved) -> DataFrame:
    """Extract the tokens aligned with a segment on each diagonal, retokenizing texts with hits."""
    diagonals_by_text_df = diagonals.frame.groupBy(_TEXT_KEY).agg(
        F.collect_list("diagonal").alias("diagonals")
    )
    start = F.greatest("shift", F.lit(0))
    overhang = F.greatest(-F.col("shift"), F.lit(0))
    return materialize_and_release_shuffle(
        texts.join(broadcast_if_small(diagonals_by_text_df, diagonals.rows), _TEXT_KEY)
        .select("doc_id", _tokenize(), "diagonals")
        .select("doc_id", "tokens", F.inline("diagonals"))
        .select(
            "doc_id",
            "segment",
            start.alias("start"),
            overhang.alias("overhang"),
            F.slice("tokens", start + 1, F.col("length") - overhang).alias("aligned"),
        )
        .distinct()
    ).frame


def _verify_alignments(
    alignments_df: DataFrame, segments: Saved, config: OverlapConfig
) -> DataFrame:
    """Compare aligned tokens and return the span from the first matching window to the last."""
    segments_df = broadcast_if_small(segments.frame, segments.rows * SEGMENT_STARTS)
    compared_df = alignments_df.join(segments_df, "segment").withColumns(
        {
            "differing": F.expr(
                "filter(sequence(0, size(aligned) - 1), i -> aligned[i] != tokens[overhang + i])"
            ),
            "window": F.least("length", F.lit(config.window)),
            "allowed": F.expr(
                f"if(length >= {config.window}, {config.substitutions}, 0)"
            ),
        }
    )

    def count_mismatches(start: Column, end: Column) -> Column:
        return F.size(F.filter("differing", lambda pos: (pos >= start) & (pos < end)))

    window = F.col("window")
    matching_starts = F.filter(
        F.sequence(F.lit(0), F.size("aligned")),
        lambda pos: (pos + window <= F.size("aligned"))
        & (count_mismatches(pos, pos + window) <= F.col("allowed")),
    )
    start = F.array_min("good")
    end = F.array_max("good") + window
    return (
        compared_df.withColumn("good", matching_starts)
        .where("size(good) > 0")
        .select(
            "doc_id",
            "item_id",
            (F.col("start") + start).alias("start"),
            (F.col("start") + end).alias("end"),
            (end - start - count_mismatches(start, end)).alias("matching"),
        )
    )
