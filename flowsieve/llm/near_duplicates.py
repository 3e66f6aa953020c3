"""Near-duplicate detection by similarity self-join on word shingles, with Bayesian pruning.

1. Compute a MinHash signature for each text in a single pass and deduplicate identical texts.
2. Bucket texts by LSH band. Split large buckets into blocks, where each pair of blocks forms a
   tile, so a task holds at most one tile at a time regardless of bucket size.
3. Prune candidate pairs within each tile using only their signatures. Each pair is assigned to its
   first matching band.
4. Fetch text only for the remaining candidates and verify them with exact Jaccard similarity.

Each tile emits at most one row per text, with its link (match) count and the smallest connected
text id. The pairs themselves are never shuffled.

Counting links requires evaluating every tile. When only the classes (connected components) are
needed, texts known to be connected are not compared, so work on a large group of near-duplicates
scales linearly with its size.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.graph.components import find_connected_components, find_component_roots
from flowsieve.llm.arrays import find_run_bounds, rechunk_by_key
from flowsieve.llm.columns import sanitize_text
from flowsieve.llm.frames import materialize_and_release_shuffle, exclude_doc_ids
from flowsieve.llm.minhash import (
    SIGNATURE_DTYPE,
    JaccardSettings,
    exact_jaccard,
    filter_candidate_pairs,
    hash_shingles,
    compute_signatures,
)
from flowsieve.llm.words import chunk_text_batches
from flowsieve.operators.ordering import with_running_totals
from flowsieve.runtime import (
    Saved,
    broadcast_if_small,
    checkpoint,
    spread,
    task_count_for_rows,
)

# Approximate upper bounds on the number of texts and shingles per block.
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 500_000

# Buckets with at least this many texts have their tiles assigned to tasks round-robin, not by hash.
DISTRIBUTED_BUCKET_TEXTS = 64
MIN_ASSIGNMENTS_PER_TASK = 500

_PAIR_BATCH_SIZE = 1 << 16

# Each distinct text is keyed by its smallest document id and its fingerprint.
_TEXT_KEY = ["text_id", "fingerprint"]
_MATCH_SCHEMA = "text_id long, fingerprint binary, links long, smaller long"

# The side of a tile that a block is on. A block compared with itself is on both sides.
_BOTH, _LEFT, _RIGHT = 0, 1, -1


def similarity_classes(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Group `documents` (doc_id, text) into connected components of similar texts.

    Returns one row per input row: `doc_id`; `class_id`, the smallest id in its component;
    `n_links`, the number of other similar rows, including exact duplicates; and `copy_of`, the
    smallest id with identical text.

    Texts that are null or have no words match nothing. Texts shorter than one shingle match only
    texts with the same words. Repeated rows count as exact duplicates, and rows with the same id
    get the same class. Rows with a null id are excluded from matching and get a null class. Other
    columns are ignored.
    """
    self_join = _SelfJoin(documents, settings, block_texts)
    return self_join.classify(
        self_join.compare(
            self_join.members, self_join.shared_buckets(self_join.members)
        )
    )


def duplicate_classes(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return the same result as `similarity_classes` without `n_links`, using fewer comparisons.

    The first pass compares only one block per bucket against all blocks. The second pass compares
    texts still outside a large bucket's largest class against every text in that bucket.
    """
    self_join = _SelfJoin(documents, settings, block_texts)
    buckets = self_join.shared_buckets(self_join.members)
    first_pass_buckets = Saved(
        buckets.frame.withColumn("leading", F.lit(1)), buckets.rows
    )
    matches = self_join.compare(self_join.members, first_pass_buckets)
    large_buckets = checkpoint(buckets.frame.where("blocks > 1").select("bucket"))
    if large_buckets.rows:
        members = _flag_largest_class(
            self_join.members.join(large_buckets.lookup, "bucket"), matches
        )
        extra_matches = self_join.compare(members, self_join.shared_buckets(members))
        matches = Saved(
            matches.frame.union(extra_matches.frame), matches.rows + extra_matches.rows
        )
    return self_join.classify(matches).drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each `similarity_classes` class, with all its columns.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    classes = materialize_and_release_shuffle(
        duplicate_classes(documents, settings)
    ).frame
    representatives = exclude_doc_ids(documents, classes.where("doc_id != class_id"))
    id_counts = classes.where("doc_id = class_id").groupBy("doc_id").count()
    duplicate_ids = materialize_and_release_shuffle(
        id_counts.where("count > 1").select("doc_id")
    )
    if not duplicate_ids.rows:
        return representatives
    deduplicated = representatives.join(
        duplicate_ids.lookup, "doc_id", "semi"
    ).dropDuplicates(["doc_id"])
    return exclude_doc_ids(representatives, duplicate_ids.frame).unionByName(
        deduplicated
    )


class _SelfJoin:
    """LSH self-join state: a corpus's MinHash `sketches`, `distinct` texts and bucket `members`.

    `places` is the block capacity a member uses, which is higher for long texts. `is_settled` marks
    members known to be connected to every other settled member of their bucket.
    """

    def __init__(
        self, documents: DataFrame, settings: JaccardSettings, block_texts: int
    ) -> None:
        self.settings = settings
        self.block_texts = block_texts
        texts = spread(documents.select(F.col("doc_id").cast("long"), sanitize_text()))
        self.texts = texts.withColumn("fingerprint", F.unhex(F.md5("text")))
        sketch_schema = "doc_id long, fingerprint binary, size long, signature binary"
        self.sketches = materialize_and_release_shuffle(
            self.texts.mapInArrow(partial(_compute_sketches, settings), sketch_schema)
        ).frame
        self.distinct = materialize_and_release_shuffle(
            self.sketches.where("size > 0 AND doc_id IS NOT NULL")
            .groupBy("fingerprint", "size", "signature")
            .agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"))
        ).frame
        band_bytes = settings.band_values * SIGNATURE_DTYPE.itemsize
        banded = self.distinct.withColumn(
            "band", F.explode(F.lit(list(range(settings.bands))))
        )
        self.members = banded.selectExpr(
            *_TEXT_KEY,
            "band",
            f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
            f"least(size * {block_texts} DIV {BLOCK_SHINGLES} + 1, {block_texts}) AS places",
            "false AS is_settled",
        )

    def shared_buckets(self, members: DataFrame) -> Saved:
        """Return the buckets that have pairs to compare, with their number of `blocks`.

        The first `open` blocks hold the unsettled members. These are also the `leading` blocks,
        which are compared against every block.
        """
        return materialize_and_release_shuffle(
            members.groupBy("bucket")
            .agg(
                F.expr("count(1) AS texts"),
                F.expr(
                    f"ceil(sum(if(is_settled, 0, places)) / {self.block_texts}) AS open"
                ),
                F.expr(
                    f"ceil(sum(if(is_settled, places, 0)) / {self.block_texts}) AS settled"
                ),
            )
            .where("texts > 1 AND open > 0")
            .selectExpr(
                "bucket", "texts", "open + settled AS blocks", "open", "open AS leading"
            )
        )

    def compare(self, members: DataFrame, buckets: Saved) -> Saved:
        """Return each text's match count (`links`) and lowest connected id (`smaller`) per tile."""
        assignments = _assign_to_tiles(members, buckets)
        with_signatures = assignments.frame.join(
            self.distinct.drop("size").hint("merge"), _TEXT_KEY
        )
        candidates = materialize_and_release_shuffle(
            _by_tile(with_signatures, assignments.rows).mapInArrow(
                partial(_prune_candidates, self.settings), with_signatures.schema
            )
        )
        candidate_ids = broadcast_if_small(
            candidates.frame.select("text_id").distinct(), candidates.rows
        )
        candidate_texts = self.texts.withColumnRenamed("doc_id", "text_id").join(
            candidate_ids, "text_id", "semi"
        )
        with_texts = candidates.frame.hint("merge").join(
            candidate_texts.dropDuplicates(_TEXT_KEY), _TEXT_KEY
        )
        verify = partial(_verify_candidates, self.settings)
        return materialize_and_release_shuffle(
            _by_tile(with_texts, candidates.rows).mapInArrow(verify, _MATCH_SCHEMA)
        )

    def classify(self, matches: Saved) -> DataFrame:
        """Join the matches for distinct texts back to the documents and assign class ids."""
        degrees = matches.frame.groupBy("fingerprint").agg(
            F.sum("links").alias("links")
        )
        matched_texts = materialize_and_release_shuffle(
            self.distinct.join(degrees.hint("merge"), "fingerprint", "left")
            .selectExpr(
                "fingerprint", "text_id", "copies - 1 + coalesce(links, 0) AS links"
            )
            .where("links > 0")
        ).frame
        nodes = materialize_and_release_shuffle(
            self.sketches.select("doc_id", _fingerprint_if_has_id())
            .join(matched_texts.hint("merge"), "fingerprint", "left")
            .selectExpr(
                "doc_id AS node",
                "coalesce(text_id, doc_id) AS copy_of",
                "coalesce(links, 0) AS n_links",
            )
        ).frame
        duplicate_edges = nodes.where("copy_of < node").select("node", "copy_of")
        components = find_connected_components(
            materialize_and_release_shuffle(
                _matches_to_edges(matches).union(duplicate_edges)
            )
        ).frame
        return nodes.join(components.hint("merge"), "node", "left").selectExpr(
            "node AS doc_id",
            "coalesce(smaller, node) AS class_id",
            "n_links",
            "copy_of",
        )


def _matches_to_edges(matches: Saved) -> DataFrame:
    return matches.frame.where("smaller < text_id").selectExpr(
        "text_id AS node", "smaller"
    )


def _flag_largest_class(members: DataFrame, matches: Saved) -> DataFrame:
    """Set `is_settled` for members of each bucket's largest class, based on the matches so far."""
    components = find_connected_components(
        Saved(_matches_to_edges(matches), matches.rows)
    ).frame.hint("merge")
    with_classes = materialize_and_release_shuffle(
        members.join(components, F.expr("text_id = node"), "left").selectExpr(
            *members.columns, "coalesce(smaller, text_id) AS class_id"
        )
    ).frame
    class_sizes = with_classes.groupBy("bucket", "class_id").count()
    largest_classes = materialize_and_release_shuffle(
        class_sizes.groupBy("bucket").agg(F.max_by("class_id", "count").alias("main"))
    )
    return with_classes.join(largest_classes.lookup, "bucket").withColumn(
        "is_settled", F.expr("class_id = main")
    )


def _assign_to_tiles(members: DataFrame, buckets: Saved) -> Saved:
    """Assign each member to a block and emit one row for every tile that includes that block.

    Within a bucket, tiles are numbered in row-major order over the upper triangle of block pairs.
    """
    tile_count = F.expr("leading * blocks - leading * (leading - 1) DIV 2")
    is_round_robin = F.col("texts") >= DISTRIBUTED_BUCKET_TEXTS
    round_robin_buckets = checkpoint(
        buckets.frame.where(is_round_robin).withColumn("tiles", tile_count)
    )
    bucket_offsets = (
        with_running_totals(
            round_robin_buckets, ["texts", "bucket"], {"tiles_through": "tiles"}
        )
        .unionByName(buckets.frame.where(~is_round_robin), allowMissingColumns=True)
        .withColumn(
            "first_tile", F.expr("coalesce(tiles_through - tiles, bucket DIV 2)")
        )
    )
    hash_expr = "hash(bucket, fingerprint)"
    block_expr = f"if(is_settled, open + pmod({hash_expr}, blocks - open), pmod({hash_expr}, open))"
    paired_blocks_expr = "sequence(0L, if(block < leading, blocks, leading) - 1)"
    return materialize_and_release_shuffle(
        members.join(broadcast_if_small(bucket_offsets, buckets.rows), "bucket")
        .withColumn("block", F.expr(block_expr))
        .withColumn("other", F.expr(f"explode({paired_blocks_expr})"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .selectExpr(
            *_TEXT_KEY,
            "first_tile + low * blocks - low * (low + 1) DIV 2 + high AS tile",
            "band",
            "int(sign(other - block)) AS side",
        )
    )


def _by_tile(assignments: DataFrame, rows: int) -> DataFrame:
    num_partitions = task_count_for_rows(
        assignments.sparkSession, rows, MIN_ASSIGNMENTS_PER_TASK
    )
    partitioned = assignments.repartitionById(
        num_partitions, F.pmod("tile", F.lit(num_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions("tile", "text_id")


def _fingerprint_if_has_id() -> Column:
    return F.when(F.col("doc_id").isNotNull(), F.col("fingerprint")).alias(
        "fingerprint"
    )


def _compute_sketches(
    settings: JaccardSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        hashes, shingle_counts = hash_shingles(chunk["text"], settings.shingle_words)
        signatures = compute_signatures(hashes, shingle_counts, settings)
        signature_type = pa.binary(settings.values * SIGNATURE_DTYPE.itemsize)
        packed = pa.Array.from_buffers(
            signature_type, len(shingle_counts), [None, pa.py_buffer(signatures)]
        )
        with_sizes = chunk.drop_columns("text").append_column(
            "size", pa.array(shingle_counts)
        )
        yield with_sizes.append_column("signature", packed.cast(pa.binary()))


def _iter_tile_candidates(
    settings: JaccardSettings, assignments: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and (2, n) tile-local index pairs for each tile with candidates."""
    packed = (
        assignments["signature"]
        .cast(pa.binary(settings.values * SIGNATURE_DTYPE.itemsize))
        .combine_chunks()
    )
    signatures = np.frombuffer(
        packed.buffers()[1], SIGNATURE_DTYPE, assignments.num_rows * settings.values
    )
    signatures = signatures.reshape(-1, settings.values)
    bands = assignments["band"].to_numpy()
    sides = assignments["side"].to_numpy()
    for start, end in find_run_bounds(assignments["tile"].to_numpy()):
        tile_sides = sides[start:end]
        indices = np.arange(end - start)
        if tile_sides[0] == _BOTH:
            left, right = np.nonzero(indices[:, None] < indices)
        else:
            left, right = np.nonzero(
                (tile_sides == _LEFT)[:, None] & (tile_sides == _RIGHT)
            )
        batch_slices = [
            slice(offset, offset + _PAIR_BATCH_SIZE)
            for offset in range(0, len(left), _PAIR_BATCH_SIZE)
        ]
        candidate_pairs = [
            filter_candidate_pairs(
                signatures[start:end],
                left[batch_slice],
                right[batch_slice],
                bands[start],
                settings,
            )
            for batch_slice in batch_slices
        ]
        if any(len(left) for left, _ in candidate_pairs):
            yield slice(start, end), np.concatenate(candidate_pairs, axis=1)


def _prune_candidates(
    settings: JaccardSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for assignments in rechunk_by_key(batches, "tile"):
        is_candidate = np.zeros(assignments.num_rows, bool)
        for rows, pairs in _iter_tile_candidates(settings, assignments):
            is_candidate[rows][pairs] = True
        yield from assignments.filter(is_candidate).to_batches()


def _verify_candidates(
    settings: JaccardSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for assignments in rechunk_by_key(batches, "tile"):
        text_ids = assignments["text_id"].to_numpy()
        copy_counts = assignments["copies"].to_numpy()
        link_counts = np.zeros_like(copy_counts)
        root_ids = text_ids.copy()
        for rows, pairs in _iter_tile_candidates(settings, assignments):
            hashes, shingle_counts = hash_shingles(
                assignments["text"][rows].combine_chunks(), settings.shingle_words
            )
            pairs = pairs[
                :, exact_jaccard(hashes, shingle_counts, pairs) >= settings.threshold
            ]
            np.add.at(link_counts[rows], pairs, copy_counts[rows][pairs[::-1]])
            root_ids[rows] = text_ids[rows][
                find_component_roots(len(shingle_counts), pairs)
            ]
        output_columns = {name: assignments[name] for name in _TEXT_KEY} | {
            "links": link_counts,
            "smaller": root_ids,
        }
        yield from pa.table(output_columns).filter(link_counts > 0).to_batches()
