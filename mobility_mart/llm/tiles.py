"""Compare the sketches in each MinHash bucket in tiles of bounded size.

Each bucket is partitioned into slices. Tile (``low``, ``high``) contains those two slices and
covers the pairs with one document from each.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mobility_mart.llm.blocks import get_bytes_and_offsets
from mobility_mart.llm.minhash import MinHash, least_differences

_TILE_KEYS = ["bucket", "low", "high"]


def find_candidate_pairs(
    members: DataFrame, minhash: MinHash, *, forest: bool
) -> DataFrame:
    """Return the ``left`` and ``right`` id pairs in each ``bucket`` that pass the sketch filters.

    ``members`` has one row per document and tile, with the document's ``slice``, sketch and known
    ``component``. Pairs within a component are skipped. With ``forest``, pairs already connected
    by earlier pairs in the tile are also skipped, so each tile yields a spanning forest with fewer
    pairs than documents.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            for left, right in _compare_sketches(batch, minhash, forest):
                ids = batch["doc_id"]
                buckets = batch.select(["bucket", "bucket_size"]).take(left)
                with_left = buckets.append_column("left", ids.take(left))
                yield with_left.append_column("right", ids.take(right))

    sketch_columns = ["n_shingles", "signature", "bitmap"]
    members = members.select(
        *_TILE_KEYS, "bucket_size", "slice", "doc_id", "component", *sketch_columns
    )
    tiled = members.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "doc_id")
    return tiled.mapInArrow(
        process_partition, "bucket long, bucket_size long, left long, right long"
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that every batch ends on a tile boundary."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        tile_ids = _tile_numbers(combined)
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
        pending = [combined.slice(last_tile_start)]
    yield from pending


def _tile_numbers(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch[name].to_numpy() for name in _TILE_KEYS])
    return np.cumsum((np.diff(keys, prepend=keys[:, :1]) != 0).any(axis=0))


def _compare_sketches(
    batch: pa.RecordBatch, minhash: MinHash, forest: bool
) -> Iterator[np.ndarray]:
    """Yield candidate pairs as arrays of left and right row indices."""
    low, high, slices, components, sizes = (
        batch[name].to_numpy()
        for name in ("low", "high", "slice", "component", "n_shingles")
    )
    signatures = get_bytes_and_offsets(batch["signature"])[0].reshape(len(batch), -1)
    bitmaps = batch["bitmap"].to_numpy(zero_copy_only=False)
    parents = np.arange(len(batch))

    def needs_comparison(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        in_this_tile = slices[left] + slices[right] == low[left] + high[left]
        is_disconnected = (components[left] != components[right]) & (
            parents[left] != parents[right]
        )
        return in_this_tile & is_disconnected

    def passes_signature_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (signatures[left] == signatures[right]).sum(
            axis=1
        ) >= minhash.least_agreement

    def passes_bitmap_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        differences = np.fromiter(
            map(least_differences, bitmaps[left], bitmaps[right]), np.int64
        )
        return differences <= minhash.most_differences(sizes[left] + sizes[right])

    for pairs in _generate_tile_pairs(_tile_numbers(batch)):
        for predicate in (
            needs_comparison,
            passes_signature_filter,
            passes_bitmap_filter,
        ):
            pairs = pairs[:, predicate(*pairs)]
        if pairs.size:
            yield pairs[:, _union_trees(parents, pairs)] if forest else pairs


def _generate_tile_pairs(tile_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all within-tile pairs, in batches of at most one pair per row.

    Each tile's first row is paired with the others first, so duplicates form flat star graphs.
    The remaining pairs follow in order of increasing row distance.
    """
    tile_starts = np.searchsorted(tile_ids, tile_ids)
    right = np.flatnonzero(tile_starts < np.arange(len(tile_ids)))
    yield np.stack([tile_starts[right], right])
    for offset in count(1):
        right = right[right - offset > tile_starts[right]]
        if not len(right):
            return
        yield np.stack([right - offset, right])


def _union_trees(parents: np.ndarray, pairs: np.ndarray) -> list[bool]:
    """Apply union-find and return whether each pair merged two trees.

    ``parents`` is updated in place and path-compressed, so every row points to its root.
    """
    merged = []
    for left, right in pairs.T.tolist():
        left_root = _root(parents, left)
        right_root = _root(parents, right)
        parents[max(left_root, right_root)] = min(left_root, right_root)
        merged.append(left_root != right_root)
    while (parents[parents] != parents).any():
        parents[:] = parents[parents]
    return merged


def _root(parents: np.ndarray, row: int) -> int:
    while parents[row] != row:
        row = parents[row]
    return row
